"""The two codebooks of an inverted multi-index (Babenko and Lempitsky, CVPR 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centroids for two subspaces (vector halves). A cell pairs one centroid from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int) -> "Codebooks":
        """Run k-means on each subspace. One with few distinct points gets fewer centroids."""
        return cls(
            *(
                _k_means(half, max_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell each vector is assigned to."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return centroid distances per subspace as negative inner products, which are additive."""
        first, second = np.array_split(query, 2)
        return -self.first @ first, -self.second @ second

    def cell_distances(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the query's distance to each cell, summed over both subspaces."""
        first, second = self.distances(query)
        return first[cells // len(second)] + second[cells % len(second)]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance, in logarithmic time per cell.

        With both codebooks sorted by distance, a cell becomes a candidate only after the previous
        cell in its row is yielded, and a row's first cell only after that of the previous row. The
        heap holds this frontier.
        """
        distances = self.distances(query)
        row_order, column_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        n_rows = len(row_order)
        n_columns = len(column_order)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield row_order[row] * n_columns + column_order[column]
            if column + 1 < n_columns:
                heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < n_rows:
                heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a column of vectors to a float64 matrix, right-padding shorter rows with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _k_means(points: np.ndarray, max_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :max_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [np.argmin(half_sq_norms - batch @ centroids.T, axis=1) for batch in batches]
    )
