"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to the cell defined by the centroids of its two halves, and cells are packed
into blocks of bounded size. A query probes cells in order of distance, is routed to the blocks that
contain them, and is scored exactly against all their entries. Only codebooks and cell sizes are
broadcast.

Vector tables have a bigint `vec_id` and an array `embedding`; other columns are not read. A row is
excluded if its id is null, or if its vector is null, empty or zero or has a null or non-finite
component. Rows that share an id are deduplicated by keeping the greatest vector. Shorter vectors
are zero-padded.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.expressions import aliased_columns
from chalkmart.llm.buffers import positions_in_runs
from chalkmart.llm.codebooks import Codebooks, to_matrix
from chalkmart.llm.sampling import hash_sample
from chalkmart.llm.workers import broadcast_model, shuffle_partitions
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint

MAX_CENTROIDS = 1024

_ROWS_PER_CELL = 16
_ROUTE_BATCH_SIZE = 256
_ROUTE_SCHEMA = (
    "vec_id long, embedding array<double>, last_cell long, blocks array<long>"
)
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexLayout:
    """Partitions index entries into blocks in cell order. A large cell spans multiple blocks."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    block_rows: int

    def blocks_of(self, cells: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        """Return each entry's block. The hash of its id determines its position within its cell."""
        return (
            self._starts[cells] + id_hashes % self.cell_sizes[cells]
        ) // self.block_rows

    def route(
        self, query: np.ndarray, probes: int, min_entries: int
    ) -> tuple[int, np.ndarray]:
        """Return the last cell probed for a query and all the blocks to search.

        Probes `probes` cells, then continues until they hold `min_entries` entries or none remain.
        """
        cell_iter = self.codebooks.traverse(query)
        probed = list(islice(cell_iter, probes))
        n_entries = self.cell_sizes[probed].sum()
        while n_entries < min_entries and (cell := next(cell_iter, None)) is not None:
            probed.append(cell)
            n_entries += self.cell_sizes[cell]
        cells = np.array(probed)[self.cell_sizes[probed] > 0]
        first_blocks = self._starts[cells] // self.block_rows
        spans = (self._starts[cells + 1] - 1) // self.block_rows - first_blocks + 1
        return probed[-1], np.unique(
            np.repeat(first_blocks, spans) + positions_in_runs(spans)
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumulative_sum(self.cell_sizes, include_initial=True)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. The checkpointed `entries` hold each valid vector and its `cell`."""

    entries: DataFrame
    layout: IndexLayout

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int = 2**15, block_rows: int = 2**13
    ) -> "MultiIndex":
        """Index all valid rows in evenly sized blocks of up to about `block_rows` rows.

        The codebooks are fitted on at most `sample_size` distinct vectors, sampled from all rows.
        """
        valid_df = checkpoint(usable_vectors(vectors))
        n_rows, max_length = valid_df.selectExpr(
            "count(*)", "max(size(embedding))"
        ).first()
        dimensions = max(max_length or 0, 2)
        sample = (
            hash_sample(valid_df, "embedding", sample_size).toArrow().sort_by("slot")
        )
        points = (
            to_matrix(sample["embedding"], dimensions)
            if n_rows
            else np.zeros((1, dimensions))
        )
        n_centroids = min(math.isqrt(n_rows // _ROWS_PER_CELL) + 1, MAX_CENTROIDS)
        codebooks = Codebooks.fit(points, n_centroids)
        codebooks_bc = broadcast_model(vectors.sparkSession, codebooks)

        @F.arrow_udf("long")
        def assign_cell(embedding: pa.Array) -> pa.Array:
            return pa.array(
                codebooks_bc.value.cells_of(to_matrix(embedding, dimensions))
            )

        entries_df = checkpoint(valid_df.withColumn("cell", assign_cell("embedding")))
        cell_counts = entries_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.n_cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        n_blocks = n_rows // block_rows + 1
        return cls(
            entries_df, IndexLayout(codebooks, cell_sizes, n_rows // n_blocks + 1)
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, lane_queries: int = 2**10
    ) -> DataFrame:
        """Find each query's `k` nearest neighbours within its `probes` nearest cells.

        Returns `query_id`, `rank`, `vec_id` and `score`. A query never matches its own id. Probing
        continues until there are `k` candidates or no cells remain, and each probed cell is scanned
        in full. Scores are exact inner products in double precision; ties go to the smaller id. The
        result is empty if there are no queries or no entries.

        To limit skew, each unit of work pairs a block with at most about `lane_queries` of its
        queries. Queries are salted by `lane`, and hot blocks are replicated across tasks.
        """
        layout_bc = broadcast_model(queries.sparkSession, self.layout)
        dimensions = self.layout.codebooks.dimensions

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(_ROUTE_BATCH_SIZE):
                    vectors = to_matrix(chunk["embedding"], dimensions)
                    last_cells, blocks = zip(
                        *(layout_bc.value.route(q, probes, k + 1) for q in vectors)
                    )
                    routed = chunk.append_column("last_cell", pa.array(last_cells))
                    yield routed.append_column(
                        "blocks", pa.array(blocks, pa.list_(pa.int64()))
                    )

        @F.arrow_udf("long")
        def assign_block(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
            return pa.array(
                layout_bc.value.blocks_of(cell.to_numpy(), id_hash.to_numpy())
            )

        def rerank(entries: pa.Table, block_queries: pa.Table) -> pa.Table:
            return _rerank(entries, block_queries, layout_bc.value.codebooks, k)

        valid_queries_df = self._asked(queries).repartition(
            shuffle_partitions(queries.sparkSession)
        )
        routes_df = checkpoint(
            valid_queries_df.mapInArrow(route_queries, _ROUTE_SCHEMA)
        )
        block_queries_df = routes_df.selectExpr(
            "* EXCEPT (blocks)", "explode(blocks) AS block"
        )
        salt_counts_df = block_queries_df.groupBy("block").agg(
            *aliased_columns(lanes=f"ceil(count(*) / {lane_queries})")
        )
        salt_lookup = Lookup(checkpoint(salt_counts_df), ("block",))
        block_entries_df = self.entries.withColumn(
            "block", assign_block("cell", F.xxhash64("vec_id"))
        )
        replicated_df = salt_lookup.join(block_entries_df).selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane"
        )
        salted_df = salt_lookup.join(block_queries_df).selectExpr(
            "*", "pmod(xxhash64(vec_id), lanes) AS lane"
        )
        cogrouped = replicated_df.groupBy("block", "lane").cogroup(
            salted_df.groupBy("block", "lane")
        )
        return _top_matches(cogrouped.applyInArrow(rerank, _MATCH_SCHEMA), k)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample_size: int = 256
    ) -> int:
        """Estimate the fewest probes that reach `recall`, against brute force over all entries.

        Recall is measured on at most `sample_size` queries, sampled from the full set.
        """
        query_structs_df = self._asked(queries).selectExpr(
            "struct(vec_id, embedding) AS query"
        )
        sample = (
            hash_sample(query_structs_df, "query", sample_size)
            .select("query.*")
            .toArrow()
        )
        nearest_df = self.brute_force(sample, k).select("query_id", "vec_id")
        # Safe to broadcast: there are at most `k` rows per sampled query.
        ground_truth = self.entries.join(F.broadcast(checkpoint(nearest_df)), "vec_id")
        ground_truth = ground_truth.select("query_id", "cell").toArrow()
        codebooks, required_probes = self.layout.codebooks, []
        vectors = to_matrix(sample["embedding"], codebooks.dimensions)
        for query_id, query in zip(sample["vec_id"].to_numpy(), vectors):
            distances = codebooks.cell_distances(query, np.arange(codebooks.n_cells))
            cells = ground_truth["cell"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]
            required_probes += [
                np.count_nonzero(distances <= distances[cell]) for cell in cells
            ]
        probes = int(np.quantile(required_probes or [1], recall, method="higher"))
        n_found = sum(required <= probes for required in required_probes)
        _log.info(
            "%d cells hold %d of %d true neighbours",
            probes,
            n_found,
            len(required_probes),
        )
        return probes

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return exact `search` results for a few valid queries by scanning all entries once."""
        dimensions = self.layout.codebooks.dimensions
        query_rows = list(
            zip(
                queries["vec_id"].to_numpy(),
                to_matrix(queries["embedding"], dimensions),
            )
        )
        queries_bc = broadcast_model(self.entries.sparkSession, query_rows)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, vectors = batch["vec_id"].to_numpy(), to_matrix(
                    batch["embedding"], dimensions
                )
                matches = [
                    _top_k_for_query(*query, ids, vectors, k)
                    for query in queries_bc.value
                ]
                yield from _matches_table(matches).to_batches()

        return _top_matches(self.entries.mapInArrow(scan, _MATCH_SCHEMA), k)

    def _asked(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries, with embeddings truncated to the index's dimensions."""
        truncated_expr = f"slice(embedding, 1, {self.layout.codebooks.dimensions})"
        embedding_expr = f"CAST({truncated_expr} AS array<double>) AS embedding"
        return usable_vectors(queries).selectExpr("vec_id", embedding_expr)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Filter out invalid rows and deduplicate to one `embedding` per `vec_id`."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    by_id = valid_df.selectExpr("bigint(vec_id)", "embedding").groupBy("vec_id")
    return by_id.agg(*aliased_columns(embedding="max(embedding)"))


def _rerank(
    entries: pa.Table, queries: pa.Table, codebooks: Codebooks, k: int
) -> pa.Table:
    """Return each query's top `k` matches within one block, restricted to the cells it probed.

    Probed cells are those no farther than `last_cell`, which avoids shuffling a list of them.
    """
    ids = entries["vec_id"].to_numpy()
    cells, cell_indices = np.unique(entries["cell"].to_numpy(), return_inverse=True)
    vectors = to_matrix(entries["embedding"], codebooks.dimensions)
    query_vectors = to_matrix(queries["embedding"], codebooks.dimensions)
    query_rows = zip(
        queries["vec_id"].to_numpy(), query_vectors, queries["last_cell"].to_numpy()
    )
    matches = []
    for query_id, query, last_cell in query_rows:
        distances = codebooks.cell_distances(query, np.append(cells, last_cell))
        probed = np.flatnonzero(distances[cell_indices] <= distances[-1])
        matches.append(
            _top_k_for_query(
                query_id, query, ids[probed], vectors.take(probed, axis=0), k
            )
        )
    return _matches_table(matches)


def _top_k_for_query(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
    scores = np.einsum("ij,j->i", vectors, query)
    candidates = np.flatnonzero(ids != query_id)
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    top_k = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
    return np.full(len(top_k), query_id), ids[top_k], scores[top_k]


def _matches_table(
    matches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.Table:
    columns = [np.concatenate(chunks) for chunks in zip(*matches)]
    return (
        pa.table(columns, schema=_MATCH_ARROW_SCHEMA)
        if matches
        else _MATCH_ARROW_SCHEMA.empty_table()
    )


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` matches per query. Spark applies the limit per task before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
