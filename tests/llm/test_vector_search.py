"""Test multi-index vector search against brute-force k-NN in NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from chalkmart.llm.codebooks import Codebooks
from chalkmart.llm.vector_search import MultiIndex
from tests.llm.support import with_colliding_columns
from tests.support import assert_same_rows, collect_rows

K = 10


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def brute_force_knn(vectors, query_ids, k=K):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


@pytest.fixture(scope="module")
def vectors():
    """Return clustered vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 15))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 15)
    )
    points *= rng.uniform(0.5, 2, size=(3000, 1))
    points[::3] = points[0]
    return points.astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def table(spark, vectors):
    return with_colliding_columns(make_vectors_df(spark, enumerate(vectors.tolist())))


@pytest.fixture(scope="module")
def index(table):
    return MultiIndex.build(table, sample_size=1000, block_rows=256)


def test_traversal_visits_each_cell_once_in_summed_distance_order(vectors):
    codebooks = Codebooks.fit(vectors, 9)
    visited_cells = list(codebooks.traverse(vectors[1]))
    distances = np.add.outer(*codebooks.distances(vectors[1])).ravel()
    assert visited_cells == np.argsort(distances).tolist()


def test_probing_all_cells_is_exact_including_ties_in_skewed_cell(
    index, table, vectors
):
    assert index.entries.count() == 3000 and index.layout.cell_sizes.max() >= 1000
    n_cells = index.layout.codebooks.n_cells
    neighbours_df = index.search(
        table.filter("vec_id % 50 = 0"), K, n_cells, lane_queries=25
    )
    assert_same_rows(
        collect_rows(neighbours_df), brute_force_knn(vectors, range(0, 3000, 50))
    )


def test_calibrated_probe_count_meets_target_recall_on_held_out_queries(
    index, table, vectors
):
    n_probes = index.probes_for(table.filter("vec_id % 20 = 1"), K)
    pairs = collect_rows(
        index.search(table.filter("vec_id % 20 = 0"), K, n_probes), "query_id", "vec_id"
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 3000, 20))
    }
    assert n_probes < index.layout.codebooks.n_cells / 3
    assert len(pairs) == len(ground_truth) and len(
        ground_truth.intersection(pairs)
    ) >= 0.9 * len(ground_truth)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    duplicate_id_rows = [(11, [2, 1]), (11, [2, 1]), (12, [2, 5]), (12, [0, 9])]
    valid_rows = [(10, [1, 0]), *duplicate_id_rows, (13, [-1, 0, 7])]
    table = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [9, 9]), *valid_rows]
    )
    neighbours_df = MultiIndex.build(table).search(
        table.filter("vec_id <= 10"), K, probes=1
    )
    assert collect_rows(neighbours_df) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1.0),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark, index, table):
    empty_df = make_vectors_df(spark, [])
    for search_index, queries_df in (
        (MultiIndex.build(empty_df), table.filter("vec_id = 1")),
        (index, empty_df),
    ):
        assert (
            search_index.search(
                queries_df, K, search_index.probes_for(queries_df, K)
            ).collect()
            == []
        )
