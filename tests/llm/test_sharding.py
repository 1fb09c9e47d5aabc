"""Test that shards are contiguous and balanced, with consecutively numbered slots."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from chalkmart.llm.sharding import TEXT_SIZE, assign_shards, write_shards
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    edge_case_documents,
    get_executed_plan,
    with_colliding_columns,
)
from tests.support import collect_rows


def assert_contiguous_positions(positions):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(positions):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_assigns_shard_by_row_midpoint(spark):
    rows = [(5, "é"), (1, "abc"), (3, None), (2, "a"), (4, "abcdefgh"), (None, "xy")]
    sharded_df = assign_shards(make_documents_df(spark, rows), 3)
    # Row midpoints are at 1.5, 5, 8, 9.5, 14.5 and 20.5 of 22 bytes; shard boundaries at 7.3 and 14.7.
    expected = [(None, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1), (4, 1, 2), (5, 2, 0)]
    assert collect_rows(sharded_df, "doc_id", "shard", "slot") == expected


def test_shards_are_contiguous_and_balanced_across_range_partitions(
    spark, large_tables
):
    columns = ("xxhash64(id) AS doc_id", "repeat('é', id % 97) AS text")
    documents_df = spark.range(5000).selectExpr(*columns)
    sharded_df = assign_shards(documents_df, 7)
    rows = collect_rows(sharded_df, "shard", "slot", "doc_id", TEXT_SIZE)
    shard_sizes = Counter()
    for shard, _, _, size in rows:
        shard_sizes[shard] += size
    assert "Python" not in get_executed_plan(sharded_df)
    assert_contiguous_positions(row[:2] for row in rows)
    assert [row[2] for row in rows] == [
        doc_id for (doc_id,) in collect_rows(documents_df, "doc_id")
    ]
    assert sorted(shard_sizes) == list(range(7))
    assert all(
        abs(size - shard_sizes.total() / 7) <= 2 * 96 + 1
        for size in shard_sizes.values()
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, large_tables):
    duplicates_df = spark.range(800).selectExpr("1L AS doc_id", "'same' AS text")
    expected = [(shard, slot) for shard in range(8) for slot in range(100)]
    assert collect_rows(assign_shards(duplicates_df, 8), "shard", "slot") == expected


def test_assigns_slots_to_edge_cases_and_preserves_columns(spark):
    rows = edge_case_documents()
    sharded_df = assign_shards(
        with_colliding_columns(make_documents_df(spark, rows)), 8
    )
    positions = collect_rows(sharded_df, "shard", "slot")
    assert len(positions) == len(rows) and all(0 <= shard < 8 for shard, _ in positions)
    assert_contiguous_positions(positions)
    assert_colliding_columns_preserved(sharded_df, ("shard", "slot"))


def test_large_corpus_sizes_do_not_overflow(spark):
    sharded_df = assign_shards(
        spark.range(4), 10**6, size="250000000000000", order=("id",)
    )
    assert collect_rows(sharded_df, "shard") == [
        (125_000,),
        (375_000,),
        (625_000,),
        (875_000,),
    ]


def test_write_shards_preserves_slot_order_across_files(spark, tmp_path, large_tables):
    documents_df = spark.range(400).selectExpr("id AS doc_id", "'text' AS text")
    write_shards(assign_shards(documents_df, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and doc_ids == list(range(200, 400))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []
