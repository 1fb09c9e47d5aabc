"""Test that aggregating by partition key matches a plain groupBy and uses one balanced shuffle."""

import re

import pytest

from chalkmart.functions.expressions import aliased_columns
from chalkmart.operators import grouping
from chalkmart.operators.grouping import aggregate_by_partition_key
from tests.support import collect_rows, settings

AGGREGATES = {"rows": "count(*)", "total": "sum(value)"}


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 100)


@pytest.fixture
def tasks(spark):
    """Return a task count above the session's core count and shuffle partition count."""
    return spark.sparkContext.defaultParallelism + 10


def table(spark, num_rows, key_expr="id DIV 10"):
    return spark.range(num_rows).selectExpr(
        f"CAST({key_expr} AS bigint) AS key",
        "nullif(id % 3, 0) AS kind",
        "nullif(id % 7, 0) AS value",
    )


def aggregate_by_kind(df):
    return aggregate_by_partition_key(
        df, ("key",), ("kind",), aliased_columns(**AGGREGATES)
    )


@pytest.mark.parametrize(
    "size, key",
    [
        (0, "id"),
        (50, "nullif(id DIV 10, 0)"),
        (2000, "nullif(id DIV 10, 0)"),
        (2000, "IF(id % 5 = 0, NULL, id DIV 10)"),
        (300, "IF(id % 2 = 0, 7, id DIV 10)"),
        (2000, "7"),
    ],
    ids=["empty", "small", "even", "hot null", "small and hot", "one key"],
)
def test_matches_plain_group_by(spark, small_tasks, size, key):
    df = table(spark, size, key)
    expected_df = df.groupBy("key", "kind").agg(*aliased_columns(**AGGREGATES))
    columns = ("*", "sum(rows) OVER (PARTITION BY key)")
    assert aggregate_by_kind(df).dtypes == expected_df.dtypes
    assert collect_rows(aggregate_by_kind(df), *columns) == collect_rows(
        expected_df, *columns
    )


def test_hot_key_is_preaggregated_before_shuffle(spark, capsys):
    aggregated_df = aggregate_by_kind(
        table(spark, 1_000_000, "IF(id % 5 = 0, -1, id DIV 10)")
    )
    aggregated_df.selectExpr("*", "sum(rows) OVER (PARTITION BY key)").explain()
    post_shuffle, regular_branch, _, hot_branch = capsys.readouterr().out.split(
        " Exchange "
    )
    assert "Window" in post_shuffle and "Union" in post_shuffle
    assert re.search(r"Filter .*NOT \(xxhash64", regular_branch)
    assert "partial_sum" in hot_branch and "xxhash64" in hot_branch


def test_partition_count_scales_with_row_count(spark, small_tasks, tasks):
    for num_tasks in (tasks, 3 * tasks):
        assert (
            aggregate_by_kind(table(spark, 100 * num_tasks)).rdd.getNumPartitions()
            == num_tasks
        )


@pytest.mark.parametrize("partitions", ["2", "1000"])
def test_join_does_not_reshuffle_aggregated_rows(
    spark, small_tasks, large_tables, capsys, tasks, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        lookup_df = spark.range(100).selectExpr("id % 50 AS key").distinct()
        aggregate_by_kind(table(spark, 100 * tasks)).join(lookup_df, "key").explain()
    post_shuffle = capsys.readouterr().out.split(" Exchange ")[0]
    assert "Join" in post_shuffle and "partial_sum" in post_shuffle
