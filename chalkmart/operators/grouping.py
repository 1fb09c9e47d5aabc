"""Aggregation that shares its shuffle with a downstream join or window."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from chalkmart.functions.expressions import is_in

_SAMPLED_SHARE = 0.01
_ROWS_PER_TASK = 100_000


def aggregate_by_partition_key(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute `aggregates` grouped by `keys` and `by`, with the result partitioned by `keys`.

    A downstream join or window on `keys` needs no additional shuffle. Intended for small groups,
    which gain little from map-side aggregation.

    A key is hot if it has enough rows to fill a task. Hot keys are still aggregated map-side, so
    only their aggregated rows are sent to a single task. An initial sampling pass detects hot keys
    and estimates the number of tasks.
    """
    num_tasks, is_hot = _estimate_tasks_and_hot_keys(rows, keys)
    regular_df = (
        _repartition_by_key(rows.filter(f"NOT {is_hot}"), keys, num_tasks)
        .groupBy(*keys, *by)
        .agg(*aggregates)
    )
    hot_df = _repartition_by_key(
        rows.filter(is_hot).groupBy(*keys, *by).agg(*aggregates), keys, num_tasks
    )
    # The union preserves its inputs' shared partitioning. Spark prunes the hot branch if there are
    # no hot keys.
    return regular_df.unionByName(hot_df)


def _estimate_tasks_and_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, str]:
    """Return the estimated task count and a SQL predicate that matches hot keys.

    There are at most as many hot keys as tasks. Sampling affects only partitioning, not results.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    samples_per_task = _SAMPLED_SHARE * _ROWS_PER_TASK
    sample_df = rows.sample(fraction=_SAMPLED_SHARE, seed=0).selectExpr(
        f"{key_hash} AS key_hash"
    )
    key_counts_df = sample_df.groupBy("key_hash").count()
    hot_keys_expr = f"collect_list(key_hash) FILTER (WHERE count >= {samples_per_task})"
    sample_size, hot_hashes = key_counts_df.selectExpr(
        "coalesce(sum(count), 0)", hot_keys_expr
    ).collect()[0]
    return math.ceil(sample_size / samples_per_task), is_in(key_hash, hot_hashes)


def _repartition_by_key(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition by `keys`, allowing Spark to coalesce partitions only for small inputs."""
    spark = rows.sparkSession
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    # A join reshuffles the side with fewer partitions, so use at least the configured number.
    return rows.repartition(
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )
