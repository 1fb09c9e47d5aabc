"""Partitioning a corpus into contiguous, size-balanced shards using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.expressions import aliased_columns
from chalkmart.llm.expressions import TEXT
from chalkmart.sources.folders import checkpoint

TEXT_SIZE = f"octet_length({TEXT}) + 1L"
"""Document size in UTF-8 bytes, plus one for the trailing separator."""


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: str = TEXT_SIZE,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace `shard` (0 to `num_shards` - 1) and `slot` (0-based index within the shard).

    Rows are sorted by `order`, and their cumulative size is split into equal ranges. Each row is
    assigned to the shard containing its midpoint, so a shard's size differs from the mean by at most
    the largest row. Shards can be empty if a row exceeds the mean. `size` and `order` are SQL
    expressions.

    Nulls sort first. A size that is null or below 1 counts as 1, as does null text. Rows that tie in
    `order`, including duplicates, keep their input order and get separate slots. Empty input returns
    an empty DataFrame. Other columns pass through, regardless of name, at the cost of one shuffle.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Checkpoint to keep the `arrival` ids stable. As a tie-breaker, they let a skewed key span many
    # range partitions, even if it covers a third of the rows.
    indexed_df = checkpoint(
        df.selectExpr(
            f"struct({', '.join(_passthrough_columns(df))}) AS whole",
            f"bigint(greatest({size}, 1)) AS size",
            f"struct({', '.join(order)}) AS key",
            "monotonically_increasing_id() AS arrival",
        )
    )
    assignments_df = _assign_shard_slots(indexed_df.drop("whole"), num_shards)
    return indexed_df.join(assignments_df, "arrival").selectExpr(
        "whole.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _assign_shard_slots(sizes_df: DataFrame, num_shards: int) -> DataFrame:
    """Compute `shard` and `slot` for each `arrival` id from running totals per range partition."""
    partitioned_df = sizes_df.repartitionByRange("key", "arrival")
    checkpointed_df = checkpoint(
        partitioned_df.selectExpr("*", "spark_partition_id() AS part")
    )
    window_spec = (
        "OVER (PARTITION BY part ORDER BY key, arrival ROWS UNBOUNDED PRECEDING)"
    )
    doubled_midpoint_expr = "CAST(2 * (bytes_before + bytes) - size AS decimal(20))"
    sharded_df = (
        checkpointed_df.selectExpr(
            "*", f"sum(size) {window_spec} AS bytes", f"count(*) {window_spec} AS rows"
        )
        .join(F.broadcast(_range_offsets(checkpointed_df)), "part")
        .selectExpr(
            "arrival",
            "rows_before + rows AS number",
            f"int({doubled_midpoint_expr} * {num_shards} DIV (2 * all_bytes)) AS shard",
        )
    )
    shard_starts_df = checkpoint(
        sharded_df.groupBy("shard").agg(*aliased_columns(first_number="min(number)"))
    )
    joined_df = sharded_df.join(F.broadcast(shard_starts_df), "shard")
    return joined_df.selectExpr("arrival", "shard", "number - first_number AS slot")


def _range_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return the starting byte and row offsets of each range partition.

    The global windows run in a single task, but only over one row per partition.
    """
    totals_df = partitioned_df.groupBy("part").agg(
        *aliased_columns(bytes="sum(size)", rows="count(*)")
    )
    return checkpoint(
        totals_df.selectExpr(
            "part",
            "sum(bytes) OVER (ORDER BY part) - bytes AS bytes_before",
            "sum(rows) OVER (ORDER BY part) - rows AS rows_before",
            "sum(bytes) OVER () AS all_bytes",
        )
    )


def _passthrough_columns(df: DataFrame) -> list[str]:
    names = (name for name in df.columns if name.lower() not in ("shard", "slot"))
    return [f"`{name.replace('`', '``')}`" for name in names]
