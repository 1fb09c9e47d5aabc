"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import array_of, aliased_columns
from chalkmart.sources.folders import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend `output_col`, a bigint column of consecutive row numbers starting at `after + 1`.

    `order_by` must uniquely order the rows. They are range-partitioned, numbered within each
    partition and offset using the partition row counts. The partitions are checkpointed first, so
    losing an executor cannot change the numbering.
    """
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _id",
    )
    sorted_df = checkpoint(df.orderBy(*order_by).selectExpr("*", *position_exprs))
    row_number_expr = (
        f"{after} + 1 + _id + {array_of(_partition_offsets(sorted_df))}[_range]"
    )
    return sorted_df.selectExpr(f"{row_number_expr} AS {output_col}", *df.columns)


def _partition_offsets(sorted_df: DataFrame) -> list[int]:
    """Return the per-partition offsets that convert `_id` values to global row positions."""
    offsets = [0] * max(sorted_df.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        stats_df = sorted_df.groupBy("_range").agg(
            *aliased_columns(first_id="min(_id)", size="count(*)")
        )
        position = 0
        for partition_id, first_id, row_count in sorted(stats_df.collect()):
            offsets[partition_id] = position - first_id
            position += row_count
    return offsets
