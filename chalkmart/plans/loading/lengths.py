"""Enforce declared string length limits, since Parquet does not."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import literal, aliased_columns
from chalkmart.model.schemas import TEXT_LENGTHS
from chalkmart.operators.checks import ConstraintViolation
from chalkmart.operators.reshape import union_by_name, unpivot_groups
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.warehouse import Snapshot

LENGTH_VIOLATION_SCHEMA = (
    "obj string, column_name string, bad_value string, max_length int, row_count bigint"
)


class LengthViolation(ConstraintViolation):
    """Raised when strings exceed their column's maximum length.

    `values` holds the untruncated values, with schema `LENGTH_VIOLATION_SCHEMA`.
    """

    def __init__(self, values: DataFrame):
        super().__init__(f"{values.count()} values are longer than their columns allow")
        self.values = values


def enforce_lengths(snapshot: Snapshot) -> None:
    """Raise `LengthViolation` if any string in a dimension or fact exceeds its length limit."""
    violations_df = union_by_name(
        _find_length_violations(snapshot, table) for table in TEXT_LENGTHS
    )
    counts_df = checkpoint(
        violations_df.groupBy(*violations_df.columns).agg(
            *aliased_columns(row_count="count(*)")
        )
    )
    if not counts_df.isEmpty():
        raise LengthViolation(counts_df)


def _find_length_violations(snapshot: Snapshot, table: str) -> DataFrame:
    limits = TEXT_LENGTHS[table].items()
    invalid_df = snapshot.read(table).filter(
        " OR ".join(f"length({column}) > {limit}" for column, limit in limits)
    )
    column_groups = [
        {
            "obj": literal(table),
            "column_name": literal(column),
            "bad_value": column,
            "max_length": literal(limit),
        }
        for column, limit in limits
    ]
    return unpivot_groups(invalid_df, (), column_groups).filter(
        "length(bad_value) > max_length"
    )
