"""Enrollment totals by grade, aggregated in wide format.

Jobs that compare grades across years or deliveries shuffle one wide row per org and year,
instead of the fifteen rows in the enrollment fact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import ALWAYS_TRUE, array_of, aliased_columns
from chalkmart.model.cells import COUNT
from chalkmart.sources.layouts import GRADE_CODES, GRADE_COLUMNS


def grade_sums(where: str = ALWAYS_TRUE) -> str:
    """Return a SQL aggregate that sums staged rows into an array in grade order.

    An element is null if its grade has no valid values.
    """
    sum_exprs = (
        f"sum(IF({where}, {COUNT.read(column)}, NULL))" for column in GRADE_COLUMNS
    )
    return f"array({', '.join(sum_exprs)})"


def compare_by_grade(
    staged: DataFrame, keys: Sequence[str], **predicates: str
) -> DataFrame:
    """Return one row per key and grade, with a conditional sum for each named predicate."""
    sum_exprs = {name: grade_sums(predicate) for name, predicate in predicates.items()}
    wide_df = staged.groupBy(*keys).agg(
        *aliased_columns(grade_code=array_of(GRADE_CODES), **sum_exprs)
    )
    return wide_df.selectExpr(
        *keys, f"inline(arrays_zip(grade_code, {', '.join(predicates)}))"
    )
