"""Data quality checks on staged values: maximum length and data loss from casting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import literal
from chalkmart.functions.text import is_missing
from chalkmart.model.cells import (
    AMOUNT,
    ANY_NUMBER,
    COUNT,
    DAYS,
    FTE,
    PERCENT,
    NumberFormat,
)
from chalkmart.operators.checks import pass_fail
from chalkmart.operators.reshape import union_by_name, summarize_groups, unpivot_columns
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import (
    DEFAULT_MAX_LENGTH,
    GRADE_COLUMNS,
    MAX_LENGTHS,
    STAGING_COLUMNS,
)

# Maps each measure to its subject, staging columns and the number format used to parse them.
_MEASURES = {
    "grade_cells": ("enrollment", GRADE_COLUMNS, COUNT),
    "attend_rate": ("attendance", ("attend_rate",), PERCENT),
    "cnt_avg_abs": ("attendance", ("cnt_avg_abs",), DAYS),
    "pct_chron_abs_10": ("attendance", ("pct_chron_abs_10",), PERCENT),
    "pct_chron_abs_20": ("attendance", ("pct_chron_abs_20",), PERCENT),
    "fte_total": ("staffing", ("fte_total",), FTE),
    "ind_value": ("expenditures", ("ind_value",), AMOUNT),
}


def length_checks(staging: Staging) -> DataFrame:
    """Check each column against its declared maximum length, which Parquet doesn't enforce."""

    def build_check(subject: str, column: str) -> dict[str, str]:
        max_length = MAX_LENGTHS.get(column, DEFAULT_MAX_LENGTH)
        fail_count = f"count_if(length({column}) > {max_length})"
        return {
            "subject": literal(subject),
            "column_name": literal(column),
            "max_length": literal(max_length),
            "longest": f"max(length({column}))",
            "fail_count": fail_count,
            "pass_fail": pass_fail(fail_count),
        }

    return union_by_name(
        summarize_groups(
            table, [build_check(subject, column) for column in STAGING_COLUMNS[subject]]
        )
        for subject, table in staging.items()
    )


def cast_loss(staging: Staging) -> DataFrame:
    """Count cast outcomes per measure. `misfit_cells` counts numbers that the load casts to null.

    Range checks ignore nulls, so a rate of '1000%' is only reported here.
    """
    return union_by_name(
        _cast_outcome_counts(staging[subject], measure, columns, number_format)
        for measure, (subject, columns, number_format) in _MEASURES.items()
    )


def _cast_outcome_counts(
    table: DataFrame, measure: str, columns: Sequence[str], number_format: NumberFormat
) -> DataFrame:
    conditions = {
        "missing_cells": is_missing("value"),
        "readable_cells": f"{number_format.read('value')} IS NOT NULL",
        "misfit_cells": f"{ANY_NUMBER.read('value')} IS NOT NULL",
        "unreadable_cells": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(conditions.values())
    )
    outcomes = unpivot_columns(table, columns).selectExpr(
        f"CASE {when_clauses} END AS fate"
    )
    counts = (
        f"count_if(fate = {index}) AS {name}" for index, name in enumerate(conditions)
    )
    return outcomes.selectExpr(f"'{measure}' AS measure", *counts)
