"""Read-only checks run after a staging load. Most derive from a single table of value counts."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import (
    pushdown_barrier,
    is_in,
    literal,
    aliased_columns,
)
from chalkmart.functions.numbers import to_number
from chalkmart.functions.text import is_well_formed_code
from chalkmart.operators.reshape import constant_table, union_by_name, unpivot_columns
from chalkmart.operators.together import run_concurrently
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import STAGING_COLUMNS, SUBJECTS
from chalkmart.sources.warehouse import Draft

ColumnSelection = Mapping[str, Sequence[str]]
"""Staged column names by subject."""

PREVIEW_ROWS = 5
YEAR_COLUMNS = dict.fromkeys(SUBJECTS, ("sy",))
CODE_COLUMNS = dict.fromkeys(("enrollment", "staffing"), ("dist_code",))
LABEL_COLUMNS = {"attendance": ("stu_grp",), "staffing": ("jobclass_cat",)}

# Each subject's primary measure and the target type for its cast check.
TRIAL_CASTS = {
    "enrollment": ("total_cnt", "int"),
    "attendance": ("attend_rate", "decimal(10,2)"),
    "staffing": ("fte_total", "decimal(10,2)"),
    "expenditures": ("ind_value", "decimal(18,2)"),
}
MEASURE_COLUMNS = {subject: (column,) for subject, (column, _) in TRIAL_CASTS.items()}


def value_counts(staging: Staging, *selections: ColumnSelection) -> DataFrame:
    """Count rows per `subject`, `column_name` and raw `value`, scanning each table once."""
    columns_by_subject = defaultdict(list)
    for selection in selections:
        for subject, columns in selection.items():
            columns_by_subject[subject] += columns
    return union_by_name(
        unpivot_columns(staging[subject], columns)
        .groupBy("column_name", "value")
        .agg(*aliased_columns(subject=literal(subject), row_count="count(*)"))
        for subject, columns in columns_by_subject.items()
    )


def preview(staging: Staging, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `num_rows` rows per table, each as an array of column values."""
    return union_by_name(
        table.limit(num_rows).selectExpr(
            f"'{subject}' AS table_name",
            f"array({', '.join(STAGING_COLUMNS[subject])}) AS cells",
        )
        for subject, table in staging.items()
    )


def district_codes(counts: DataFrame) -> DataFrame:
    """List district codes, flagging those malformed by padding or by being imported as numbers."""
    return counts.filter(_selection_condition(CODE_COLUMNS)).selectExpr(
        "subject AS table_name",
        "value AS dist_code",
        "row_count",
        f"{is_well_formed_code('value')} AS is_well_formed",
    )


def rows_by_year(counts: DataFrame) -> DataFrame:
    """Return row counts ordered by source and raw year, to expose missing or incomplete years."""
    year_counts = counts.filter(_selection_condition(YEAR_COLUMNS))
    return year_counts.selectExpr(
        "subject AS src", "value AS sy", "row_count AS n"
    ).orderBy("src", "sy")


def cast_failures(counts: DataFrame) -> DataFrame:
    """Return the raw values of the primary measures that fail a numeric cast."""
    failures = counts.selectExpr(
        "*", f"{pushdown_barrier(_cast_failure_condition())} AS fails"
    ).filter("fails")
    return failures.selectExpr("column_name", "value AS raw_value", "row_count")


def subgroups(counts: DataFrame) -> DataFrame:
    """List student groups and job categories in sorted order, including rollup labels."""
    label_counts = counts.filter(_selection_condition(LABEL_COLUMNS))
    subgroup_counts = label_counts.selectExpr(
        "subject AS src", "value AS subgroup", "row_count"
    )
    return subgroup_counts.orderBy("src", "subgroup")


def column_profile(staging: Staging) -> DataFrame:
    """Profile the row count, null count, string min/max and distinct count of every column.

    The distinct count is exact: staging columns have such low cardinality that counting values is
    cheaper than feeding every cell to an approximate sketch.
    """
    columns_by_subject = {subject: STAGING_COLUMNS[subject] for subject in staging}
    counts = _with_zero_counts(
        value_counts(staging, columns_by_subject), columns_by_subject
    )
    return counts.groupBy("subject", "column_name").agg(
        *aliased_columns(
            row_count="sum(row_count)",
            null_count="sum(IF(value IS NULL, row_count, 0))",
            min_text="min(value)",
            max_text="max(value)",
            distinct_estimate="count(value)",
        )
    )


def verify_staging(draft: Draft, staging: Staging) -> DataFrame:
    """Write all check results to the `verify` layer and return a per-table summary."""
    all_code_columns = dict.fromkeys(SUBJECTS, ("dist_code",))
    counts = checkpoint(
        value_counts(
            staging, YEAR_COLUMNS, all_code_columns, MEASURE_COLUMNS, LABEL_COLUMNS
        )
    )
    checks = {
        "verify.summary": _summary(counts),
        "verify.preview": preview(staging),
        "verify.district_codes": district_codes(counts),
        "verify.rows_by_year": rows_by_year(counts),
        "verify.cast_failures": cast_failures(counts),
        "verify.subgroups": subgroups(counts),
    }
    run_concurrently(
        draft.spark, [partial(draft.replace, *check) for check in checks.items()]
    )
    return draft.read("verify.summary")


def _summary(counts: DataFrame) -> DataFrame:
    label_count_expr = (
        f"count(value) FILTER (WHERE {_selection_condition(LABEL_COLUMNS)})"
    )
    metrics = aliased_columns(
        row_count="sum(row_count) FILTER (WHERE column_name = 'sy')",
        district_codes="count(value) FILTER (WHERE column_name = 'dist_code')",
        year_values="count(value) FILTER (WHERE column_name = 'sy')",
        uncastable_values=f"count_if({_cast_failure_condition()})",
        subgroups=f"IF({is_in('subject', LABEL_COLUMNS)}, {label_count_expr}, NULL)",
    )
    summary = _with_zero_counts(counts, YEAR_COLUMNS).groupBy("subject").agg(*metrics)
    return summary.withColumnRenamed("subject", "table_name")


def _with_zero_counts(counts: DataFrame, selection: ColumnSelection) -> DataFrame:
    """Add a zero-count row for each column so that empty tables still appear in the output."""
    rows = [
        (subject, column, 0)
        for subject, columns in selection.items()
        for column in columns
    ]
    zero_counts = constant_table(
        counts.sparkSession, ("subject", "column_name", "row_count"), rows
    )
    return union_by_name([counts, zero_counts])


def _selection_condition(selection: ColumnSelection) -> str:
    return " OR ".join(
        f"(subject = '{subject}' AND {is_in('column_name', columns)})"
        for subject, columns in selection.items()
    )


def _cast_failure_condition() -> str:
    any_cast_fails = " OR ".join(
        f"(column_name = '{column}' AND {to_number('value', data_type)} IS NULL)"
        for column, data_type in TRIAL_CASTS.values()
    )
    return f"value IS NOT NULL AND ({any_cast_fails})"
