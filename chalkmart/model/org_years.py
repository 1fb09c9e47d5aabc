"""Facts aggregated to their common grain of one row per org and year, to avoid join fan-out."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import ALWAYS_TRUE, aliased_columns
from chalkmart.functions.numbers import mean
from chalkmart.model.dimensions import IS_ALL_STUDENTS, IS_SCHOOL, SCHOOL
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, ORG_YEAR
from chalkmart.model.star import Star
from chalkmart.operators.checks import ConstraintViolation
from chalkmart.operators.grouping import aggregate_by_partition_key
from chalkmart.operators.reshape import union_by_name

SUMMARY_MEANS = ("attend_rate", "avg_days_absent", "pct_chronic_abs_10")
HEADLINE_COLUMNS = (*ORG_YEAR, "total_enrolled", "attend_rate")
MAX_YEARS = 10_000


def enrollment_totals(enrollment: DataFrame) -> DataFrame:
    """Return `total_enrolled` per org and year."""
    return enrollment.groupBy(*ORG_YEAR).agg(
        *aliased_columns(total_enrolled="sum(enrolled)")
    )


def operations_figures(star: Star, where: str = ALWAYS_TRUE) -> DataFrame:
    """Join total enrollment to All Students attendance, averaged across attendance periods.

    Returns a row for every org and year with enrollment. Both sides are grouped by the join keys,
    so the join needs no additional shuffle.
    """
    attendance_df = (
        star.fact(ATTENDANCE, f"{IS_ALL_STUDENTS} AND {where}")
        .groupBy(*ORG_YEAR)
        .agg(*aliased_columns(**{measure: mean(measure) for measure in SUMMARY_MEANS}))
    )
    return enrollment_totals(star.fact(ENROLLMENT, where)).join(
        attendance_df, list(ORG_YEAR), "left"
    )


def filter_to_schools(per_org_df: DataFrame, star: Star) -> DataFrame:
    """Keep only schools, to avoid double-counting districts, and add the school attributes.

    `per_org_df` must already be aggregated by org, so the join has no hot keys.
    """
    return per_org_df.join(star.dimension(SCHOOL).filter(IS_SCHOOL), "org_code")


def sums_per_school(
    rows: DataFrame, star: Star, by: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Aggregate `sum_exprs` per school and `by`, and add the school attributes.

    The aggregation and the join share one shuffle.
    """
    per_org_df = aggregate_by_partition_key(
        rows, SCHOOL.natural_key, by, aliased_columns(**sum_exprs)
    )
    # Aggregated partitions stay small at any scale, so a shuffle hash join avoids both sorts.
    return filter_to_schools(per_org_df.hint("shuffle_hash"), star)


def with_latest_year(rows: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add `latest_year`, the maximum school year in `among` (defaults to `rows`)."""
    years_df = rows if among is None else among
    return rows.withColumn(
        "latest_year", years_df.selectExpr("max(school_year)").scalar()
    )


def yearly_row_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Return `rows_before` and `rows_after` per school year and table (in the `label` column)."""
    combined_df = union_by_name(
        table.selectExpr(
            f"'{name}' AS {label}", "school_year", f"{tables is after} AS is_after"
        )
        for tables in (before, after)
        for name, table in tables.items()
    )
    count_cols = aliased_columns(
        rows_before="count_if(NOT is_after)", rows_after="count_if(is_after)"
    )
    return combined_df.groupBy(label, "school_year").agg(*count_cols)


def collect_school_years(rows: DataFrame) -> list[int]:
    """Collect the distinct school years, which are the rows' partition values, in sorted order.

    Raises `ConstraintViolation` if there are more than `MAX_YEARS`, since that means the column
    contains values that are not years.
    """
    years_df = (
        rows.selectExpr("school_year").filter("school_year IS NOT NULL").distinct()
    )
    years = years_df.orderBy("school_year").take(MAX_YEARS + 1)
    if len(years) > MAX_YEARS:
        raise ConstraintViolation(
            f"over {MAX_YEARS} school years: are a file's columns shifted?"
        )
    return [year for (year,) in years]
