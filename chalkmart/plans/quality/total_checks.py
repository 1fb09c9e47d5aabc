"""Reconciliation of published totals against their detail values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import pushdown_barrier, aliased_columns
from chalkmart.functions.text import is_missing
from chalkmart.model.cells import COUNT, GRADE_CELLS
from chalkmart.model.dimensions import IS_ALL_JOBS, IS_DISTRICT, IS_SCHOOL
from chalkmart.model.facts import (
    EXPENDITURES,
    IS_TOTAL_SPEND,
    ORG_YEAR,
    STAFFING,
    filter_valid_org_years,
)
from chalkmart.model.grade_totals import compare_by_grade
from chalkmart.model.star import Star

# Maximum rounding error of a single published value.
_FTE_TOLERANCE = "0.05"
_SPEND_TOLERANCE = "0.5"


def grade_sum_mismatch(enrollment: DataFrame) -> DataFrame:
    """Return staged rows whose published total differs from the grade sum used in reports."""
    populated_cells = f"filter({GRADE_CELLS}, cell -> NOT {is_missing('cell')})"
    counts = f"transform({populated_cells}, cell -> {COUNT.read('cell')})"
    return (
        filter_valid_org_years(enrollment)
        .selectExpr(*ORG_YEAR, "total_cnt", f"{pushdown_barrier(counts)} AS counts")
        .selectExpr(
            *ORG_YEAR,
            f"{COUNT.read('total_cnt')} AS stated_total",
            "aggregate(counts, 0L, (total, pupils) -> total + coalesce(pupils, 0)) AS grade_sum",
            "stated_total - grade_sum AS difference",
            "size(filter(counts, pupils -> pupils IS NULL)) AS unreadable_cells",
        )
        .filter("difference <> 0")
    )


def district_rollup_mismatch(enrollment: DataFrame) -> DataFrame:
    """Return grades where a district's reported enrollment differs from the sum of its schools."""
    sums = compare_by_grade(
        filter_valid_org_years(enrollment).filter("dist_code IS NOT NULL"),
        ("dist_code", "school_year"),
        district_enrolled=IS_DISTRICT,
        school_enrolled=IS_SCHOOL,
    )
    difference = "coalesce(district_enrolled, 0) - coalesce(school_enrolled, 0)"
    return sums.selectExpr("*", f"{difference} AS difference").filter("difference <> 0")


def staffing_total_mismatch(star: Star) -> DataFrame:
    """Return staffing totals that differ from their job class sum beyond rounding tolerance."""
    df = star.fact(STAFFING).selectExpr(
        *ORG_YEAR, "jobclass_cat", "jobclass", "fte_total"
    )
    return _find_total_mismatches(
        df, ORG_YEAR, "fte_total", IS_ALL_JOBS, _FTE_TOLERANCE
    )


def spend_total_mismatch(star: Star) -> DataFrame:
    """Return spending totals that differ from their subcategory sum beyond rounding tolerance."""
    keys = (*ORG_YEAR, "ind_cat")
    amounts = star.fact(EXPENDITURES, "ind_value_type = 'Amount'")
    df = amounts.selectExpr(*keys, "ind_subcat", "ind_value")
    mismatches = _find_total_mismatches(
        df, keys, "ind_value", IS_TOTAL_SPEND, _SPEND_TOLERANCE
    )
    return mismatches.withColumnsRenamed(
        {"org_code": "dist_code", "ind_cat": "category"}
    )


def _find_total_mismatches(
    df: DataFrame, keys: Sequence[str], measure: str, is_total: str, tolerance: str
) -> DataFrame:
    """Compare each distinct stated total with the sum of its deduplicated detail rows.

    `unreadable_cells` counts blank, suppressed or non-numeric detail values. The sum excludes them,
    so a mismatch only proves that a published value is wrong when this count is zero.
    """
    keyed = df.selectExpr(
        f"struct({', '.join(keys)}) AS key", f"* EXCEPT ({', '.join(keys)})"
    )
    totals = (
        keyed.filter(is_total)
        .selectExpr("key", f"{measure} AS stated_total")
        .distinct()
    )
    details = keyed.filter(f"NOT {is_total}").distinct().groupBy("key")
    sums = details.agg(
        *aliased_columns(
            detail_sum=f"sum({measure})",
            unreadable_cells=f"count_if({measure} IS NULL)",
            leeway=f"(count({measure}) + 1) * {tolerance}",
        )
    )
    compared = totals.join(sums, "key").selectExpr(
        "*", "stated_total - detail_sum AS difference"
    )
    return compared.filter("abs(difference) > leeway").selectExpr(
        "key.*", "stated_total", "detail_sum", "difference", "unreadable_cells"
    )
