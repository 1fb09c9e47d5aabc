"""Denormalized fact views, with flags that distinguish rollup rows from detail rows."""

from pyspark.sql import DataFrame

from chalkmart.model.dimensions import DATE, SCHOOL
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, EXPENDITURES, STAFFING
from chalkmart.model.org_years import (
    SUMMARY_MEANS,
    enrollment_totals,
    operations_figures,
)
from chalkmart.model.star import Star

_YEAR_COLUMNS = ("school_year", "sy_label")
_ORG_COLUMNS = (
    "org_code",
    "org_name AS school_name",
    "org_type",
    "dist_name AS district_name",
)


def enrollment(star: Star) -> DataFrame:
    """Return enrollment per org, year and grade."""
    grade_columns = ("grade_code", "grade_label", "grade_order")
    return star.described(ENROLLMENT).selectExpr(
        *_YEAR_COLUMNS, *_ORG_COLUMNS, *grade_columns, "enrolled"
    )


def enrollment_by_school(star: Star) -> DataFrame:
    """Return total enrollment per org and year, including both district and school rows."""
    totals = enrollment_totals(star.fact(ENROLLMENT))
    return _with_names(totals, star).selectExpr(
        *_YEAR_COLUMNS, *_ORG_COLUMNS, "total_enrolled"
    )


def attendance(star: Star) -> DataFrame:
    """Return attendance per org, year, period and student group."""
    return star.described(ATTENDANCE).selectExpr(
        *_YEAR_COLUMNS,
        *_ORG_COLUMNS,
        "student_group",
        "is_all_students",
        "attend_period",
        *ATTENDANCE.measures,
    )


def staffing(star: Star) -> DataFrame:
    """Return full-time equivalents per org, year and job class."""
    job_columns = ("jobclass_cat", "jobclass", "is_all")
    return star.described(STAFFING).selectExpr(
        *_YEAR_COLUMNS, *_ORG_COLUMNS, *job_columns, "fte_total"
    )


def expenditures(star: Star) -> DataFrame:
    """Return spending indicators per district and year."""
    return star.described(EXPENDITURES).selectExpr(
        *_YEAR_COLUMNS,
        "dist_name AS district_name",
        "ind_cat AS category",
        "ind_subcat AS subcategory",
        "ind_value AS value",
        "ind_value_type AS value_type",
    )


def operations_summary(star: Star) -> DataFrame:
    """Return total enrollment and All Students attendance across all periods, per org and year."""
    metrics = _with_names(operations_figures(star), star)
    return metrics.selectExpr(
        *_YEAR_COLUMNS, *_ORG_COLUMNS, "total_enrolled", *SUMMARY_MEANS
    )


def _with_names(org_years: DataFrame, star: Star) -> DataFrame:
    return DATE.with_derived(org_years).join(star.dimension(SCHOOL), "org_code")
