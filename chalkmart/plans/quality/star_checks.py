"""Datasets for the dashboard's data quality page."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import ALWAYS_TRUE, literal
from chalkmart.functions.numbers import is_percentage
from chalkmart.model.dimensions import SCHOOL
from chalkmart.model.facts import (
    ATTENDANCE,
    ENROLLMENT,
    EXPENDITURES,
    IS_TOTAL_SPEND,
    STAFFING,
    Fact,
)
from chalkmart.model.star import Star
from chalkmart.operators.checks import ForeignKeyRule, RowRule, UniqueRule, run_checks
from chalkmart.operators.reshape import union_by_name


@dataclass(frozen=True)
class MeasureCheck:
    """A check on one measure, applied to the rows that match `scope`.

    If `issue` is set, the dashboard also lists the failing rows.
    """

    name: str
    fact: Fact
    measure: str
    is_wrong: str
    issue: str | None = None
    scope: str = ALWAYS_TRUE

    @property
    def applies(self) -> str:
        return f"({self.scope} AND {self.measure} IS NOT NULL)"

    @property
    def fails(self) -> str:
        return f"({self.scope} AND {self.is_wrong})"


# Measure checks, with their dashboard display names. Null values never fail these checks.
MEASURE_CHECKS = (
    MeasureCheck(
        "Enrollment non-negative",
        ENROLLMENT,
        "enrolled",
        "enrolled < 0",
        "Negative enrollment",
    ),
    MeasureCheck(
        "Attendance rate 0-100",
        ATTENDANCE,
        "attend_rate",
        f"NOT {is_percentage('attend_rate')}",
        "Attendance rate out of range",
    ),
    MeasureCheck(
        "Chronic absence 0-100",
        ATTENDANCE,
        "pct_chronic_abs_10",
        f"NOT {is_percentage('pct_chronic_abs_10')}",
    ),
    MeasureCheck(
        "Staffing FTE non-negative",
        STAFFING,
        "fte_total",
        "fte_total < 0",
        "Negative FTE",
    ),
    MeasureCheck(
        "Per-pupil spend positive",
        EXPENDITURES,
        "ind_value",
        "ind_value <= 0",
        scope=IS_TOTAL_SPEND,
    ),
)
# Dashboard display names of the two org key checks.
SCHOOL_KEY_CHECK = "Enrollment school FK valid"
SCHOOL_CODE_CHECK = "School codes unique"


def named_checks(
    star: Star, checks: Sequence[MeasureCheck] = MEASURE_CHECKS
) -> DataFrame:
    """Return the failure count and status of each measure check and the two org key checks."""
    (school_key,) = star.join_key(SCHOOL)
    rules = [
        *(RowRule(check.name, check.fact.table, check.fails) for check in checks),
        ForeignKeyRule(SCHOOL_KEY_CHECK, ENROLLMENT.table, school_key, SCHOOL.table),
        UniqueRule(SCHOOL_CODE_CHECK, SCHOOL.table, SCHOOL.natural_key),
    ]
    tables = {fact.table: star.fact(fact) for fact in star.facts}
    tables[SCHOOL.table] = star.dimension(SCHOOL)
    return run_checks(tables.__getitem__, rules)


def failing_values(
    star: Star, checks: Sequence[MeasureCheck] = MEASURE_CHECKS
) -> DataFrame:
    """Return each value that fails a check, with its org and year."""
    return union_by_name(
        star.described(check.fact, check.fails).selectExpr(
            f"{literal(check.name)} AS check_name",
            "org_code",
            "org_name AS school_name",
            "school_year",
            f"CAST({check.measure} AS string) AS bad_value",
        )
        for check in checks
    )


def flagged_rows(star: Star) -> DataFrame:
    """Return the failing values of checks that define an `issue`, for the dashboard drill-down."""
    issue_checks = [
        replace(check, name=check.issue) for check in MEASURE_CHECKS if check.issue
    ]
    return (
        failing_values(star, issue_checks)
        .withColumnRenamed("check_name", "issue")
        .drop("org_code")
    )


def row_reconciliation(star: Star) -> DataFrame:
    """Compare staging and fact row counts. Only enrollment, unpivoted by grade, can gain rows."""
    return union_by_name(
        star.staging[fact.subject]
        .selectExpr(f"'{fact.subject}' AS subject", "count(*) AS staging_rows")
        .withColumn("fact_rows", star.fact(fact).selectExpr("count(*)").scalar())
        for fact in star.facts
    )


def coverage(star: Star) -> DataFrame:
    """Return the first year, last year and distinct year count of each fact table."""
    return union_by_name(
        star.fact(fact).selectExpr(
            f"'{fact.subject}' AS subject",
            "min(school_year) AS first_year",
            "max(school_year) AS last_year",
            "count(DISTINCT school_year) AS years_covered",
        )
        for fact in star.facts
    )
