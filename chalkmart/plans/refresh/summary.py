"""The materialized operations summary, refreshed incrementally by school year."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import is_in
from chalkmart.model.facts import with_school_year
from chalkmart.model.org_years import operations_figures, collect_school_years
from chalkmart.model.star import LiveStar, Star
from chalkmart.operators.reshape import union_by_name
from chalkmart.plans.refresh.amended import amended_attendance, amended_enrollment
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import ALL_STUDENTS
from chalkmart.sources.warehouse import Draft

SUMMARY_TABLE = "report.operations_figures"


def write_summary(draft: Draft, star: Star) -> None:
    """Write the summary table for all years."""
    draft.replace(SUMMARY_TABLE, operations_figures(star), by_year=True)


def refresh_summary(draft: Draft, star: Star, years: Collection[int]) -> None:
    """Recompute the given years without rewriting the other partitions."""
    draft.replace_years(
        SUMMARY_TABLE, operations_figures(star, is_in("school_year", years)), years
    )


def amend_summary(
    draft: Draft, staging: Staging, releases: DataFrame, updates: DataFrame
) -> None:
    """Refresh the summary from staging and all later deliveries, when no fact tables are stored."""
    updates = updates.filter(f"stu_grp = '{ALL_STUDENTS}'")
    amended = {
        "enrollment": amended_enrollment(staging["enrollment"], releases),
        "attendance": amended_attendance(staging["attendance"], updates),
    }
    affected_years = collect_school_years(
        with_school_year(
            union_by_name(df.selectExpr("sy") for df in (releases, updates))
        )
    )
    refresh_summary(draft, LiveStar(draft.spark, amended), affected_years)
