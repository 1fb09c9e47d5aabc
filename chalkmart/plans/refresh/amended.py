"""Staging data with later deliveries applied, for reports or rebuilds that should include them.

All columns remain strings and no tables are written, so the result can be used in place of staging.
"""

from pyspark.sql import DataFrame

from chalkmart.model.facts import ORG_YEAR, filter_valid_org_years, with_school_year
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import first_per_key, union_by_name
from chalkmart.plans.refresh.attendance import LATEST_FIRST
from chalkmart.plans.refresh.enrollment import RELEASE_KEY, latest_releases
from chalkmart.sources.folders import checkpoint

_STAGED_ATTENDANCE_KEY = (*ORG_YEAR, "stu_grp", "attend_period")


def amended_enrollment(staged: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the staged rows, with each republished year replaced by its latest release."""
    latest = checkpoint(latest_releases(with_school_year(releases)))
    unchanged = Lookup(latest, ("school_year",)).join(
        with_school_year(staged), "left_anti"
    )
    released = Lookup(latest, RELEASE_KEY).join(with_school_year(releases), "left_semi")
    return union_by_name([unchanged, released]).selectExpr(*staged.columns)


def amended_attendance(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the staged rows, with the latest update per key upserted and withdrawals removed."""
    valid_updates = filter_valid_org_years(updates).filter("stu_grp IS NOT NULL")
    latest = checkpoint(
        first_per_key(valid_updates, _STAGED_ATTENDANCE_KEY, LATEST_FIRST)
    )
    updated_keys = Lookup(
        latest.selectExpr(*_STAGED_ATTENDANCE_KEY),
        _STAGED_ATTENDANCE_KEY,
        null_matches=True,
    )
    unchanged = updated_keys.join(with_school_year(staged), "left_anti")
    return union_by_name(
        [unchanged, latest.filter("is_withdrawn IS NOT TRUE")]
    ).selectExpr(*staged.columns)
