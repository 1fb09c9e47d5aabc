"""Processing of enrollment releases, each of which republishes entire school years."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns
from chalkmart.model.facts import (
    ENROLLMENT,
    ORG_YEAR,
    filter_valid_org_years,
    with_school_year,
)
from chalkmart.model.grade_totals import compare_by_grade
from chalkmart.model.org_years import collect_school_years
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name
from chalkmart.plans.loading.star_load import (
    KeyLookups,
    build_fact_rows,
    replace_fact_years,
)
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.warehouse import Draft

RELEASE_KEY = ("school_year", "released_at")


def apply_releases(draft: Draft, releases: DataFrame, keys: KeyLookups) -> list[int]:
    """Overwrite each year of the stored fact that has a newer release, and return those years.

    The ledger tracks applied releases, so stale and duplicate ones rewrite nothing.
    """
    pending = latest_releases(with_school_year(releases))
    if ENROLLMENT.ledger in draft:
        applied = latest_releases(draft.read(ENROLLMENT.ledger))
        pending = (
            pending.join(
                applied.withColumnRenamed("released_at", "applied_at"),
                "school_year",
                "left",
            )
            .filter("applied_at IS NULL OR released_at > applied_at")
            .drop("applied_at")
        )
    pending = checkpoint(pending)
    years = collect_school_years(pending)
    if years:
        released = Lookup(pending, RELEASE_KEY).join(
            with_school_year(releases), "left_semi"
        )
        fact_rows = build_fact_rows(released, ENROLLMENT, keys, carry=("released_at",))
        replace_fact_years(draft, ENROLLMENT, fact_rows, years)
        draft.append(ENROLLMENT.ledger, pending)
    return years


def release_diff(staged: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the enrollment counts that the latest releases would add, remove or change."""
    latest = checkpoint(latest_releases(with_school_year(releases)))
    old = Lookup(latest, ("school_year",)).join(
        filter_valid_org_years(staged), "left_semi"
    )
    new = Lookup(latest, RELEASE_KEY).join(
        filter_valid_org_years(releases), "left_semi"
    )
    sums = compare_by_grade(
        union_by_name([old, new]),
        ORG_YEAR,
        old_enrolled="released_at IS NULL",
        new_enrolled="released_at IS NOT NULL",
    )
    change_type = """CASE
        WHEN old_enrolled IS NULL THEN 'added'
        WHEN new_enrolled IS NULL THEN 'removed'
        ELSE 'changed' END"""
    changed = sums.filter("old_enrolled IS DISTINCT FROM new_enrolled")
    return changed.selectExpr("*", f"{change_type} AS change_type")


def latest_releases(releases: DataFrame) -> DataFrame:
    """Return the latest `released_at` for each `school_year`."""
    valid_releases = releases.filter("school_year IS NOT NULL")
    return valid_releases.groupBy("school_year").agg(
        *aliased_columns(released_at="max(released_at)")
    )
