"""Micro-batch handlers that incrementally maintain tables from the attendance feed."""

from pyspark.sql import DataFrame

from chalkmart.functions.dates import MICROSECONDS_PER_DAY, utc_date
from chalkmart.functions.expressions import aliased_columns
from chalkmart.functions.numbers import is_percentage, ratio
from chalkmart.model.dimensions import IS_ALL_STUDENTS, IS_SCHOOL
from chalkmart.model.facts import ATTENDANCE
from chalkmart.operators.checks import pass_fail
from chalkmart.operators.reshape import union_by_name
from chalkmart.plans.refresh.attendance import clean_revisions, upsert_revisions
from chalkmart.sources.warehouse import Draft, Snapshot
from chalkmart.streaming.runner import running_totals, filter_unprocessed

CURRENT_REVISIONS = "live.attendance"
DAILY_QUALITY = "live.attendance_quality"
DISTRICT_ATTENDANCE = "live.district_attendance"

_CHECKED_UPDATES = "ledger.checked_updates"
_ORG_ATTENDANCE = "ledger.org_attendance"
_DISTRICT_KEY = ("dist_code", "school_year", "attend_period")

_QUALITY_CONDITIONS = {
    "updates": "true",
    "late_updates": f"unix_micros(received_at) - unix_micros(revised_at) > {MICROSECONDS_PER_DAY}",
    "bad_keys": f"NOT {ATTENDANCE.has_keys}",
    "rate_failures": f"NOT {is_percentage('attend_rate')}",
    "chronic_failures": f"NOT {is_percentage('pct_chronic_abs_10')}",
}


def keep_current_revisions(draft: Draft, updates: DataFrame) -> None:
    """Upsert the latest revision per key. Withdrawals remain as tombstones to supersede late data."""
    upsert_revisions(draft, CURRENT_REVISIONS, clean_revisions(updates))


def keep_district_attendance(draft: Draft, updates: DataFrame) -> None:
    """Update district totals by adding new school records and retracting superseded ones.

    The sums are exact, so a superseded or withdrawn record is fully reversed, even if its school
    has changed district.
    """
    incoming_df = clean_revisions(
        updates, IS_ALL_STUDENTS, carry=("org_type", "dist_code")
    )
    if result := upsert_revisions(draft, _ORG_ATTENDANCE, incoming_df):
        changes = union_by_name(
            [_signed_deltas(result.won, 1), _signed_deltas(result.outdated, -1)]
        )
        draft.append(
            DISTRICT_ATTENDANCE, _district_sums(changes), condense=_district_sums
        )


def district_attendance(snapshot: Snapshot) -> DataFrame:
    """Return the school count and mean attendance rate per district, year and period."""
    totals_df = _district_sums(snapshot.read(DISTRICT_ATTENDANCE)).filter("schools > 0")
    rate_expr = f"{ratio('rate_sum', 'rates')} AS attend_rate"
    return totals_df.selectExpr(*_DISTRICT_KEY, "schools", rate_expr)


def keep_daily_quality(draft: Draft, updates: DataFrame) -> None:
    """Validate each new update once and accumulate data quality metrics by revision date."""
    cleaned_df = ATTENDANCE.clean(updates, ("update_id", "revised_at", "received_at"))
    checked_df = cleaned_df.selectExpr(
        "update_id",
        f"{utc_date('coalesce(revised_at, received_at)')} AS revised_day",
        *(
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in _QUALITY_CONDITIONS.items()
        ),
    ).dropDuplicates(["update_id"])
    new_df = draft.append(
        _CHECKED_UPDATES,
        filter_unprocessed(checked_df, draft, _CHECKED_UPDATES, "update_id"),
    )
    daily_df = running_totals(
        new_df, draft, DAILY_QUALITY, ("revised_day",), tuple(_QUALITY_CONDITIONS)
    )
    status_expr = pass_fail("bad_keys + rate_failures + chronic_failures")
    draft.replace(
        DAILY_QUALITY, daily_df.selectExpr("*", f"{status_expr} AS pass_fail")
    )


def _signed_deltas(attendance_df: DataFrame, sign: int) -> DataFrame:
    return attendance_df.filter(f"{IS_SCHOOL} AND NOT is_withdrawn").selectExpr(
        *_DISTRICT_KEY,
        f"{sign} AS schools",
        f"IF(attend_rate IS NULL, 0, {sign}) AS rates",
        f"{sign} * attend_rate AS rate_sum",
    )


def _district_sums(changes: DataFrame) -> DataFrame:
    rate_sum = "CAST(sum(rate_sum) AS decimal(18,2))"
    agg_exprs = aliased_columns(
        schools="sum(schools)", rates="sum(rates)", rate_sum=rate_sum
    )
    return changes.groupBy(*_DISTRICT_KEY).agg(*agg_exprs)
