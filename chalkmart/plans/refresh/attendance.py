"""Merge logic for the attendance feed, whose rows update, insert or withdraw individual records.

Updates can be late or duplicated, so the latest revision per key is stored, including withdrawals.
Taking the latest of the stored and incoming revisions is independent of ordering and batching.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import ALWAYS_TRUE, all_not_null
from chalkmart.model.cells import SCHOOL_YEAR
from chalkmart.model.facts import ATTENDANCE, ORG_YEAR
from chalkmart.model.org_years import collect_school_years
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import first_per_key, union_by_name
from chalkmart.plans.loading.star_load import (
    KeyLookups,
    replace_fact_years,
    with_surrogate_keys,
)
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.warehouse import Draft, Snapshot

ATTENDANCE_KEY = (*ORG_YEAR, "student_group", "attend_period")
REJECTED_UPDATES = "quarantine.attendance_updates"
LATEST_FIRST = ("revised_at DESC NULLS LAST", "update_id DESC")


def clean_revisions(
    updates: DataFrame, condition: str = ALWAYS_TRUE, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the updates with valid keys, cleaned the same way as the attendance fact."""
    revision_columns = (
        "update_id",
        "revised_at",
        "is_withdrawn IS TRUE AS is_withdrawn",
    )
    return ATTENDANCE.rows(updates, condition, carry=(*revision_columns, *carry))


class UpsertResult(NamedTuple):
    """The revisions that a batch applied (`won`) and those they superseded (`outdated`)."""

    won: DataFrame
    outdated: DataFrame


def upsert_revisions(
    draft: Draft, table: str, incoming: DataFrame
) -> UpsertResult | None:
    """Append revisions that are new or supersede a stored one. Return None if nothing is written.

    Superseded revisions remain until compaction, so read the table with `current_revisions`.
    """
    if table not in draft:
        applied = draft.replace(table, _latest_per_key(incoming), by_year=True)
        return UpsertResult(applied, applied.limit(0))
    incoming = checkpoint(_latest_per_key(incoming))
    stored = _build_key_lookup(incoming).join(
        draft.read_years(table, collect_school_years(incoming)), "left_semi"
    )
    candidates = union_by_name(
        [_latest_per_key(stored), incoming.selectExpr("*", "true AS is_new")]
    )
    # Each key has at most two rows here. Ties favor the stored row, so replays are ignored.
    order_by = ", ".join((*LATEST_FIRST, "is_new NULLS FIRST"))
    is_revised = f"first(is_new) OVER (PARTITION BY {', '.join(ATTENDANCE_KEY)} ORDER BY {order_by})"
    revised = checkpoint(
        candidates.selectExpr("*", f"{is_revised} AS is_revised").filter("is_revised")
    )
    if revised.isEmpty():
        return None
    applied, superseded = (
        revised.filter(condition).selectExpr(*incoming.columns)
        for condition in ("is_new", "is_new IS NULL")
    )
    return UpsertResult(
        draft.append(table, applied, by_year=True, condense=_latest_per_key), superseded
    )


def current_revisions(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the latest revision per key. A single folder is already deduplicated."""
    stored = snapshot.read(table)
    return (
        _latest_per_key(stored) if len(snapshot.tables[table].folders) > 1 else stored
    )


def merge_updates(draft: Draft, updates: DataFrame, keys: KeyLookups) -> list[int]:
    """Merge updates into the stored attendance fact, and return the years rewritten.

    Only updates newer than their ledger entry apply, so stale and duplicate ones rewrite nothing.
    """
    result = upsert_revisions(draft, ATTENDANCE.ledger, clean_revisions(updates))
    years = collect_school_years(result.won) if result else []
    if years:
        stored = draft.read_years(ATTENDANCE.table, years)
        unchanged = _build_key_lookup(result.won).join(stored, "left_anti")
        upserts = result.won.filter("NOT is_withdrawn").drop(
            "revised_at", "is_withdrawn"
        )
        merged = unchanged.unionByName(with_surrogate_keys(upserts, ATTENDANCE, keys))
        replace_fact_years(draft, ATTENDANCE, merged, years)
    return years


def set_aside_unusable(draft: Draft, updates: DataFrame) -> None:
    """Quarantine updates with a missing org, school year or student group, skipping duplicates."""
    rejected = updates.filter(
        f"NOT {all_not_null('org_code', 'stu_grp', SCHOOL_YEAR)}"
    ).distinct()
    if REJECTED_UPDATES in draft:
        rejected = rejected.join(draft.read(REJECTED_UPDATES), "update_id", "left_anti")
    draft.append(REJECTED_UPDATES, rejected)


def _latest_per_key(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ATTENDANCE_KEY, LATEST_FIRST)


def _build_key_lookup(rows: DataFrame) -> Lookup:
    return Lookup(rows.selectExpr(*ATTENDANCE_KEY), ATTENDANCE_KEY, null_matches=True)
