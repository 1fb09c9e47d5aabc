"""Incrementally load delivered files into the stored star schema."""

from functools import partial

from pyspark.sql import DataFrame

from chalkmart.model.dimensions import DIMENSIONS, SCHOOL
from chalkmart.model.facts import EXPENDITURES, FACTS, Fact
from chalkmart.model.org_years import collect_school_years
from chalkmart.model.star import StoredStar
from chalkmart.operators.checks import enforce
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name
from chalkmart.operators.together import run_concurrently
from chalkmart.plans.loading.star_load import (
    KeyLookups,
    build_fact_rows,
    replace_fact_years,
)
from chalkmart.plans.refresh.dimensions import upsert_dimensions
from chalkmart.plans.refresh.summary import SUMMARY_TABLE, refresh_summary
from chalkmart.plans.staging.arrivals import stage_arrivals
from chalkmart.plans.staging.deliveries import read_staging
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.warehouse import Draft


def add_deliveries(
    draft: Draft,
    files: DataFrame,
    lines: DataFrame,
    run: int,
    outside: Staging | None = None,
) -> list[int]:
    """Stage new files, load their rows into dimensions and facts, and return the affected years.

    The star schema must already contain everything the warehouse has staged. If it was loaded from
    external staging data, pass that as `outside`.

    The result matches a full rebuild, but existing surrogate keys are preserved. Previously loaded
    files are skipped, so reruns are idempotent. A redelivered file replaces its earlier fact rows;
    dimensions retain the members and attributes from the earlier version.
    """
    prior_sources = [read_staging(draft), outside or {}]
    existing_orgs_df = draft.read(SCHOOL.table)
    batch = stage_arrivals(draft, files, lines, run)
    if batch is None:
        return []
    keys = upsert_dimensions(draft, DIMENSIONS, batch.added)
    # Backfill previously unmatched expenditures whose district is now in the org dimension.
    new_orgs_df = draft.read(SCHOOL.table).join(
        existing_orgs_df, "org_code", "left_anti"
    )
    district_lookup = Lookup(
        checkpoint(new_orgs_df.selectExpr("org_code AS dist_code")), ("dist_code",)
    )
    subject = EXPENDITURES.subject
    backfill_dfs = [
        district_lookup.join(source[subject], "left_semi")
        for source in prior_sources
        if subject in source
    ]
    inserts = {
        **batch.added,
        subject: union_by_name([batch.added[subject], *backfill_dfs]),
    }

    def apply_changes(fact: Fact) -> list[int]:
        superseded_df = batch.withdrawn.get(fact.subject)
        years_with_deletes = (
            []
            if superseded_df is None
            else _delete_fact_rows(draft, fact, superseded_df, keys)
        )
        return years_with_deletes + _add(draft, fact, inserts[fact.subject], keys)

    years_per_fact = run_concurrently(
        draft.spark, [partial(apply_changes, fact) for fact in FACTS]
    )
    affected_years = sorted(set().union(*years_per_fact))
    if affected_years and SUMMARY_TABLE in draft:
        refresh_summary(draft, StoredStar(inserts, draft), affected_years)
    return affected_years


def _add(draft: Draft, fact: Fact, staged_df: DataFrame, keys: KeyLookups) -> list[int]:
    """Append fact rows without rewriting existing files, and return the affected years."""
    written_df = draft.append(
        fact.table, build_fact_rows(staged_df, fact, keys), by_year=True
    )
    enforce(
        lambda table: written_df if table == fact.table else draft.read(table),
        fact.constraints,
    )
    return collect_school_years(written_df)


def _delete_fact_rows(
    draft: Draft, fact: Fact, staged_df: DataFrame, keys: KeyLookups
) -> list[int]:
    """Delete one occurrence of each row, preserving identical rows loaded from other files."""
    outdated_df = build_fact_rows(staged_df, fact, keys)
    affected_years = collect_school_years(outdated_df)
    if affected_years:
        remaining_df = draft.read_years(fact.table, affected_years).exceptAll(
            outdated_df
        )
        replace_fact_years(draft, fact, remaining_df, affected_years)
    return affected_years
