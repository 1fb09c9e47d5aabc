"""Orchestration of an incremental refresh: dimensions first, then facts, then derived tables."""

from functools import partial

from pyspark.sql import DataFrame

from chalkmart.model.facts import FACTS, referenced_dimensions
from chalkmart.model.star import StoredStar
from chalkmart.operators.together import run_concurrently
from chalkmart.plans.refresh.attendance import merge_updates, set_aside_unusable
from chalkmart.plans.refresh.dimensions import upsert_dimensions
from chalkmart.plans.refresh.enrollment import apply_releases
from chalkmart.plans.refresh.summary import SUMMARY_TABLE, refresh_summary
from chalkmart.sources.warehouse import Draft

_CHANGE_HANDLERS = {"enrollment": apply_releases, "attendance": merge_updates}


def apply_changes(
    draft: Draft, releases: DataFrame | None = None, updates: DataFrame | None = None
) -> list[int]:
    """Apply enrollment releases, attendance updates or both, and return the years rewritten.

    This is idempotent, and the result does not depend on how changes are ordered or batched.
    """
    inputs = {"enrollment": releases, "attendance": updates}
    deliveries = {subject: df for subject, df in inputs.items() if df is not None}
    facts = [fact for fact in FACTS if fact.subject in deliveries]
    setup_tasks = [
        partial(upsert_dimensions, draft, referenced_dimensions(facts), deliveries)
    ]
    if updates is not None:
        setup_tasks.append(partial(set_aside_unusable, draft, updates))
    key_lookups = run_concurrently(draft.spark, setup_tasks)[0]
    fact_tasks = [
        partial(_CHANGE_HANDLERS[subject], draft, df, key_lookups)
        for subject, df in deliveries.items()
    ]
    years = sorted(set().union(*run_concurrently(draft.spark, fact_tasks)))
    if years and SUMMARY_TABLE in draft:
        refresh_summary(draft, StoredStar(deliveries, draft), years)
    return years
