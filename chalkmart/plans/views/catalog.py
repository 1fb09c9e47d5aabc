"""Catalog of the ten views, with helpers to register them and publish them atomically."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from chalkmart.model.dimensions import DIMENSIONS
from chalkmart.model.facts import FACTS, referenced_dimensions
from chalkmart.model.star import Star, StoredStar
from chalkmart.operators.together import run_concurrently
from chalkmart.plans.loading.star_load import row_counts
from chalkmart.plans.quality import star_checks
from chalkmart.plans.staging.deliveries import read_staging
from chalkmart.plans.views import curated
from chalkmart.sources.inputs import Staging
from chalkmart.sources.warehouse import LAYERS, Draft, Snapshot, Warehouse

CURATED_VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    "vw_enrollment": curated.enrollment,
    "vw_enrollment_by_school": curated.enrollment_by_school,
    "vw_attendance": curated.attendance,
    "vw_staffing": curated.staffing,
    "vw_expenditures": curated.expenditures,
    "vw_operations_summary": curated.operations_summary,
}
VIEWS = CURATED_VIEWS | {
    "vw_dq_rowcounts": star_checks.row_reconciliation,
    "vw_dq_coverage": star_checks.coverage,
    "vw_dq_checks": star_checks.named_checks,
    "vw_dq_flagged": star_checks.flagged_rows,
}


def define_view(star: Star, name: str) -> DataFrame:
    """Create or replace a temp view and return its DataFrame."""
    view = VIEWS[name](star)
    view.createOrReplaceTempView(name)
    return view


def register_views(star: Star) -> None:
    """Create or replace all views in the session."""
    run_concurrently(star.spark, [partial(define_view, star, name) for name in VIEWS])


def keep_views_current(warehouse: Warehouse, staging: Staging | None = None) -> None:
    """Register all views over the stored star schema and refresh them when it changes.

    Readers automatically see changes made by jobs in this application. Changes published by another
    application appear after the next call. If `staging` is omitted, the views also track the
    warehouse's staging tables.
    """
    required_tables = {spec.table for spec in (*DIMENSIONS, *FACTS)}
    registered_state = None

    def refresh_views(snapshot: Snapshot) -> None:
        nonlocal registered_state
        state = {
            name: table
            for name, table in snapshot.tables.items()
            if name.startswith(LAYERS)
        }
        if state != registered_state and state.keys() >= required_tables:
            register_views(StoredStar(staging or read_staging(snapshot), snapshot))
            registered_state = state

    warehouse.follow(refresh_views)


def register_tables(star: Star) -> None:
    """Register the underlying tables as `stg_...`, `dim_...` and `fact_...` temp views for SQL."""
    for fact in star.facts:
        star.staging[fact.subject].createOrReplaceTempView(f"stg_{fact.subject}")
        star.fact(fact).createOrReplaceTempView(f"fact_{fact.subject}")
    for dimension in referenced_dimensions(star.facts):
        star.dimension(dimension).createOrReplaceTempView(f"dim_{dimension.name}")


def publish_datasets(draft: Draft, star: Star) -> DataFrame:
    """Materialize every view of `star` in the `report` layer and return the row counts.

    Readers see the previous datasets until the draft is published, which replaces them atomically.
    """

    def write_dataset(name: str) -> None:
        draft.replace(f"report.{name}", VIEWS[name](star))

    run_concurrently(draft.spark, [partial(write_dataset, name) for name in VIEWS])
    counts = row_counts(draft, [f"report.{name}" for name in VIEWS])
    return counts.selectExpr("substring_index(obj, '.', -1) AS dataset", "row_count")
