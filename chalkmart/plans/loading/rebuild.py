"""Full warehouse builds, from either staging or delivered files."""

from functools import partial

from pyspark.sql import DataFrame

from chalkmart.model.dimensions import DIMENSIONS
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, FACTS
from chalkmart.operators.together import run_concurrently
from chalkmart.plans.loading.lengths import enforce_lengths
from chalkmart.plans.loading.star_load import load_star, row_counts
from chalkmart.plans.quality.star_checks import row_reconciliation
from chalkmart.plans.refresh.summary import SUMMARY_TABLE, write_summary
from chalkmart.plans.staging.deliveries import load_deliveries, read_staging
from chalkmart.plans.views.catalog import keep_views_current
from chalkmart.sources.inputs import Staging
from chalkmart.sources.warehouse import Warehouse


def rebuild(
    warehouse: Warehouse, staging: Staging | None = None, check_lengths: bool = False
) -> DataFrame:
    """Atomically replace all dimensions and facts, define the views, and return row counts.

    `staging` defaults to the warehouse's own staging tables. Previously applied releases and
    corrections are discarded with a warning. If `check_lengths` is set, a string that exceeds its
    declared length raises `LengthViolation` and nothing is published.
    """
    warehouse.create_layers()
    with warehouse.update() as draft:
        star = load_star(draft, staging or read_staging(draft))
        if check_lengths:
            enforce_lengths(draft)
        if SUMMARY_TABLE in draft:
            write_summary(draft, star)
    keep_views_current(warehouse, staging)
    return row_counts(draft, [model.table for model in (*DIMENSIONS, *FACTS)])


def summarize_deliveries(
    warehouse: Warehouse, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Stage enrollment and attendance files, load the star schema, and write the summary."""
    facts = (ENROLLMENT, ATTENDANCE)
    with warehouse.update() as draft:
        load_deliveries(draft, files, lines, [fact.subject for fact in facts])
        star = load_star(draft, read_staging(draft), facts)
        write_reconciliation = partial(
            draft.replace, "verify.row_counts", row_reconciliation(star)
        )
        run_concurrently(
            draft.spark, [write_reconciliation, partial(write_summary, draft, star)]
        )
    return draft.read(SUMMARY_TABLE)
