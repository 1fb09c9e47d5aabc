"""Exactly-once ingestion of new CSV files into staging."""

from pyspark.sql import DataFrame

from chalkmart.functions.dates import utc_date
from chalkmart.plans.staging.deliveries import (
    FILE_LOG,
    next_run_number,
    require_source,
    source_of,
    stage_files,
)
from chalkmart.sources.warehouse import Draft
from chalkmart.streaming.runner import (
    id_range_filter,
    running_totals,
    filter_unprocessed,
)

DAILY_LOADS = "live.daily_loads"

_COUNTERS = ("files", "refused_files", "loaded_rows", "rejected_rows")


def ingest_files(draft: Draft, files_df: DataFrame, lines_df: DataFrame) -> None:
    """Stage files that are not yet in the file log and update the daily load log.

    A file's lines must be available in `lines_df` by the time it appears in `files_df`.
    """
    require_source(draft, source_of(files_df))
    new_files_df = filter_unprocessed(files_df, draft, FILE_LOG, "file_id").selectExpr(
        "*", "false AS is_superseded"
    )
    batch_lines_df = lines_df.filter(id_range_filter(files_df, "file_id"))
    log_df = stage_files(
        draft.append, new_files_df, batch_lines_df, run=next_run_number(draft)
    ).selectExpr(
        "*",
        f"{utc_date('received_at')} AS received_day",
        "1L AS files",
        "IF(status = 'loaded', 0L, 1L) AS refused_files",
    )
    daily_df = running_totals(
        log_df, draft, DAILY_LOADS, ("subject", "received_day"), _COUNTERS
    )
    draft.replace(DAILY_LOADS, daily_df)
