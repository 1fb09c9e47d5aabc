"""Entry points for the four streams. Each resumes from its checkpoint and returns its table."""

from pyspark.sql import DataFrame

from chalkmart.plans.refresh.attendance import current_revisions
from chalkmart.plans.staging.deliveries import LANDING_TABLES, require_source
from chalkmart.sources.inputs import read_input, stream_input
from chalkmart.sources.warehouse import Draft, Snapshot, Warehouse
from chalkmart.streaming import attendance_feed as feed
from chalkmart.streaming.file_ingest import DAILY_LOADS, ingest_files
from chalkmart.streaming.runner import run_available_now

FEED_TABLES = {
    feed.CURRENT_REVISIONS: feed.keep_current_revisions,
    feed.DAILY_QUALITY: feed.keep_daily_quality,
    feed.DISTRICT_ATTENDANCE: feed.keep_district_attendance,
}

# Spark cannot prune columns through foreachBatch, so drop these from the source stream.
_UNUSED_COLUMNS = (
    "dist_name",
    "org_name",
    "pct_abs_10_days",
    "pct_unexc_10_days",
    "district_and_school",
)


def process_new_files(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Stage the files delivered since the last run, and return the daily load log."""

    def ingest_batch(draft: Draft, files_df: DataFrame) -> None:
        ingest_files(
            draft, files_df, read_input(draft.spark, data_dir, "landing_lines")
        )

    require_source(warehouse.current(), LANDING_TABLES)
    stream_df = stream_input(warehouse.spark, data_dir, "landing_files")
    return run_available_now(warehouse, DAILY_LOADS, stream_df, ingest_batch).read(
        DAILY_LOADS
    )


def process_new_updates(warehouse: Warehouse, data_dir: str, table: str) -> DataFrame:
    """Apply new attendance updates to one of `FEED_TABLES` and return the updated table."""
    stream_df = stream_input(warehouse.spark, data_dir, "attendance_updates").drop(
        *_UNUSED_COLUMNS
    )
    return read_feed(
        run_available_now(warehouse, table, stream_df, FEED_TABLES[table]), table
    )


def read_feed(snapshot: Snapshot, table: str) -> DataFrame:
    """Read one of `FEED_TABLES`, merging any appended deltas on read."""
    if table == feed.CURRENT_REVISIONS:
        return current_revisions(snapshot, table)
    if table == feed.DISTRICT_ATTENDANCE:
        return feed.district_attendance(snapshot)
    return snapshot.read(table)
