"""Streaming queries that each process all available input into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.facts import ATTENDANCE
from chalkmart.plans.refresh.attendance import ATTENDANCE_KEY
from chalkmart.sources.warehouse import Warehouse
from chalkmart.streaming import attendance_feed as feed
from chalkmart.streaming.feeds import process_new_files, process_new_updates


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every delivered file as it arrives, and return the load log per subject and day."""
    return process_new_files(Warehouse.scratch(spark), data_dir)


def stream_attendance_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each attendance record in the feed."""
    latest_df = process_new_updates(
        Warehouse.scratch(spark), data_dir, feed.CURRENT_REVISIONS
    )
    revision_columns = ("update_id", "revised_at", "is_withdrawn")
    return latest_df.selectExpr(
        *ATTENDANCE_KEY, *revision_columns, *ATTENDANCE.measures
    )


def stream_attendance_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of late updates and failed quality checks by revision date."""
    return process_new_updates(Warehouse.scratch(spark), data_dir, feed.DAILY_QUALITY)


def stream_district_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's current attendance per district, year and period."""
    return process_new_updates(
        Warehouse.scratch(spark), data_dir, feed.DISTRICT_ATTENDANCE
    )
