"""Curated views over a data directory. Each view function also registers its temp view."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.star import LiveStar
from chalkmart.plans.loading.star_load import load_star
from chalkmart.plans.views.catalog import define_view, publish_datasets
from chalkmart.sources.inputs import StagingFolder
from chalkmart.sources.warehouse import Warehouse


def vw_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment per org, year and grade."""
    return define_view(LiveStar.over(spark, data_dir), "vw_enrollment")


def vw_enrollment_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total enrollment per org and year."""
    return define_view(LiveStar.over(spark, data_dir), "vw_enrollment_by_school")


def vw_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance per org, year, period and student group."""
    return define_view(LiveStar.over(spark, data_dir), "vw_attendance")


def vw_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-time equivalents per org, year and job class."""
    return define_view(LiveStar.over(spark, data_dir), "vw_staffing")


def vw_expenditures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending indicators per district and year."""
    return define_view(LiveStar.over(spark, data_dir), "vw_expenditures")


def vw_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment and attendance metrics per org and year."""
    return define_view(LiveStar.over(spark, data_dir), "vw_operations_summary")


def report_datasets_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish its ten views atomically and return their row counts."""
    with Warehouse.scratch(spark).update() as draft:
        return publish_datasets(draft, load_star(draft, StagingFolder(spark, data_dir)))
