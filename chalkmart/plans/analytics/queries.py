"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.star import LiveStar
from chalkmart.plans.analytics import (
    absence_forecast,
    attendance_spread,
    cohorts,
    org_history,
    peer_groups,
    spend_fit,
)
from chalkmart.sources.inputs import StagingFolder, read_input
from chalkmart.sources.warehouse import Warehouse


def org_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org's name, type and district history with effective year ranges."""
    return org_history.attribute_history(StagingFolder(spark, data_dir))


def org_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group org codes that refer to the same org."""
    return org_history.identity_groups(StagingFolder(spark, data_dir))


def attendance_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of school attendance rates per year and student group."""
    return attendance_spread.rate_quantiles(
        read_input(spark, data_dir, "stg_attendance")
    )


def attendance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school attendance rates that are valid but are outliers among their peers."""
    return attendance_spread.rate_outliers(
        read_input(spark, data_dir, "stg_attendance")
    )


def cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's year-over-year grade progression ratio."""
    return cohorts.progression(read_input(spark, data_dir, "stg_enrollment"))


def enrollment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each district's enrollment by grade for the next five years."""
    return cohorts.projection(read_input(spark, data_dir, "stg_enrollment"))


def school_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools into five peer groups by size and student needs."""
    return peer_groups.peer_groups(read_input(spark, data_dir, "stg_enrollment"))


def spend_attendance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly regression and correlation of district attendance on per-pupil spend."""
    return spend_fit.regress_attendance_on_spend(StagingFolder(spark, data_dir))


def chronic_absence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's chronic absence from earlier years and write it with its RMSE."""
    with Warehouse.scratch(spark).update() as draft:
        return absence_forecast.write_forecast(draft, LiveStar.over(spark, data_dir))


def chronic_absence_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast's RMSE for the latest year with a naive prior-year baseline."""
    forecast_df = absence_forecast.forecast(LiveStar.over(spark, data_dir))
    return absence_forecast.forecast_error(forecast_df)
