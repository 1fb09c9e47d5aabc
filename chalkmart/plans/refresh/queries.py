"""Refreshes over a data directory. Each commits a load from staging, then applies the changes."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.dimensions import SCHOOL
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, Fact
from chalkmart.model.org_years import HEADLINE_COLUMNS, yearly_row_counts
from chalkmart.model.star import LiveStar
from chalkmart.plans.loading.rebuild import rebuild
from chalkmart.plans.loading.star_load import load_dimension, load_star
from chalkmart.plans.refresh.changes import apply_changes
from chalkmart.plans.refresh.dimensions import upsert_dimension, with_change_type
from chalkmart.plans.refresh.enrollment import release_diff
from chalkmart.plans.refresh.summary import SUMMARY_TABLE, amend_summary, write_summary
from chalkmart.sources.inputs import StagingFolder, read_input
from chalkmart.sources.warehouse import Warehouse


def fact_enrollment_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment fact after overwriting each republished year."""
    releases = read_input(spark, data_dir, "enrollment_releases")
    return _refreshed_fact(spark, data_dir, ENROLLMENT, releases=releases)


def fact_attendance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance fact after merging corrections, new rows and withdrawals."""
    updates = read_input(spark, data_dir, "attendance_updates")
    return _refreshed_fact(spark, data_dir, ATTENDANCE, updates=updates)


def dim_school_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the org dimension after upserting both feeds, with each org's change type."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as draft:
        before = load_dimension(draft, SCHOOL, StagingFolder(spark, data_dir))
    deliveries = {
        "enrollment": read_input(spark, data_dir, "enrollment_releases"),
        "attendance": read_input(spark, data_dir, "attendance_updates"),
    }
    with warehouse.update() as draft:
        after = upsert_dimension(draft, SCHOOL, deliveries)
    return with_change_type(after, before, SCHOOL)


def operations_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after applying both feeds, recomputing only the affected years."""
    warehouse = Warehouse.scratch(spark)
    staging = StagingFolder(spark, data_dir)
    with warehouse.update() as draft:
        write_summary(draft, LiveStar(spark, staging))
    releases = read_input(spark, data_dir, "enrollment_releases")
    with warehouse.update() as draft:
        amend_summary(
            draft, staging, releases, read_input(spark, data_dir, "attendance_updates")
        )
    return draft.read(SUMMARY_TABLE).selectExpr(*HEADLINE_COLUMNS)


def views_follow_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly row counts for four views, before and after both feeds are applied."""
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse, StagingFolder(spark, data_dir))
    view_names = (
        "vw_enrollment",
        "vw_enrollment_by_school",
        "vw_attendance",
        "vw_operations_summary",
    )
    before = {name: spark.table(name) for name in view_names}
    releases = read_input(spark, data_dir, "enrollment_releases")
    with warehouse.update() as draft:
        apply_changes(
            draft, releases, read_input(spark, data_dir, "attendance_updates")
        )
    return yearly_row_counts(
        before, {name: spark.table(name) for name in view_names}, "view_name"
    )


def enrollment_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in the republished years, for review before they are applied."""
    staged = read_input(spark, data_dir, "stg_enrollment")
    return release_diff(staged, read_input(spark, data_dir, "enrollment_releases"))


def _refreshed_fact(
    spark: SparkSession, data_dir: str, fact: Fact, **changes: DataFrame
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as draft:
        load_star(draft, StagingFolder(spark, data_dir, (fact.subject,)), (fact,))
    with warehouse.update() as draft:
        apply_changes(draft, **changes)
    return draft.read(fact.table).drop(
        *(dimension.key for dimension in fact.dimensions)
    )
