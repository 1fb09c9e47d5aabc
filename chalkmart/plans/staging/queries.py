"""Staging jobs and data quality checks that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.plans.staging import verification
from chalkmart.plans.staging.deliveries import REJECTED_LINES, load_deliveries
from chalkmart.sources.inputs import StagingFolder, read_landing
from chalkmart.sources.warehouse import Warehouse


def staging_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the four staging tables and return each file's load status."""
    with Warehouse.scratch(spark).update() as draft:
        file_log = load_deliveries(draft, *read_landing(spark, data_dir))
    return file_log.drop("file_name", "received_at", "load_run")


def staging_csv_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attendance deliveries and return the staged rows with their file ID and line number."""
    with Warehouse.scratch(spark).update() as draft:
        load_deliveries(draft, *read_landing(spark, data_dir), subjects=("attendance",))
    return draft.read("stg.attendance")


def staging_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return the quarantined lines with their rejection reasons."""
    with Warehouse.scratch(spark).update() as draft:
        load_deliveries(draft, *read_landing(spark, data_dir))
    return draft.read(REJECTED_LINES)


def staging_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all post-load staging checks, store the results and return a per-table summary."""
    with Warehouse.scratch(spark).update() as draft:
        return verification.verify_staging(draft, StagingFolder(spark, data_dir))


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five rows from each staging table."""
    return verification.preview(StagingFolder(spark, data_dir))


def staging_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged district codes and whether each matches the eight-digit format."""
    return verification.district_codes(
        _value_counts(spark, data_dir, verification.CODE_COLUMNS)
    )


def staging_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per source and raw school year."""
    return verification.rows_by_year(
        _value_counts(spark, data_dir, verification.YEAR_COLUMNS)
    )


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of the primary measures that fail a numeric cast."""
    return verification.cast_failures(
        _value_counts(spark, data_dir, verification.MEASURE_COLUMNS)
    )


def staging_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged student groups and job categories."""
    return verification.subgroups(
        _value_counts(spark, data_dir, verification.LABEL_COLUMNS)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, min/max and distinct count of every staging column."""
    return verification.column_profile(StagingFolder(spark, data_dir))


def _value_counts(
    spark: SparkSession, data_dir: str, columns: verification.ColumnSelection
) -> DataFrame:
    return verification.value_counts(StagingFolder(spark, data_dir), columns)
