"""Load jobs that run against a data directory.

Each job writes a new warehouse in the shared directory and reads its results back.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.dimensions import DATE, JOBCLASS, SCHOOL, STUDENT_GROUP, Dimension
from chalkmart.model.facts import (
    ATTENDANCE,
    ENROLLMENT,
    EXPENDITURES,
    FACTS,
    STAFFING,
    Fact,
)
from chalkmart.model.org_years import HEADLINE_COLUMNS, yearly_row_counts
from chalkmart.plans.loading.increments import add_deliveries
from chalkmart.plans.loading.lengths import LENGTH_VIOLATION_SCHEMA, LengthViolation
from chalkmart.plans.loading.rebuild import rebuild, summarize_deliveries
from chalkmart.plans.loading.reconciliation import (
    reconcile_load,
    count_unmatched_enrollment,
)
from chalkmart.plans.loading.star_load import load_dimension, load_star
from chalkmart.sources.inputs import StagingFolder, read_landing
from chalkmart.sources.warehouse import Warehouse


def warehouse_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five dimensions and four facts, define the ten views, and count each table's rows."""
    return rebuild(Warehouse.scratch(spark), StagingFolder(spark, data_dir))


def warehouse_length_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with string length limits enforced, and return any violations."""
    try:
        rebuild(
            Warehouse.scratch(spark), StagingFolder(spark, data_dir), check_lengths=True
        )
    except LengthViolation as exc:
        return exc.values
    return spark.createDataFrame([], LENGTH_VIOLATION_SCHEMA)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files incrementally, and return yearly fact row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    staging = StagingFolder(spark, data_dir)
    with warehouse.update() as before:
        load_star(before, staging)
    with warehouse.update() as after:
        add_deliveries(after, *read_landing(spark, data_dir), run=1, outside=staging)
    fact_snapshots = (
        {fact.subject: snapshot.read(fact.table) for fact in FACTS}
        for snapshot in (before, after)
    )
    return yearly_row_counts(*fact_snapshots, label="subject")


def files_to_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize enrollment and attendance per org and year, end to end from delivered CSV files."""
    summary_df = summarize_deliveries(
        Warehouse.scratch(spark), *read_landing(spark, data_dir)
    )
    return summary_df.selectExpr(*HEADLINE_COLUMNS)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension: the school years of all four subjects, with their labels."""
    return _load_scratch_dimension(spark, data_dir, DATE)


def dim_school_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per org code in enrollment, attendance and staffing, including districts."""
    return _load_scratch_dimension(spark, data_dir, SCHOOL)


def dim_student_group_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student group dimension, with a flag for the rollup group."""
    return _load_scratch_dimension(spark, data_dir, STUDENT_GROUP)


def dim_jobclass_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job class dimension, with categories and a flag for the rollup class."""
    return _load_scratch_dimension(spark, data_dir, JOBCLASS)


def fact_enrollment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollment fact: one row with surrogate keys per parseable grade count."""
    return _load_scratch_fact(spark, data_dir, ENROLLMENT)


def fact_attendance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attendance fact: four cleaned measures per org, year, period and student group."""
    return _load_scratch_fact(spark, data_dir, ATTENDANCE)


def fact_staffing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staffing fact: full-time equivalents per org, year and job class."""
    return _load_scratch_fact(spark, data_dir, STAFFING)


def fact_expenditures_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expenditure fact, excluding districts that appear in no other subject."""
    return _load_scratch_fact(spark, data_dir, EXPENDITURES).withColumnRenamed(
        "org_code", "dist_code"
    )


def enrollment_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged enrollment rows with no matching org in the loaded dimension."""
    orgs_df = _load_scratch_dimension(spark, data_dir, SCHOOL)
    return count_unmatched_enrollment(
        StagingFolder(spark, data_dir)["enrollment"], orgs_df
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per subject, year and load outcome, and quarantine rejected rows."""
    with Warehouse.scratch(spark).update() as draft:
        return reconcile_load(draft, StagingFolder(spark, data_dir))


def _load_scratch_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    with Warehouse.scratch(spark).update() as draft:
        return load_dimension(draft, dimension, StagingFolder(spark, data_dir))


def _load_scratch_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    with Warehouse.scratch(spark).update() as draft:
        star = load_star(draft, StagingFolder(spark, data_dir), (fact,))
    return star.fact(fact).drop("released_at", "update_id")
