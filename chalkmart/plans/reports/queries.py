"""Dashboard reports over a data directory, computed directly from staging."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.dimensions import ORG_SUBJECTS
from chalkmart.model.org_years import HEADLINE_COLUMNS, operations_figures
from chalkmart.model.star import LiveStar
from chalkmart.plans.quality.key_checks import key_variants
from chalkmart.plans.reports import access, dashboard, demographics, finance, operations
from chalkmart.plans.staging.key_repair import normalize_key_variants, repair_keys
from chalkmart.sources.inputs import StagingFolder, read_input


def kpi_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment KPIs per district for the latest year."""
    return operations.enrollment_headline(LiveStar.over(spark, data_dir))


def kpi_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance KPIs per district for the latest year."""
    return operations.attendance_headline(LiveStar.over(spark, data_dir))


def operations_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year enrollment and attendance per district."""
    return operations.trend(LiveStar.over(spark, data_dir))


def school_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest-year metrics per school, ranked by enrollment within each district."""
    return operations.by_school(LiveStar.over(spark, data_dir))


def attendance_group_toggle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district attendance for all students and for each student group."""
    return operations.attendance_by_group(LiveStar.over(spark, data_dir))


def staffing_total_toggle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district staff FTE in total and by job category."""
    return operations.staffing_by_category(LiveStar.over(spark, data_dir))


def enrollment_grade_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district enrollment by grade."""
    return operations.enrollment_by_grade(LiveStar.over(spark, data_dir))


def students_per_fte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students per staff FTE for every org and year."""
    return operations.students_per_staff(LiveStar.over(spark, data_dir))


def chronic_absence_top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten schools by chronic absence rate per district and year."""
    return operations.highest_chronic_absence(LiveStar.over(spark, data_dir))


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year spending per pupil by district."""
    return finance.spend_per_pupil(LiveStar.over(spark, data_dir))


def spend_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spending category broken down by subcategory."""
    return finance.spend_by_category(LiveStar.over(spark, data_dir))


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per district and year, with metrics from all four subjects."""
    return finance.scorecard(StagingFolder(spark, data_dir))


def enrollment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the demographic columns of enrollment into a typed, long-format table."""
    return demographics.pupil_demographics(
        read_input(spark, data_dir, "stg_enrollment")
    )


def staffing_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff FTE by demographic group per district, year and job category."""
    return demographics.staff_demographics(read_input(spark, data_dir, "stg_staffing"))


def attendance_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between each student group's attendance rate and the All Students rate."""
    return demographics.attendance_gaps(LiveStar.over(spark, data_dir))


def operations_summary_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations summary rows that each user can access."""
    grants = read_input(spark, data_dir, "access_grants")
    return access.summary_by_user(LiveStar.over(spark, data_dir), grants)


def curated_views_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and orgs visible to each user in each of the six curated views."""
    grants = read_input(spark, data_dir, "access_grants")
    return access.visibility_audit(LiveStar.over(spark, data_dir), grants)


def operations_summary_repaired_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment and attendance per org and year, with codes and rollup labels repaired."""
    staging = repair_keys(StagingFolder(spark, data_dir, ("enrollment", "attendance")))
    return operations_figures(LiveStar(spark, staging)).selectExpr(*HEADLINE_COLUMNS)


def attendance_group_toggle_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district attendance by student group, ignoring case and trailing spaces in keys."""
    staging = StagingFolder(spark, data_dir, ORG_SUBJECTS)
    normalized_staging = normalize_key_variants(staging, key_variants(staging))
    return operations.attendance_by_group(LiveStar(spark, normalized_staging))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of all three dashboard pages for every filter combination."""
    return dashboard.measures(LiveStar.over(spark, data_dir))
