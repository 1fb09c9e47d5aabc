"""Data quality reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.model.star import LiveStar
from chalkmart.plans.loading.star_load import load_star
from chalkmart.plans.quality import (
    cell_checks,
    key_checks,
    rule_table,
    star_checks,
    total_checks,
)
from chalkmart.sources.inputs import StagingFolder, read_input
from chalkmart.sources.warehouse import Warehouse


def dq_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then run the seven named checks on the stored tables."""
    with Warehouse.scratch(spark).update() as draft:
        star = load_star(draft, StagingFolder(spark, data_dir))
    return star_checks.named_checks(star)


def dq_rowcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging and fact row counts per subject."""
    return star_checks.row_reconciliation(LiveStar.over(spark, data_dir))


def dq_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the school years that each fact table covers."""
    return star_checks.coverage(LiveStar.over(spark, data_dir))


def dq_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing values flagged on the dashboard, with school and year."""
    return star_checks.flagged_rows(LiveStar.over(spark, data_dir))


def dq_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failing values for all five measure checks, with org codes so they can be fixed."""
    return star_checks.failing_values(LiveStar.over(spark, data_dir))


def dq_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staging table for duplicate keys and for conflicts between duplicates."""
    return key_checks.grain_duplicates(StagingFolder(spark, data_dir))


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in the staging key columns."""
    return key_checks.check_required_columns(StagingFolder(spark, data_dir))


def dq_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district codes and access scopes that match no known org."""
    grants = read_input(spark, data_dir, "access_grants")
    return key_checks.orphan_codes(StagingFolder(spark, data_dir), grants)


def dq_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct keys that a collation ignoring case and trailing spaces would merge."""
    return key_checks.key_variants(StagingFolder(spark, data_dir))


def dq_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing years within each org's reporting window."""
    return key_checks.coverage_gaps(StagingFolder(spark, data_dir))


def dq_length_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staging column against its declared maximum length."""
    return cell_checks.length_checks(StagingFolder(spark, data_dir))


def dq_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measure values that become null during cleaning."""
    return cell_checks.cast_loss(StagingFolder(spark, data_dir))


def dq_grade_sum_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment rows whose total differs from the sum of their grade counts."""
    return total_checks.grade_sum_mismatch(
        read_input(spark, data_dir, "stg_enrollment")
    )


def dq_district_rollup_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grades where a district's enrollment differs from the sum of its schools."""
    return total_checks.district_rollup_mismatch(
        read_input(spark, data_dir, "stg_enrollment")
    )


def dq_staffing_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffing totals that differ from the sum of their job classes."""
    return total_checks.staffing_total_mismatch(LiveStar.over(spark, data_dir))


def dq_spend_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending totals that differ from the sum of their subcategories."""
    return total_checks.spend_total_mismatch(LiveStar.over(spark, data_dir))


def dq_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each rule in the rule table."""
    rules = read_input(spark, data_dir, "dq_rules")
    return rule_table.rule_results(StagingFolder(spark, data_dir), rules)


def dq_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that violate a rule in the rule table."""
    rules = read_input(spark, data_dir, "dq_rules")
    return rule_table.rule_violations(StagingFolder(spark, data_dir), rules)
