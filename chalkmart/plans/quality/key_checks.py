"""Data quality checks on the key columns of the staging tables."""

from functools import partial

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import all_not_null, literal
from chalkmart.functions.text import is_blank, normalize_for_comparison
from chalkmart.model.cells import SCHOOL_YEAR
from chalkmart.model.dimensions import ORG_SUBJECTS, org_rows
from chalkmart.operators.checks import pass_fail
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import (
    distinct_texts,
    union_by_name,
    summarize_groups,
    unpivot_columns,
)
from chalkmart.operators.together import run_concurrently
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import (
    GRAIN,
    TEXT_KEY_COLUMNS,
    ORG_COLUMN,
    STAGING_COLUMNS,
    SUBGROUP_COLUMNS,
)


def check_required_columns(staging: Staging) -> DataFrame:
    """Count nulls and blanks in each key column. Only nulls cause the load to drop a row."""

    def build_check(subject: str, column: str) -> dict[str, str]:
        null_count = f"count_if({column} IS NULL)"
        return {
            "subject": literal(subject),
            "column_name": literal(column),
            "fail_count": null_count,
            "blank_count": f"count_if({is_blank(column)})",
            "pass_fail": pass_fail(null_count),
        }

    def build_checks(subject: str) -> list[dict[str, str]]:
        columns = ("sy", ORG_COLUMN[subject], *SUBGROUP_COLUMNS[subject])
        return [build_check(subject, column) for column in columns]

    return union_by_name(
        summarize_groups(table, build_checks(subject))
        for subject, table in staging.items()
    )


def grain_duplicates(staging: Staging) -> DataFrame:
    """Count duplicate keys per subject, and how many of them have conflicting values."""
    checks = [
        partial(_grain_duplicates, table, subject) for subject, table in staging.items()
    ]
    return union_by_name(
        run_concurrently(next(iter(staging.values())).sparkSession, checks)
    )


def orphan_codes(staging: Staging, grants: DataFrame) -> DataFrame:
    """Return district codes and access scopes that match no org code, with their row counts."""
    sources = {
        f"stg_{subject}": (table, "dist_code") for subject, table in staging.items()
    }
    sources["access_grants"] = (grants, "scope_code")
    codes = union_by_name(
        table.selectExpr(f"'{name}' AS source_table", f"{column} AS code")
        for name, (table, column) in sources.items()
    )
    code_counts = (
        codes.filter("code IS NOT NULL").groupBy("source_table", "code").count()
    )
    org_codes = org_rows(staging).distinct().selectExpr("org_code AS code")
    orphans = code_counts.join(org_codes, "code", "left_anti")
    return orphans.selectExpr("source_table", "code", "count AS row_count")


def key_variants(staging: Staging) -> DataFrame:
    """Return keys that differ only in case or trailing spaces, with their most frequent variant."""
    key_values = union_by_name(
        unpivot_columns(
            staging[subject],
            [name for name in GRAIN[subject] if name in TEXT_KEY_COLUMNS],
        )
        for subject in ORG_SUBJECTS
    )
    counts = (
        key_values.filter("value IS NOT NULL").groupBy("column_name", "value").count()
    )
    partition_by = "PARTITION BY column_name, folded"
    variants = counts.selectExpr(
        "*", f"{normalize_for_comparison('value')} AS folded"
    ).selectExpr(
        "column_name",
        "value AS variant",
        "folded",
        f"first(value) OVER ({partition_by} ORDER BY count DESC, value) AS preferred",
        "count AS row_count",
        f"count(*) OVER ({partition_by}) AS variants",
    )
    return variants.filter("variants > 1").drop("variants")


def coverage_gaps(staging: Staging) -> DataFrame:
    """Return each range of missing years between two reported years, per subject and org."""
    reported_years = union_by_name(
        table.selectExpr(
            f"'{subject}' AS subject",
            f"{ORG_COLUMN[subject]} AS org_code",
            f"CAST({SCHOOL_YEAR} AS bigint) AS year",
        )
        for subject, table in staging.items()
    )
    previous_year = "lag(year) OVER (PARTITION BY subject, org_code ORDER BY year)"
    return (
        reported_years.filter(all_not_null("org_code", "year"))
        .distinct()
        .selectExpr("*", f"year - {previous_year} - 1 AS years_missing")
        .filter("years_missing > 0")
        .selectExpr(
            "subject",
            "org_code",
            "CAST(year - years_missing AS int) AS first_missing",
            "CAST(year - 1 AS int) AS last_missing",
            "years_missing",
        )
    )


def _grain_duplicates(table: DataFrame, subject: str) -> DataFrame:
    """Find duplicates by shuffling only the keys, then compare full rows for just those keys."""
    grain = GRAIN[subject]
    key = f"IF({all_not_null(*grain)}, struct({', '.join(grain)}), NULL) AS key"
    key_counts = table.selectExpr(key).groupBy("key").count()
    invalid_keys = checkpoint(key_counts.filter("count > 1 OR key IS NULL"))
    non_key_columns = [
        column for column in STAGING_COLUMNS[subject] if column not in grain
    ]
    duplicates = Lookup(invalid_keys, ("key",)).join(
        table.selectExpr(key, *non_key_columns), "left_semi"
    )
    conflicts = distinct_texts(duplicates).groupBy("key").count().filter("count > 1")
    counts = invalid_keys.selectExpr(
        f"'{subject}' AS subject",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        "count(key) AS repeated_keys",
        "coalesce(sum(count - 1) FILTER (WHERE key IS NOT NULL), 0) AS surplus_rows",
    ).withColumn("conflicting_keys", conflicts.selectExpr("count(*)").scalar())
    return counts.selectExpr(
        "*", f"{pass_fail('null_key_rows + repeated_keys')} AS pass_fail"
    )
