"""Load reconciliation: report which staged rows are rejected and why."""

from functools import partial

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import all_not_null, literal, aliased_columns
from chalkmart.model.cells import HAS_GRADE_CELL
from chalkmart.model.dimensions import org_rows
from chalkmart.model.facts import with_school_year
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name
from chalkmart.operators.together import run_concurrently
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import STAGING_COLUMNS, SUBGROUP_COLUMNS
from chalkmart.sources.warehouse import Draft

OUTCOME_COUNTS = "verify.load_outcomes"


def reconcile_load(draft: Draft, staging: Staging) -> DataFrame:
    """Count staged rows per subject, year and load outcome, and quarantine rejected rows."""
    outcomes = {subject: with_outcome(staging, subject) for subject in staging}
    tables = {
        f"quarantine.{subject}": df.filter("outcome <> 'loaded'").drop("school_year")
        for subject, df in outcomes.items()
    }
    tables[OUTCOME_COUNTS] = union_by_name(
        df.groupBy("school_year", "outcome").agg(
            *aliased_columns(subject=literal(subject), row_count="count(*)")
        )
        for subject, df in outcomes.items()
    ).selectExpr("subject", "school_year", "outcome", "row_count")
    run_concurrently(
        draft.spark, [partial(draft.replace, *table) for table in tables.items()]
    )
    return draft.read(OUTCOME_COUNTS)


def with_outcome(staging: Staging, subject: str) -> DataFrame:
    """Add `school_year` and `outcome`, which is 'loaded' or the first matching rejection reason."""
    df = staging[subject]
    rejection_rules = {"bad year": "school_year IS NULL", "no org": "org_code IS NULL"}
    if subject == "expenditures":
        orgs_df = (
            org_rows(staging)
            .distinct()
            .selectExpr("org_code AS dist_code", "true AS is_known")
        )
        df = Lookup(checkpoint(orgs_df), ("dist_code",)).join(df, "left")
        rejection_rules["no org"] = "is_known IS NULL"
    elif subject == "enrollment":
        rejection_rules["no grade cell"] = f"NOT {HAS_GRADE_CELL}"
    else:
        rejection_rules["no subgroup"] = (
            f"NOT {all_not_null(*SUBGROUP_COLUMNS[subject])}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    outcome_expr = f"CASE {when_clauses} ELSE 'loaded' END AS outcome"
    return with_school_year(df).selectExpr(
        *STAGING_COLUMNS[subject], "school_year", outcome_expr
    )


def count_unmatched_enrollment(staged_df: DataFrame, orgs_df: DataFrame) -> DataFrame:
    """Return a single-row count of staged enrollment rows with no match in the org dimension."""
    unmatched_df = (
        staged_df.groupBy("org_code").count().join(orgs_df, "org_code", "left_anti")
    )
    return unmatched_df.selectExpr("coalesce(sum(count), 0) AS enrollment_unmatched")
