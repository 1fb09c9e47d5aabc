"""Optional steps that normalize string keys between staging and the star schema.

The warehouse compares strings exactly, so a code with padding or missing leading zeros is treated
as a separate org unless it is normalized first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.text import normalize_code, normalize_label
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import (
    ALL_JOBS,
    ALL_STUDENTS,
    TEXT_KEY_COLUMNS,
    TOTAL_SPEND_LABEL,
)

_REPAIRS = {
    "org_code": normalize_code("org_code"),
    "dist_code": normalize_code("dist_code"),
    "stu_grp": normalize_label("stu_grp", ALL_STUDENTS),
    "jobclass_cat": normalize_label("jobclass_cat", ALL_JOBS),
    "jobclass": normalize_label("jobclass", ALL_JOBS),
    "ind_subcat": normalize_label("ind_subcat", TOTAL_SPEND_LABEL),
}


def repair_keys(staging: Staging) -> Staging:
    """Restore codes to eight digits and standardize rollup labels in each staging table."""
    return {subject: _repair_table_keys(table) for subject, table in staging.items()}


def normalize_key_variants(staging: Staging, variants: DataFrame) -> Staging:
    """Replace each `variant` of a `column_name` with its `preferred` spelling.

    Given the key variants found in staging, rows then group and join as they would in a database
    whose collation ignores case and trailing spaces.
    """
    variants = checkpoint(variants.filter("variant <> preferred"))
    tables = dict(staging)
    for column in TEXT_KEY_COLUMNS:
        column_variants = variants.filter(f"column_name = '{column}'")
        variant_lookup = Lookup(
            column_variants.selectExpr(f"variant AS {column}", "preferred"), (column,)
        )
        normalized_key = F.expr(f"coalesce(preferred, {column})")
        for subject, table in tables.items():
            if column in table.columns:
                joined = variant_lookup.join(table, "left").withColumn(
                    column, normalized_key
                )
                tables[subject] = joined.drop("preferred")
    return tables


def _repair_table_keys(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {
            column: F.expr(repair_expr)
            for column, repair_expr in _REPAIRS.items()
            if column in table.columns
        }
    )
