"""Incremental dimension upserts that preserve existing surrogate keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from chalkmart.model.dimensions import Dimension
from chalkmart.operators.checks import enforce
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.numbering import number_rows
from chalkmart.operators.together import run_concurrently
from chalkmart.plans.loading.star_load import KeyLookups, build_key_lookup
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.warehouse import Draft


def upsert_dimension(
    draft: Draft, dimension: Dimension, deliveries: Staging
) -> DataFrame:
    """Upsert and return the dimension. New members get surrogate keys above the current maximum.

    As in the full load, attributes come from the row that sorts first. The upsert is therefore
    idempotent and independent of delivery order.
    """
    stored = draft.read(dimension.table)
    changes = checkpoint(_detect_changes(stored, dimension, deliveries))
    if changes.isEmpty():
        return stored
    max_key = stored.selectExpr(f"coalesce(max({dimension.key}), 0)").collect()[0][0]
    new_members = changes.filter(f"{dimension.key} IS NULL").drop(dimension.key)
    inserts = number_rows(
        new_members, dimension.natural_key, dimension.key, after=max_key
    )
    updates = changes.filter(f"{dimension.key} IS NOT NULL")
    unchanged = stored.join(updates, dimension.key, "left_anti")
    draft.replace(dimension.table, unchanged.unionByName(updates).unionByName(inserts))
    enforce(draft.read, dimension.constraints)
    return draft.read(dimension.table)


def upsert_dimensions(
    draft: Draft, dimensions: Sequence[Dimension], deliveries: Staging
) -> KeyLookups:
    """Upsert several dimensions, and return their key lookups."""

    def upsert(dimension: Dimension) -> Lookup:
        return build_key_lookup(
            upsert_dimension(draft, dimension, deliveries), dimension
        )

    lookups = run_concurrently(
        draft.spark, [partial(upsert, dimension) for dimension in dimensions]
    )
    return dict(zip(dimensions, lookups))


def with_change_type(
    after: DataFrame, before: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add a `change_type` column: 'new', 'changed' or 'unchanged' relative to `before`."""
    row_struct = _struct_expr(after.columns)
    previous = before.selectExpr(dimension.key, f"{row_struct} AS earlier")
    change_type = f"""CASE
        WHEN earlier IS NULL THEN 'new'
        WHEN earlier = {row_struct} THEN 'unchanged'
        ELSE 'changed' END"""
    joined = after.join(previous, dimension.key, "left")
    return joined.selectExpr(*after.columns, f"{change_type} AS change_type")


def _detect_changes(
    stored: DataFrame, dimension: Dimension, deliveries: Staging
) -> DataFrame:
    """Return incoming members that are new (null surrogate key) or sort before their stored row."""
    incoming = dimension.members(deliveries)
    row_struct = _struct_expr(incoming.columns)
    existing = stored.selectExpr(
        dimension.key, *dimension.natural_key, f"{row_struct} AS stored"
    )
    joined = incoming.join(existing, list(dimension.natural_key), "left")
    return joined.filter(f"stored IS NULL OR {row_struct} < stored").drop("stored")


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"
