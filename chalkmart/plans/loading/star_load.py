"""Write dimension and fact tables to a warehouse draft.

Constraint violations raise before the draft is published, so readers never see an invalid load.
"""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from chalkmart.model.dimensions import DATE, SCHOOL, Dimension
from chalkmart.model.facts import FACTS, Fact, referenced_dimensions
from chalkmart.model.org_years import collect_school_years
from chalkmart.model.schemas import conform_to_schema
from chalkmart.model.star import StoredStar
from chalkmart.operators.checks import enforce
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.numbering import number_rows
from chalkmart.operators.reshape import union_by_name
from chalkmart.operators.together import run_concurrently
from chalkmart.sources.inputs import Staging
from chalkmart.sources.warehouse import Draft, Snapshot

KeyLookups = Mapping[Dimension, Lookup]
"""Maps each dimension to its natural-to-surrogate key lookup."""

_log = logging.getLogger(__name__)


def load_star(
    draft: Draft, staging: Staging, facts: Sequence[Fact] = FACTS
) -> StoredStar:
    """Replace the given facts and their dimensions. Other facts must be reloaded afterwards."""
    dimensions = referenced_dimensions(facts)

    def load_dimension_keys(dimension: Dimension) -> Lookup:
        return build_key_lookup(
            _rebuild_dimension(draft, dimension, staging), dimension
        )

    lookups = run_concurrently(
        draft.spark,
        [partial(load_dimension_keys, dimension) for dimension in dimensions],
    )
    keys = dict(zip(dimensions, lookups))
    dimension_checks = [
        partial(enforce, draft.read, dimension.constraints) for dimension in dimensions
    ]
    fact_loads = [partial(_load_fact, draft, fact, staging, keys) for fact in facts]
    run_concurrently(draft.spark, fact_loads + dimension_checks)
    return StoredStar(staging, draft)


def load_dimension(draft: Draft, dimension: Dimension, staging: Staging) -> DataFrame:
    """Replace a dimension and return the stored table. Dependent facts must then be reloaded."""
    dimension_df = _rebuild_dimension(draft, dimension, staging)
    enforce(draft.read, dimension.constraints)
    return dimension_df


def build_key_lookup(dimension_df: DataFrame, dimension: Dimension) -> Lookup:
    """Build the natural-to-surrogate key lookup for a stored dimension."""
    return Lookup(
        dimension_df.selectExpr(*dimension.natural_key, dimension.key),
        dimension.natural_key,
    )


def build_fact_rows(
    staged_df: DataFrame, fact: Fact, keys: KeyLookups, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean staged rows and conform them to the fact table schema."""
    return with_surrogate_keys(
        fact.rows_with_org(staged_df, keys[SCHOOL], carry), fact, keys
    )


def with_surrogate_keys(df: DataFrame, fact: Fact, keys: KeyLookups) -> DataFrame:
    """Add surrogate keys to cleaned rows and apply the fact schema, dropping unmatched rows."""
    for dimension in fact.dimensions:
        if dimension.key not in df.columns:
            df = keys[dimension].join(df)
    df = conform_to_schema(fact.table, df)
    # After a shuffle by org, every task holds every year and would write a small file for each.
    # Rebalancing co-locates rows by year and splits large years to the advisory partition size.
    return df if keys[SCHOOL].is_small else df.hint("rebalance", "school_year")


def replace_fact_years(
    draft: Draft, fact: Fact, df: DataFrame, years: Collection[int]
) -> None:
    """Overwrite the given year partitions with keyed rows, and validate only those partitions."""
    written_df = draft.replace_years(fact.table, df, years)
    enforce(
        lambda table: written_df if table == fact.table else draft.read(table),
        fact.constraints,
    )


def row_counts(snapshot: Snapshot, tables: Iterable[str]) -> DataFrame:
    """Return the `row_count` of each stored table, with the table name in `obj`."""
    return union_by_name(
        snapshot.read(table).selectExpr(f"'{table}' AS obj", "count(*) AS row_count")
        for table in tables
    )


def _rebuild_dimension(
    draft: Draft, dimension: Dimension, staging: Staging
) -> DataFrame:
    """Rebuild a dimension with new surrogate keys, dropping facts that reference the old keys."""
    for fact in FACTS:
        if dimension in fact.dimensions:
            draft.forget(fact.table)
            if draft.forget(fact.ledger):
                _log.warning(
                    "%s loses the changes applied to it; refresh it again", fact.table
                )
    members_df = number_rows(
        dimension.members(staging), dimension.natural_key, dimension.key
    )
    if dimension is DATE:
        _log.info("loading %d school years", len(collect_school_years(members_df)))
    return draft.replace(
        dimension.table, conform_to_schema(dimension.table, members_df)
    )


def _load_fact(draft: Draft, fact: Fact, staging: Staging, keys: KeyLookups) -> None:
    draft.replace(
        fact.table, build_fact_rows(staging[fact.subject], fact, keys), by_year=True
    )
    enforce(draft.read, fact.constraints)
