"""Org attribute history and entity resolution, which the org dimension does not capture."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns
from chalkmart.functions.text import lower_ascii, is_blank
from chalkmart.model.cells import SCHOOL_YEAR
from chalkmart.model.dimensions import org_rows
from chalkmart.model.facts import ORG_YEAR
from chalkmart.operators.components import connected_components, star_edges
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import distinct_texts, first_per_key, unpivot_groups
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging

_TRACKED_ATTRIBUTES = ("org_name", "org_type", "dist_code")


def attribute_history(staging: Staging) -> DataFrame:
    """Build an SCD Type 2 history of each org's name, type and district over its reported years."""
    orgs_df = org_rows(staging, f"{SCHOOL_YEAR} AS school_year", *_TRACKED_ATTRIBUTES)
    yearly_df = first_per_key(
        distinct_texts(orgs_df.filter("school_year IS NOT NULL")),
        ORG_YEAR,
        _TRACKED_ATTRIBUTES,
    )
    attribute_struct = f"struct({', '.join(_TRACKED_ATTRIBUTES)})"
    over_clause = "OVER (PARTITION BY org_code ORDER BY school_year)"
    version_starts_df = yearly_df.selectExpr(
        "*",
        f"lag({attribute_struct}) {over_clause} IS DISTINCT FROM {attribute_struct} AS is_start",
        f"lag(school_year) {over_clause} AS year_before",
        "max(school_year) OVER (PARTITION BY org_code) AS final_year",
    ).filter("is_start")
    return version_starts_df.selectExpr(
        "org_code",
        "school_year AS first_year",
        f"coalesce(lead(year_before) {over_clause}, final_year) AS last_year",
        *_TRACKED_ATTRIBUTES,
        f"lead(school_year) {over_clause} IS NULL AS is_current",
    )


def identity_groups(staging: Staging) -> DataFrame:
    """Map each raw org code to the lowest code and the size of its identity group.

    Codes are linked if they differ only in padding and leading zeros, or if they have had the same
    name in the same district. Each connected component is one group, representing a single org.
    """
    orgs_df = org_rows(staging, "dist_code", "org_name").filter(
        f"NOT {is_blank('org_code')}"
    )
    names_df = checkpoint(distinct_texts(orgs_df))
    normalized_name = lower_ascii("nullif(trim(org_name), '')")
    match_keys = [
        {"link": "concat('code ', trim(LEADING '0' FROM trim(org_code)))"},
        {
            "link": f"concat('name ', length(dist_code), ' ', dist_code, {normalized_name})"
        },
    ]
    match_keys_df = unpivot_groups(names_df, ("org_code",), match_keys).filter(
        "link IS NOT NULL"
    )
    components_df = connected_components(star_edges(match_keys_df, "link", "org_code"))
    groups_df = components_df.groupBy("component").agg(
        *aliased_columns(first_code="min(node)", size="count(*)")
    )
    linked_df = Lookup(checkpoint(groups_df), ("component",)).join(components_df)
    codes_df = names_df.selectExpr("org_code AS node").distinct()
    return codes_df.join(linked_df, "node", "left").selectExpr(
        "node AS org_code",
        "coalesce(first_code, node) AS group_code",
        "coalesce(size, 1) AS group_size",
    )
