"""Cluster schools into comparable peer groups by size and student needs."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import all_not_null, literal, aliased_columns
from chalkmart.functions.numbers import is_percentage, mean
from chalkmart.model.cells import COUNT, PERCENT, SCHOOL_YEAR
from chalkmart.model.dimensions import IS_SCHOOL
from chalkmart.model.facts import ORG_YEAR
from chalkmart.model.org_years import with_latest_year
from chalkmart.operators.clustering import refine_clusters
from chalkmart.operators.numbering import number_rows

PEER_GROUPS = 5

_NEEDS_COLUMNS = ("el_pct", "hn_pct", "swd_pct")
_FEATURES = ("log_size", *_NEEDS_COLUMNS)
_SPREAD_EPSILON = 1e-12


def peer_groups(enrollment_df: DataFrame, group_count: int = PEER_GROUPS) -> DataFrame:
    """Assign a `peer_group` to each school in the latest year.

    Clusters are initialized as equal-frequency bins by school size, then refined with k-means on
    all features, each scaled to unit variance.
    """
    schools_df = number_rows(
        school_features(enrollment_df), ("log_size", "org_code"), "size_order"
    )
    stats_df = schools_df.selectExpr(
        "count(*)", *(f"stddev_pop({name})" for name in _FEATURES)
    )
    school_count, *stddevs = stats_df.collect()[0]
    scales = [
        1 / stddev if stddev and stddev > _SPREAD_EPSILON else 0.0 for stddev in stddevs
    ]
    binned_df = schools_df.selectExpr(
        *ORG_YEAR,
        f"CAST((size_order - 1) * {group_count} DIV {max(school_count, 1)} AS int) AS peer_group",
        *(
            f"{name} * {literal(scale)} AS {name}"
            for name, scale in zip(_FEATURES, scales)
        ),
    )
    return refine_clusters(binned_df, _FEATURES, "peer_group", group_count).drop(
        *_FEATURES
    )


def school_features(enrollment_df: DataFrame) -> DataFrame:
    """Compute log size and needs percentages per school for the latest year with all features."""
    schools_df = enrollment_df.filter(IS_SCHOOL).selectExpr(
        "org_code",
        f"{SCHOOL_YEAR} AS school_year",
        f"{COUNT.read('total_cnt')} AS size",
        *(f"{PERCENT.read(column)} AS {column}" for column in _NEEDS_COLUMNS),
    )
    is_valid = " AND ".join(
        [all_not_null(*ORG_YEAR), "size > 0", *map(is_percentage, _NEEDS_COLUMNS)]
    )
    return (
        with_latest_year(schools_df, among=schools_df.filter(is_valid))
        .filter(f"school_year = latest_year AND {is_valid}")
        .groupBy(*ORG_YEAR)
        .agg(
            *aliased_columns(
                log_size="avg(ln(size))",
                **{column: mean(column) for column in _NEEDS_COLUMNS},
            )
        )
    )
