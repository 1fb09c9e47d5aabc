"""Test rollup sums against Spark's grouping sets and check their distribution across tasks."""

import pytest

from chalkmart.functions.expressions import aliased_columns
from chalkmart.operators.reshape import union_by_name
from chalkmart.plans.reports.rollup import (
    BUCKET_COLUMN,
    ORGS_PER_BUCKET,
    ORGS_PER_TASK,
    Rollup,
    task_count,
)
from tests.support import LARGE_DATA_CONF, collect_rows, settings

COLUMNS = ("dist_code", "org_code", "kind")
GROUPING_SETS = [
    COLUMNS,
    COLUMNS[:2],
    ("dist_code", "kind"),
    ("dist_code",),
    ("kind",),
    (),
]


@pytest.fixture
def orgs(spark):
    """Return skewed orgs: half share one district and a quarter have a null district."""
    district_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 100 END"
    return spark.range(10 * ORGS_PER_BUCKET).selectExpr(
        "id AS org_code", f"{district_expr} AS dist_code"
    )


@pytest.mark.parametrize("planning", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_rollup_levels_match_grouping_sets(spark, orgs, planning):
    df = orgs.selectExpr(
        "*",
        "explode(array('a', 'a', 'b', NULL)) AS kind",
        "nullif(org_code % 7, 0) AS figure",
    )
    grouped_columns_sql = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in COLUMNS
    )
    aggregates = aliased_columns(
        figure="sum(figure)", filters=f"concat_ws(',', {grouped_columns_sql})"
    )
    expected = collect_rows(df.groupingSets(GROUPING_SETS, *COLUMNS).agg(*aggregates))
    with settings(spark, planning):
        levels = Rollup(orgs).levels(df, GROUPING_SETS, ["figure"])
        assert (
            collect_rows(union_by_name(levels), *COLUMNS, "figure", "filters")
            == expected
        )


def test_large_district_is_split_across_buckets(orgs):
    (by_org,) = Rollup(orgs).levels(
        orgs.selectExpr("*", "1 AS figure"), [COLUMNS[:2]], ["figure"]
    )
    (max_bucket_size,) = max(
        collect_rows(by_org.groupBy("dist_code", BUCKET_COLUMN).count(), "count")
    )
    assert max_bucket_size < 1.5 * ORGS_PER_BUCKET


def test_task_count_scales_with_org_count(spark):
    assert task_count(spark.range(0)) == spark.sparkContext.defaultParallelism
    assert task_count(spark.range(5000 * ORGS_PER_TASK)) == 5000
