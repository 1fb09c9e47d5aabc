"""Test that physical plans scale: no Python UDFs, few shuffles and pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from chalkmart.catalog import QUERIES
from chalkmart.model.dimensions import SCHOOL
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, FACTS, referenced_dimensions
from chalkmart.model.org_years import operations_figures
from chalkmart.model.star import LiveStar, StoredStar
from chalkmart.operators import grouping
from chalkmart.plans.loading.star_load import (
    build_key_lookup,
    build_fact_rows,
    load_star,
)
from chalkmart.plans.quality.star_checks import named_checks
from chalkmart.plans.reports import operations
from chalkmart.plans.reports.catalog import REPORTS
from chalkmart.plans.views.catalog import VIEWS
from chalkmart.sources.inputs import StagingFolder
from chalkmart.sources.warehouse import Warehouse
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings

STAR_REPORTS = VIEWS | REPORTS
TOGGLES = ("attendance_group_toggle", "staffing_total_toggle")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    with Warehouse.scratch(spark).update() as draft:
        return load_star(draft, StagingFolder(spark, awkward_dir))


@pytest.mark.parametrize("report", STAR_REPORTS.values(), ids=STAR_REPORTS)
def test_reports_use_native_plans_and_match_on_stored_and_live_star(
    spark, stored, plan_of, report
):
    stored_df = report(stored)
    live_df = report(LiveStar(spark, stored.staging))
    for plan in (plan_of(stored_df), plan_of(live_df)):
        assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert stored_df.dtypes == live_df.dtypes
    assert_same_rows(collect_rows(stored_df), collect_rows(live_df))


def test_fact_to_dimension_joins_do_not_shuffle(stored, plan_of):
    key_lookups = {
        dim: build_key_lookup(stored.dimension(dim), dim)
        for dim in ENROLLMENT.dimensions
    }
    fact_df = build_fact_rows(stored.staging["enrollment"], ENROLLMENT, key_lookups)
    assert " Exchange " not in plan_of(fact_df)
    assert " Exchange " not in plan_of(stored.described(ATTENDANCE))


def test_large_load_joins_orgs_before_unpivot(spark, stored, plan_of):
    key_lookups = {
        dim: build_key_lookup(stored.dimension(dim), dim)
        for dim in ENROLLMENT.dimensions
    }
    with settings(spark, LARGE_DATA_CONF):
        key_lookups[SCHOOL] = build_key_lookup(stored.dimension(SCHOOL), SCHOOL)
        plan = plan_of(
            build_fact_rows(stored.staging["enrollment"], ENROLLMENT, key_lookups)
        )
    year_exchange, *org_exchanges = plan.split(" Exchange ")[1:]
    assert "REBALANCE" in year_exchange and "Expand" in year_exchange
    assert [side.startswith("hashpartitioning(org_code") for side in org_exchanges] == [
        True,
        True,
    ]


def test_summary_shuffles_each_fact_once(spark, stored, plan_of, large_tables):
    # Dynamic partition pruning would print one side of the join twice in the plan.
    with settings(
        spark, {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    ):
        assert plan_of(operations_figures(stored)).count(" Exchange ") == 2


def test_summary_pushes_down_filters_and_prunes_columns(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["vw_operations_summary"](spark, awkward_dir), "formatted")
    assert "EqualTo(stu_grp,All Students)" in plan
    assert not re.search(
        "district_and_school|pct_chron_abs_20|total_cnt|el_pct|fte_total", plan
    )


def test_year_filter_prunes_partitions(stored, plan_of):
    plan = plan_of(
        VIEWS["vw_attendance"](stored).filter("school_year = 2026"), "formatted"
    )
    assert re.search(r"PartitionFilters: .*school_year#\d+ = 2026", plan)


@pytest.fixture(scope="module")
def stored_with_a_hot_org(spark, stored):
    """Return a copy of the stored star schema with each fact skewed by duplicating one org's rows."""
    with Warehouse.scratch(spark).update() as draft:
        for dimension in referenced_dimensions(FACTS):
            draft.replace(dimension.table, stored.dimension(dimension))
        for fact in FACTS:
            fact_df = stored.fact(fact)
            copies_expr = f"IF(school_key = {fact_df.first().school_key}, 3000, 1)"
            skewed_df = fact_df.selectExpr(
                "*", f"explode(sequence(1, {copies_expr})) AS copy"
            ).drop("copy")
            draft.replace(fact.table, skewed_df, by_year=True)
        return StoredStar(stored.staging, draft)


@pytest.mark.parametrize("subject", [fact.subject for fact in FACTS])
def test_year_filter_prunes_partitions_through_salted_join(
    spark, stored_with_a_hot_org, plan_of, subject
):
    view = VIEWS[f"vw_{subject}"]
    star = stored_with_a_hot_org
    expected = collect_rows(view(star))
    with settings(spark, LARGE_DATA_CONF):
        salted_df = view(StoredStar(star.staging, star.snapshot))
        plan = plan_of(salted_df.filter("school_year = 2026"), "formatted")
        assert "_salt" in plan and re.search(
            r"PartitionFilters: .*school_year#\d+ = 2026", plan
        )
        assert collect_rows(salted_df) == expected


def test_salted_load_prunes_unused_columns(spark, stored, plan_of, large_tables):
    key_lookups = {
        dim: build_key_lookup(stored.dimension(dim), dim)
        for dim in ENROLLMENT.dimensions
    }
    duplicated_df = stored.staging["enrollment"].selectExpr(
        "*", "explode(sequence(1, 200)) AS copy"
    )
    skewed_df = duplicated_df.withColumn("org_code", F.left("org_code", F.lit(1)))
    plan = plan_of(build_fact_rows(skewed_df, ENROLLMENT, key_lookups), "formatted")
    assert "_salt" in plan and "el_pct" not in plan


def test_value_checks_scan_attendance_once(stored, plan_of):
    assert plan_of(named_checks(stored), "formatted").count("/fact/attendance/") == 1


def test_data_quality_rules_scan_each_table_once(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["dq_rule_violations"](spark, awkward_dir), "formatted")
    assert len(re.findall(r"/stg_\w+\.parquet", plan)) == 4


def test_orgs_are_partially_deduplicated_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(LiveStar.over(spark, awkward_dir).dimension(SCHOOL))
    _, before_second_shuffle, before_first_shuffle = plan.split(" Exchange ")
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )
    assert re.search("WindowGroupLimit.*Partial", before_second_shuffle)


def test_top_schools_apply_partial_group_limit_before_shuffle(stored, plan_of):
    plan = plan_of(operations.highest_chronic_absence(stored))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_group_gaps_shuffle_attendance_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(QUERIES["attendance_group_gaps"](spark, awkward_dir)).count(
            " Exchange "
        )
        == 1
    )


@pytest.mark.parametrize("name", TOGGLES)
def test_toggle_report_does_not_shuffle_high_precision_decimals(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir), "formatted")
    # Spark adds this flag to the aggregation buffer of every decimal sum that does not fit in a long.
    assert "isEmpty" not in plan


@pytest.mark.parametrize("name", TOGGLES)
def test_toggle_report_aggregates_and_joins_orgs_in_one_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(r"hashpartitioning\(org_code#\d+, school_year|Broadcast", plan)
    # One shuffle for the fact, two to resolve each org's attributes, and one by district.
    assert plan.count(" Exchange ") == 4
    assert re.search("ShuffledHashJoin.*BuildLeft", plan)


@pytest.mark.parametrize("name", ["attendance_group_gaps", *TOGGLES])
def test_pre_aggregating_hot_keys_preserves_report_results(
    stored_with_a_hot_org, plan_of, monkeypatch, name
):
    expected = collect_rows(REPORTS[name](stored_with_a_hot_org))
    monkeypatch.setattr(grouping, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 3000)
    report = REPORTS[name](stored_with_a_hot_org)
    assert "xxhash64" in plan_of(report)
    assert collect_rows(report) == expected
