"""Compare dashboard rows with independently filtered and aggregated fact rows."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP
from itertools import product

import pytest
from pyspark.sql import functions as F

from chalkmart.model.dimensions import SCHOOL
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, EXPENDITURES, FACTS, STAFFING
from chalkmart.model.star import LiveStar
from chalkmart.plans.loading.star_load import load_star
from chalkmart.plans.quality.star_checks import (
    coverage,
    named_checks,
    row_reconciliation,
)
from chalkmart.plans.reports.dashboard import (
    FILTER_COLUMNS,
    IS_PER_CAPITA,
    measures,
    aggregate_by_org,
)
from chalkmart.plans.reports.queries import dashboard_measures
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import StagingFolder
from tests.support import collect_rows, write_data_folder


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    return LiveStar.over(spark, awkward_dir)


@pytest.fixture(scope="module")
def panels(spark, awkward_dir):
    """Index dashboard rows by panel, active filter columns and filter values."""
    index = defaultdict(lambda: defaultdict(dict))
    for row in dashboard_measures(spark, awkward_dir).collect():
        filters = tuple(row.filters.split(",")) if row.filters else ()
        values = tuple(row[name] for name in filters)
        assert all(row[name] is None for name in FILTER_COLUMNS if name not in filters)
        assert values not in index[row.panel][filters]
        index[row.panel][filters][values] = row
    return index


@pytest.fixture(scope="module")
def hand_dir(tmp_path_factory):
    """Write a dataset of two districts and one school, small enough to verify by hand."""
    school = {"sy": "2026", "org_code": "A1", "org_type": "School", "dist_code": "A"}
    districts = [
        {"org_code": code, "org_type": "District", "dist_code": code} for code in "AB"
    ]
    spending = [
        ("2024", "Per Pupil", "Total Expenditures", "140", "260"),
        ("2020", "Per Pupil", "Total Expenditures", "0", "90"),
        ("2024", "Per Pupil", "Teaching", "100", "200"),
        ("2024", "Per Pupil", "Meals", "40", "60"),
        ("2024", "By Fund", "General", "1,000", "2,000"),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("by_hand"),
        stg_enrollment=[school | org | {"k_cnt": "5"} for org in ({}, *districts)],
        stg_attendance=[
            school | {"sy": year, "stu_grp": "All Students", "attend_rate": rate}
            for year, rate in (("2025", "101%"), ("2026", "90%"), ("2026", "*"))
        ],
        stg_staffing=[
            school | {"jobclass_cat": job, "jobclass": job, "fte_total": fte}
            for job, fte in (("All", "10"), ("Teacher", "7"), ("Nurse", "2"))
        ],
        stg_expenditures=[
            {
                "sy": year,
                "dist_code": code,
                "ind_cat": category,
                "ind_subcat": subcategory,
            }
            | {"ind_value": value, "ind_value_type": "Amount"}
            for year, category, subcategory, *values in spending
            for code, value in zip("AB", values)
        ],
    )


@pytest.fixture(scope="module")
def by_hand(spark, hand_dir):
    return checkpoint(dashboard_measures(spark, hand_dir))


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a dashboard on skewed data: 500 schools in district A, 300 with no district, 2 in B."""
    schools = [
        {
            "sy": year,
            "org_code": f"{code}-{number}",
            "org_type": "School",
            "dist_code": code,
        }
        for code, size in (("A", 500), (None, 300), ("B", 2))
        for number, year in product(range(size), ("2025", "2026"))
    ]
    rates = (("Midyear", "80%"), ("Full Year", "90%"))
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("crowded"),
        stg_enrollment=[school | {"k_cnt": school["sy"][-1]} for school in schools],
        stg_attendance=[
            school
            | {"stu_grp": "All Students", "attend_period": period, "attend_rate": rate}
            for school, (period, rate) in product(schools, rates)
        ],
    )
    return dashboard_measures(spark, data_dir)


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def mean(values):
    return pytest.approx(float(sum(values) / len(values)))


def assert_panel(grouping_sets, measure, fact_df, column, agg_func):
    rows = fact_df.collect()
    assert rows
    for filters, panel_rows in grouping_sets.items():
        groups = defaultdict(list)
        for row in rows:
            values = groups[tuple(row[name] for name in filters)]
            if row[column] is not None:
                values.append(row[column])
        expected = {
            key: agg_func(values) if values else None for key, values in groups.items()
        }
        assert {key: row[measure] for key, row in panel_rows.items()} == expected


def test_enrollment_is_summed_across_schools_per_year(star, panels):
    schools_df = star.described(ENROLLMENT).filter("org_type = 'School'")
    assert len(panels["enrollment"]) == 6
    assert all("school_year" in filters for filters in panels["enrollment"])
    assert_panel(panels["enrollment"], "total_enrolled", schools_df, "enrolled", sum)


@pytest.mark.parametrize(
    "measure", ["attend_rate", "avg_days_absent", "pct_chronic_abs_10"]
)
def test_attendance_is_averaged_per_student_group(star, panels, measure):
    schools_df = star.described(ATTENDANCE).filter("org_type = 'School'")
    assert len(panels["attendance"]) == 12
    assert all("student_group" in filters for filters in panels["attendance"])
    assert_panel(panels["attendance"], measure, schools_df, measure, mean)


def test_staffing_does_not_double_count_totals_and_job_classes(star, panels):
    schools_df = star.described(STAFFING).filter("org_type = 'School'")
    assert len(panels["staffing"]) == 9
    assert all(
        {"school_year", "is_all"} <= set(filters) for filters in panels["staffing"]
    )
    assert_panel(panels["staffing"], "fte_total", schools_df, "fte_total", sum)


def test_finance_aggregates_totals_and_subcategories_separately(star, panels):
    spending_df = star.fact(EXPENDITURES).selectExpr(
        "*", "org_code AS dist_code", "ind_cat AS category", "ind_subcat AS subcategory"
    )
    totals_df = spending_df.filter("subcategory = 'Total Expenditures'")
    detail_df = spending_df.filter(
        "subcategory <> 'Total Expenditures' AND ind_value_type = 'Amount'"
    )
    detail_df = detail_df.dropna().selectExpr(
        "*", f"struct(ind_value, {IS_PER_CAPITA}) AS figure"
    )

    def aggregate_amounts(amounts):
        total = sum(value for value, _ in amounts)
        return (
            (total / len(amounts)).quantize(total, ROUND_HALF_UP)
            if amounts[0][1]
            else total
        )

    grouping_sets = panels["spend by category"]
    detail_sets = {
        filters: grouping_sets[filters]
        for filters in grouping_sets
        if "subcategory" in filters
    }
    assert len(panels["spend per pupil"]) == len(grouping_sets) == 4
    assert_panel(
        panels["spend per pupil"], "per_pupil_spend", totals_df, "ind_value", mean
    )
    assert_panel(detail_sets, "amount", detail_df, "figure", aggregate_amounts)
    for filters, panel_rows in detail_sets.items():
        subtotals = defaultdict(int)
        for values, row in panel_rows.items():
            subtotals[values[:-1]] += row.amount
        assert {
            values: row.amount for values, row in grouping_sets[filters[:-1]].items()
        } == subtotals


def test_failure_counts_match_named_checks_in_every_grouping_set(star, panels):
    failures = {row.check_name: row.fail_count for row in named_checks(star).collect()}
    by_name = panels["checks"][("check_name",)]
    assert len(panels["checks"]) == 12
    assert {name: row.fail_count for (name,), row in by_name.items()} == failures
    for panel_rows in panels["checks"].values():
        assert (
            sum(row.fail_count for row in panel_rows.values())
            == sum(failures.values())
            > 0
        )


def test_checks_count_only_in_scope_values(by_hand):
    checks_df = by_hand.filter("filters = 'check_name'")
    assert collect_rows(
        checks_df, "check_name", "values_checked", "fail_count", "fail_share"
    ) == [
        ("Attendance rate 0-100", 2, 1, 0.5),
        ("Chronic absence 0-100", 0, 0, None),
        ("Enrollment non-negative", 3, 0, 0.0),
        ("Enrollment school FK valid", 3, 0, 0.0),
        ("Per-pupil spend positive", 4, 1, 0.25),
        ("School codes unique", 3, 0, 0.0),
        ("Staffing FTE non-negative", 3, 0, 0.0),
    ]
    overall_df = by_hand.filter("panel = 'checks' AND filters = ''")
    assert collect_rows(overall_df, "values_checked", "fail_count", "pass_fail") == [
        (18, 2, "FAIL")
    ]


def test_averages_per_pupil_amounts_and_sums_funds_across_districts(by_hand):
    spending_df = by_hand.filter("panel = 'spend by category' AND dist_code IS NULL")
    assert collect_rows(
        spending_df, "category", "subcategory", "amount", "category_share"
    ) == [
        ("By Fund", None, 3000, None),
        ("By Fund", "General", 3000, 1.0),
        ("Per Pupil", None, 200, None),
        ("Per Pupil", "Meals", 50, 0.25),
        ("Per Pupil", "Teaching", 150, 0.75),
    ]


def test_staffing_total_filter_and_year_coverage_per_subject(by_hand):
    staffing_df = by_hand.filter("filters = 'school_year,is_all'")
    assert collect_rows(staffing_df, "is_all", "fte_total") == [(False, 9), (True, 10)]
    coverage_df = by_hand.filter("panel = 'coverage' AND filters IN ('', 'subject')")
    assert collect_rows(
        coverage_df, "subject", "first_year", "last_year", "years_covered"
    ) == [
        (None, 2020, 2026, 4),
        ("attendance", 2025, 2026, 2),
        ("enrollment", 2026, 2026, 1),
        ("expenditures", 2020, 2024, 2),
        ("staffing", 2026, 2026, 1),
    ]


def test_orphaned_and_duplicate_keys_fail_checks(spark, warehouse, hand_dir):
    with warehouse.update() as transaction:
        stored = load_star(transaction, StagingFolder(spark, hand_dir))
        districts_df = transaction.read(SCHOOL.table).filter("org_type = 'District'")
        duplicate_df = districts_df.filter("org_code = 'A'").withColumn(
            "school_key", F.lit(99).cast("long")
        )
        transaction.replace(SCHOOL.table, districts_df.union(duplicate_df))
    checks_df = measures(stored).filter(
        "filters = 'check_name' AND check_name ILIKE '%school%'"
    )
    expected = [("Enrollment school FK valid", 1), ("School codes unique", 1)]
    assert collect_rows(checks_df, "check_name", "fail_count") == expected


def test_facts_are_preaggregated_once_before_filtering(star, capsys):
    for fact in FACTS:
        aggregate_by_org(star.fact(fact), fact, star.orgs).explain()
        plan = capsys.readouterr().out
        # Enrollment's only Expand node unpivots its wide rows into one row per grade.
        assert (plan.count("FileScan"), plan.count("Expand")) == (1, fact is ENROLLMENT)
    measures(star).explain("formatted")
    assert re.findall("ReadSchema: (.*)", capsys.readouterr().out) == ["struct<>"] * 4


def test_aggregates_are_not_reshuffled_per_grouping_set(crowded):
    attendance_df = crowded.filter("panel = 'attendance'")
    fact_rows = 802 * 4
    assert len(attendance_df.collect()) == (802 + 3 + 1) * 9
    assert (
        0
        < count_shuffled_rows(attendance_df._jdf.queryExecution().executedPlan())
        < 1.1 * fact_rows
    )


def test_large_district_has_one_row_per_filter_combination(crowded):
    enrollment_df = crowded.filter(
        "panel = 'enrollment' AND filters = 'school_year,dist_code'"
    )
    assert collect_rows(
        enrollment_df, "dist_code", "school_year", "total_enrolled", "enrolled_change"
    ) == [
        (None, 2025, 1500, None),
        (None, 2026, 1800, 300),
        ("A", 2025, 2500, None),
        ("A", 2026, 3000, 500),
        ("B", 2025, 10, None),
        ("B", 2026, 12, 2),
    ]
    coverage_df = crowded.filter("panel = 'coverage' AND filters = 'dist_code'")
    assert collect_rows(coverage_df, "dist_code", "years_covered") == [
        (None, 2),
        ("A", 2),
        ("B", 2),
    ]


@pytest.mark.parametrize(
    ("panel", "measure", "change"),
    [
        ("enrollment", "total_enrolled", "enrolled_change"),
        ("spend per pupil", "per_pupil_spend", "spend_change"),
    ],
)
def test_year_over_year_changes_use_same_filters(panels, panel, measure, change):
    for filters, panel_rows in panels[panel].items():
        for values, row in panel_rows.items():
            prior = "school_year" in filters and panel_rows.get(
                (row.school_year - 1, *values[1:])
            )
            has_both_years = prior and None not in (row[measure], prior[measure])
            assert row[change] == (
                row[measure] - prior[measure] if has_both_years else None
            )


def test_shares_use_category_total_under_same_filters(panels):
    grouping_sets = panels["spend by category"]
    for filters in (filters for filters in grouping_sets if "subcategory" in filters):
        for values, row in grouping_sets[filters].items():
            subtotal = grouping_sets[filters[:-1]][values[:-1]].amount
            share = (
                pytest.approx(float(row.amount / subtotal)) if subtotal > 0 else None
            )
            assert row.category_share == share


def test_coverage_and_row_counts_match_quality_views(star, panels):
    for subject, *years in coverage(star).collect():
        panel_row = panels["coverage"][("subject",)][(subject,)]
        assert [
            panel_row.first_year,
            panel_row.last_year,
            panel_row.years_covered,
        ] == years
    for subject, *counts in row_reconciliation(star).collect():
        panel_row = panels["row counts"][("subject",)][(subject,)]
        assert [panel_row.staging_rows, panel_row.fact_rows] == counts


def test_empty_tables_return_only_zero_row_counts(spark, empty_dir):
    rows = collect_rows(
        dashboard_measures(spark, empty_dir), "panel", "staging_rows", "fact_rows"
    )
    assert rows == [("row counts", 0, 0)] * 5
