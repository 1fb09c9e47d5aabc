"""Test data quality checks and reports on small inputs against hand-calculated results."""

from decimal import Decimal

import pytest

from chalkmart.catalog import QUERIES
from chalkmart.model import org_years
from chalkmart.model.star import LiveStar
from chalkmart.operators.checks import ConstraintViolation
from chalkmart.plans.loading.lengths import LengthViolation
from chalkmart.plans.loading.rebuild import rebuild
from chalkmart.plans.reports.access import UserStar
from chalkmart.plans.views.catalog import CURATED_VIEWS
from chalkmart.sources.inputs import StagingFolder, read_input
from tests.support import collect_rows, write_data_folder


def org_row(code, year="2026", **columns):
    """Build an organization row. District codes are one letter; school codes append a digit."""
    org_type = "School" if code[1:] else "District"
    return {
        "sy": year,
        "org_code": code,
        "org_type": org_type,
        "dist_code": code[0],
        **columns,
    }


def staffing_row(code, job_class, fte):
    return org_row(code, jobclass_cat=job_class, jobclass=job_class, fte_total=fte)


def attendance_row(code, rate, year="2026", group="All Students"):
    return org_row(code, year, stu_grp=group, attend_rate=rate)


def expenditure_row(district, subcategory, value, year="2024", category="Per Pupil"):
    labels = {
        "ind_cat": category,
        "ind_subcat": subcategory,
        "ind_value_type": "Amount",
    }
    return {"sy": year, "dist_code": district, "ind_value": value, **labels}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_data_folder(tmp_path, **tables)
    )


def test_staffing_mismatch_does_not_sum_duplicate_totals_and_counts_suppressed_detail(
    run,
):
    duplicates = [
        staffing_row("A", "All", "5"),
        staffing_row("A", "Teacher", "3"),
        staffing_row("A", "Nurse", "2.1"),
    ] * 2
    restated = [
        staffing_row("B", "All", "5"),
        staffing_row("B", "All", "6"),
        staffing_row("B", "Teacher", "5"),
    ]
    suppressed = [
        staffing_row("C", "All", "5"),
        staffing_row("C", "Teacher", "3"),
        staffing_row("C", "Nurse", "*"),
    ]
    mismatches_df = run(
        "dq_staffing_total_mismatch", stg_staffing=[*duplicates, *restated, *suppressed]
    )
    assert collect_rows(mismatches_df) == [
        ("B", 2026, 6, 5, 1, 0),
        ("C", 2026, 5, 3, 2, 1),
    ]


def test_spending_totals_are_reconciled_individually_within_category(run):
    total_label = "Total Expenditures"
    rounded = [
        (total_label, "17,607"),
        (total_label, "17,607"),
        ("x", "17,000"),
        ("y", "606"),
    ]
    suppressed = [(total_label, "900"), ("x", "600"), ("y", "N/A")]
    rows = [expenditure_row("A", *line_item) for line_item in rounded]
    rows += [
        expenditure_row("B", *line_item, category=None) for line_item in suppressed
    ]
    mismatches_df = run(
        "dq_spend_total_mismatch",
        stg_enrollment=[org_row("A"), org_row("B")],
        stg_expenditures=rows,
    )
    assert collect_rows(mismatches_df) == [("B", 2024, None, 900, 600, 300, 1)]


def test_conflicting_duplicates_are_detected_by_column_values(run):
    exact_duplicates = [org_row("A", org_name="Oak")] * 3
    null_or_control_characters = [
        org_row("B"),
        org_row("B", org_name="\x01\x00\x00\x00"),
    ]
    shifted = [org_row("C", k_cnt="1"), org_row("C", g1_cnt="1")]
    null_keys = [org_row("D", None), org_row("D", None, k_cnt="1")]
    rows = [*exact_duplicates, *null_or_control_characters, *shifted, *null_keys]
    result_df = run("dq_grain_duplicates", stg_enrollment=rows).filter(
        "subject = 'enrollment'"
    )
    assert collect_rows(result_df) == [("enrollment", 2, 3, 4, 2, "FAIL")]


def test_rules_check_only_parseable_values_in_rows_matching_filter(run):
    base_rule = {
        "subject": "attendance",
        "column_name": "attend_rate",
        "min_value": Decimal(0),
    }
    only_girls = {
        "filter_column": "stu_grp",
        "filter_text": "Girls",
        "min_exclusive": True,
    }
    rules = [
        base_rule | {"rule_id": 1, "check_name": "range", "max_value": Decimal(100)},
        base_rule | {"rule_id": 2, "check_name": "positive", **only_girls},
    ]
    rows = [
        attendance_row("A", "100.5%"),
        attendance_row("B", "0%"),
        attendance_row("C", "*"),
    ]
    rows += [
        attendance_row("D", "0%", group="Girls"),
        attendance_row("E", "100%", group="Girls"),
    ]
    violations_df = run("dq_rule_violations", stg_attendance=rows, dq_rules=rules)
    assert collect_rows(violations_df, "rule_id", "org_code") == [(1, "A"), (2, "D")]


def test_scorecard_forward_fills_spending(run):
    scorecard_df = run(
        "district_scorecard",
        stg_enrollment=[
            org_row("A", k_cnt="1,000", g1_cnt="20"),
            org_row("A1", k_cnt="7"),
        ],
        stg_attendance=[
            attendance_row("A", "90%"),
            attendance_row("A", "94%"),
            attendance_row("A", "1%", group="Boys"),
        ],
        stg_staffing=[
            staffing_row("A", "All", "80.5"),
            staffing_row("A", "Teacher", "60"),
        ],
        stg_expenditures=[
            expenditure_row("A", "Total Expenditures", value, year)
            for year, value in (("2022", "10"), ("2024", "15,000"), ("2027", "30"))
        ],
    )
    assert collect_rows(scorecard_df) == [("A", 2026, 1020, 92.0, 80.5, 2024, 15000.0)]


def test_kpis_include_only_schools(run):
    enrollment_rows = [
        org_row("A1", k_cnt="30"),
        org_row("A2", k_cnt="20"),
        org_row("A", k_cnt="50"),
    ]
    rates = [
        attendance_row("A1", "90%"),
        attendance_row("A2", "80%"),
        attendance_row("A", "10%"),
    ]
    tables = {
        "stg_enrollment": [*enrollment_rows, org_row("A1", "2025", k_cnt="40")],
        "stg_attendance": [
            *rates,
            attendance_row("A1", "5%", group="Boys"),
            attendance_row("A1", "70%", "2025"),
        ],
    }
    assert collect_rows(
        run("kpi_enrollment", **tables), "school_year", "total_enrolled"
    ) == [(2026, 50)]
    assert collect_rows(
        run("kpi_attendance", **tables), "school_year", "attend_rate"
    ) == [(2026, 85.0)]


def test_row_level_security_matches_access_audit_in_every_view(spark, run, tmp_path):
    grants = [
        ("kim", "district", "A"),
        ("kim", "school", "A1"),
        ("lee", "DISTRICT", "A"),
    ]
    audit_df = run(
        "curated_views_by_user",
        stg_enrollment=[
            org_row(code, k_cnt="1", g1_cnt="2") for code in ("A", "A1", "B1")
        ],
        stg_attendance=[
            attendance_row("A1", "90%"),
            attendance_row("A1", "91%"),
            attendance_row("B1", "92%"),
        ],
        stg_staffing=[staffing_row("B1", "All", "1")],
        stg_expenditures=[expenditure_row("A", "x", "1")],
        access_grants=[
            dict(zip(("user_name", "access_level", "scope_code"), grant))
            for grant in grants
        ],
    )
    counts = {
        (user, view): view_counts for user, view, *view_counts in collect_rows(audit_df)
    }
    expected = {
        "kim": [[4, 2], [2, 2], [2, 1], [0, 0], [1, 1], [2, 2]],
        "lee": [[0, 0]] * 6,
    }
    star = LiveStar.over(spark, str(tmp_path))
    for user, view_counts in expected.items():
        assert [counts[user, view] for view in CURATED_VIEWS] == view_counts
        user_star = UserStar(
            star, read_input(spark, str(tmp_path), "access_grants"), user
        )
        assert user_star.orgs.table.count() == view_counts[0][1]
        for view, (row_count, _) in zip(CURATED_VIEWS.values(), view_counts):
            assert (view(user_star).count(), view(user_star).dtypes) == (
                row_count,
                view(star).dtypes,
            )


def test_overlong_string_fails_load_only_when_length_check_is_enabled(
    spark, warehouse, tmp_path
):
    def make_staging(name, *rows):
        return StagingFolder(
            spark, write_data_folder(tmp_path / name, stg_attendance=rows)
        )

    valid_row = attendance_row("A", "90%") | {"attend_period": "é" * 20}
    overlong_row = valid_row | {"attend_period": "é" * 20 + " ", "sy": "10000"}
    overlong_staging = make_staging("overlong", overlong_row, overlong_row)
    assert (
        rebuild(
            warehouse, make_staging("fitting", valid_row), check_lengths=True
        ).count()
        == 9
    )
    with pytest.raises(LengthViolation) as exc_info:
        rebuild(warehouse, overlong_staging, check_lengths=True)
    assert collect_rows(exc_info.value.values) == [
        ("dim.date", "sy_label", "9999-10000", 9, 1),
        ("fact.attendance", "attend_period", "é" * 20 + " ", 20, 2),
    ]
    assert warehouse.current().version == 1
    rebuild(warehouse, overlong_staging)
    assert collect_rows(spark.table("vw_attendance"), "length(attend_period)") == [
        (21,),
        (21,),
    ]


def test_load_fails_when_codes_in_year_column_exceed_max_years(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(org_years, "MAX_YEARS", 5)
    misaligned_rows = [
        org_row("A", str(code), k_cnt="1") for code in range(1000001, 1000007)
    ]
    data_dir = write_data_folder(tmp_path, stg_enrollment=misaligned_rows)
    with pytest.raises(ConstraintViolation, match="over 5 school years"):
        rebuild(warehouse, StagingFolder(spark, data_dir))


def test_group_gaps_include_duplicates_and_group_null_period_separately(run):
    # Synthetic test data, including the unparseable values.
    girls = [
        attendance_row("A1", rate, group="Girls")
        for rate in ("80%", "80%", "90.03%", "90.03%", "*")
    ]
    no_baseline = [
        {**attendance_row("A1", "120", group="Boys"), "attend_period": "Midyear"}
    ]
    suppressed = [attendance_row("A1", None, group="Boys"), attendance_row("A2", "*")]
    rounding_tie = [
        attendance_row("A2", rate, group="Boys") for rate in ("70.01", "70.02")
    ]
    null_keys = [{**girls[0], key: None} for key in ("org_code", "sy", "stu_grp")]
    rows = [
        attendance_row("A1", "90%"),
        *girls,
        *no_baseline,
        *suppressed,
        *rounding_tie,
        *null_keys,
    ]
    assert collect_rows(run("attendance_group_gaps", stg_attendance=rows)) == [
        ("A1", 2026, None, "Girls", Decimal("85.02"), 90, Decimal("-4.98")),
        ("A1", 2026, "Midyear", "Boys", 120, None, None),
        ("A2", 2026, None, "Boys", Decimal("70.02"), None, None),
    ]


def test_district_rates_use_exact_mean_of_all_rows_and_count_distinct_schools(run):
    # Synthetic test data, including the unparseable values.
    with_duplicates = [attendance_row("A1", "999.99%")] * 2 + [
        attendance_row("A2", "-0.07"),
        attendance_row("A3", "*"),
    ]
    conflicting_district = [{**attendance_row("A2", "0.29"), "dist_code": "Z"}]
    suppressed = [attendance_row("A1", None, group="Girls")]
    no_district = [
        {**attendance_row("B1", "90.1"), "dist_code": None, "pct_chron_abs_10": "0.07"}
    ]
    null_keys = [
        {**with_duplicates[0], key: None} for key in ("org_code", "sy", "stu_grp")
    ]
    rows = [
        attendance_row("A", "50"),
        *with_duplicates,
        *conflicting_district,
        *suppressed,
        *no_district,
        *null_keys,
    ]
    assert collect_rows(run("attendance_group_toggle", stg_attendance=rows)) == [
        (None, 2026, "All Students", True, 1, 90.1, 0.07),
        ("A", 2026, "All Students", True, 3, 2000.2 / 4, None),
        ("A", 2026, "Girls", False, 1, None, None),
    ]


def test_district_fte_sums_are_exact_and_separate_totals_from_detail(run):
    # Synthetic test data, including the unparseable values.
    extreme_totals = [staffing_row("A1", "All", "999,999,999.9")] * 2 + [
        staffing_row("A2", "All", "-0.15")
    ]
    all_category_detail = [
        {**staffing_row("A1", "All", "0.3"), "jobclass": job}
        for job in ("Aide", "Clerk")
    ]
    suppressed = [staffing_row("A1", "Nurse", "*"), staffing_row("A2", "Nurse", None)]
    no_district = [{**staffing_row("B1", "Nurse", "0"), "dist_code": None}]
    null_keys = [
        {**extreme_totals[0], key: None}
        for key in ("org_code", "sy", "jobclass_cat", "jobclass")
    ]
    rows = [
        staffing_row("A", "All", "7"),
        *extreme_totals,
        *all_category_detail,
        *suppressed,
        *no_district,
        *null_keys,
    ]
    assert collect_rows(run("staffing_total_toggle", stg_staffing=rows)) == [
        (None, 2026, False, "Nurse", 1, 0),
        ("A", 2026, False, "All", 1, Decimal("0.6")),
        ("A", 2026, False, "Nurse", 2, None),
        ("A", 2026, True, "All", 2, Decimal("1999999999.6")),
    ]
