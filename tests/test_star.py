"""Test the star schema modelling rules on a small synthetic dataset with hand-computed results."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from chalkmart.model.dimensions import DATE, GRADE, JOBCLASS, SCHOOL, org_rows
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, EXPENDITURES
from chalkmart.model.star import LiveStar, StoredStar
from chalkmart.operators.checks import ConstraintViolation
from chalkmart.plans.loading.rebuild import rebuild
from chalkmart.plans.loading.reconciliation import reconcile_load
from chalkmart.plans.loading.star_load import (
    load_dimension,
    load_star,
    replace_fact_years,
)
from chalkmart.plans.quality import star_checks
from chalkmart.plans.views import curated
from chalkmart.plans.views.catalog import VIEWS, publish_datasets
from chalkmart.sources.inputs import StagingFolder
from chalkmart.sources.warehouse import Warehouse
from tests.support import collect_rows, write_data_folder

SCHOOL_ROW = {"sy": "2026", "org_code": "01", "org_name": "Birch", "org_type": "School"}
ALL_STUDENTS_ROW = SCHOOL_ROW | {"stu_grp": "All Students"}
TOTAL_SPEND_ROW = {"sy": "2024", "dist_code": "02", "ind_subcat": "Total Expenditures"}
TABLES = {
    "stg_enrollment": [
        SCHOOL_ROW
        | {
            "pk_cnt": "0",
            "k_cnt": "1,103",
            "g1_cnt": "",
            "g2_cnt": "*",
            "sp_cnt": "-3",
        },
        SCHOOL_ROW | {"sy": " 2025", "g12_cnt": "7"},
        SCHOOL_ROW | {"sy": "2025-26", "g12_cnt": "9"},
        SCHOOL_ROW | {"org_code": None, "g12_cnt": "9"},
        SCHOOL_ROW | {"sy": "2020", "g12_cnt": "23.5"},
    ],
    "stg_attendance": [
        ALL_STUDENTS_ROW
        | {"attend_period": "Autumn", "attend_rate": "90%", "org_name": "Alder"},
        ALL_STUDENTS_ROW | {"attend_period": "Midyear", "attend_rate": "101.495%"},
        ALL_STUDENTS_ROW | {"attend_period": "Full Year", "attend_rate": "1000%"},
        ALL_STUDENTS_ROW
        | {"stu_grp": "ALL STUDENTS", "attend_rate": "100%", "pct_chron_abs_20": "-1"},
        ALL_STUDENTS_ROW | {"stu_grp": None, "attend_rate": "-5%"},
        ALL_STUDENTS_ROW | {"org_code": "02", "org_name": None, "attend_rate": "0%"},
    ],
    "stg_staffing": [
        SCHOOL_ROW | {"jobclass_cat": "All", "jobclass": "All", "fte_total": "-2"},
        SCHOOL_ROW | {"jobclass_cat": "All", "jobclass": "Clerk", "org_code": "02"},
        SCHOOL_ROW | {"jobclass_cat": "Office", "jobclass": None},
    ],
    "stg_expenditures": [
        TOTAL_SPEND_ROW | {"ind_value": "0"},
        TOTAL_SPEND_ROW | {"ind_subcat": "Share", "ind_value": "34.2%"},
        TOTAL_SPEND_ROW | {"sy": "2011", "dist_code": "99", "ind_value": "-1"},
    ],
}
EXPECTED_ROW_COUNTS = [
    ("dim.date", 5),
    ("dim.grade", 15),
    ("dim.jobclass", 2),
    ("dim.school", 2),
    ("dim.student_group", 2),
    ("fact.attendance", 5),
    ("fact.enrollment", 4),
    ("fact.expenditures", 2),
    ("fact.staffing", 2),
]


class SimulatedFailure(Exception):
    """Raised to simulate a job failure or to keep a test from publishing its draft."""


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    return StagingFolder(
        spark, write_data_folder(tmp_path_factory.mktemp("data"), **TABLES)
    )


@pytest.fixture(scope="module")
def built(spark, staging):
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse, staging)
    return warehouse


@pytest.fixture(scope="module", params=["stored", "live"])
def star(request, spark, staging, built):
    if request.param == "stored":
        return StoredStar(staging, built.current())
    return LiveStar(spark, staging)


def test_date_dimension_includes_years_from_all_staging_rows(star):
    labels = ["2010-2011", "2019-2020", "2023-2024", "2024-2025", "2025-2026"]
    assert collect_rows(star.dimension(DATE), "sy_label") == [
        (label,) for label in labels
    ]


def test_school_dimension_keeps_first_name_sorted_nulls_first(star):
    names = collect_rows(star.dimension(SCHOOL), "org_code", "org_name")
    assert names == [("01", "Alder"), ("02", None)]


def test_grades_are_in_report_order(star):
    grades = collect_rows(
        star.dimension(GRADE), "grade_order", "grade_code", "grade_label"
    )
    assert grades[:3] == [
        (0, "PK", "Pre-K"),
        (1, "K", "Kindergarten"),
        (2, "G1", "Grade 1"),
    ]
    assert grades[13:] == [(13, "G12", "Grade 12"), (14, "SP", "Special/Ungraded")]


def test_staff_rollup_flag_requires_all_in_both_jobclass_columns(star):
    flags = collect_rows(star.dimension(JOBCLASS), "jobclass", "is_all")
    assert flags == [("All", True), ("Clerk", False)]


def test_enrollment_keeps_zeros_and_drops_blank_or_suppressed_counts(star):
    grade_counts = collect_rows(curated.enrollment(star), "grade_code", "enrolled")
    assert grade_counts == [("G12", 7), ("K", 1103), ("PK", 0), ("SP", -3)]


def test_attendance_keeps_rows_with_unparseable_measures(star):
    rates = collect_rows(
        star.fact(ATTENDANCE, "attend_period IS NOT NULL"), "attend_rate"
    )
    assert rates == [(None,), (Decimal("90.00"),), (Decimal("101.50"),)]


def test_expenditures_drop_unknown_districts_and_parse_percentages_as_null(star):
    assert collect_rows(star.fact(EXPENDITURES), "org_code", "ind_value") == [
        ("02", None),
        ("02", 0),
    ]


def test_summary_covers_enrollment_org_years_and_averages_only_all_students_group(star):
    assert collect_rows(curated.operations_summary(star)) == [
        (2025, "2024-2025", "01", "Alder", "School", None, 7, None, None, None),
        (2026, "2025-2026", "01", "Alder", "School", None, 1100, 95.75, None, None),
    ]


def test_checks_count_loaded_values_only(star):
    assert dict(
        collect_rows(star_checks.named_checks(star), "check_name", "fail_count")
    ) == {
        "Enrollment non-negative": 1,
        "Attendance rate 0-100": 1,
        "Chronic absence 0-100": 0,
        "Staffing FTE non-negative": 1,
        "Per-pupil spend positive": 1,
        "Enrollment school FK valid": 0,
        "School codes unique": 0,
    }


def test_flagged_values_preserve_decimal_scale(star):
    assert collect_rows(star_checks.flagged_rows(star)) == [
        ("Attendance rate out of range", "Alder", 2026, "101.50"),
        ("Negative FTE", "Alder", 2026, "-2.0"),
        ("Negative enrollment", "Alder", 2026, "-3"),
    ]


def test_key_checks_detect_missing_and_duplicate_dimension_rows(staging, built):
    with pytest.raises(SimulatedFailure), built.update() as draft:
        second_school = draft.read(SCHOOL.table).filter("org_code = '02'")
        draft.replace(
            SCHOOL.table, second_school.union(second_school).union(second_school)
        )
        checks = star_checks.named_checks(StoredStar(staging, draft))
        raise SimulatedFailure
    counts = dict(collect_rows(checks, "check_name", "fail_count"))
    assert (counts["Enrollment school FK valid"], counts["School codes unique"]) == (
        4,
        1,
    )


def test_rebuild_after_failure_replaces_all_tables_and_registers_views(
    spark, staging, built
):
    with pytest.raises(SimulatedFailure), built.update() as draft:
        load_dimension(draft, SCHOOL, {"enrollment": staging["enrollment"]})
        assert ENROLLMENT.table not in draft
        raise SimulatedFailure
    assert collect_rows(rebuild(built, staging)) == EXPECTED_ROW_COUNTS
    assert {"stg", "dim", "fact"} <= {
        layer.name for layer in Path(built.root).iterdir()
    }
    assert set(VIEWS) <= {table.name for table in spark.catalog.listTables()}
    assert collect_rows(
        spark.sql("SELECT sum(total_enrolled) FROM vw_operations_summary")
    ) == [(1107,)]


def test_load_is_deterministic_under_task_retries(staging, built, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    flaky_staging = {
        subject: df.mapInArrow(fail_on_first_attempt, df.schema)
        for subject, df in staging.items()
    }
    with warehouse.update() as draft:
        load_star(draft, flaky_staging, (ATTENDANCE,))
    for table in draft.tables:
        assert collect_rows(draft.read(table)) == collect_rows(
            built.current().read(table)
        )


def test_load_fails_on_duplicate_natural_key(staging, warehouse):
    dimension_with_duplicates = replace(SCHOOL, find=org_rows)
    with pytest.raises(
        ConstraintViolation, match="natural key"
    ), warehouse.update() as draft:
        load_dimension(draft, dimension_with_duplicates, staging)
    assert not warehouse.current().tables


def test_load_fails_on_unknown_surrogate_key(built):
    with pytest.raises(ConstraintViolation, match="date_key"), built.update() as draft:
        df = draft.read(ENROLLMENT.table)
        replace_fact_years(
            draft, ENROLLMENT, df.withColumn("date_key", -df.date_key), [2026]
        )


def test_datasets_are_published_atomically(spark, staging, warehouse):
    with warehouse.update() as draft:
        draft.replace("report.vw_staffing", spark.range(9))
    with warehouse.update() as draft:
        row_counts = dict(
            collect_rows(publish_datasets(draft, LiveStar(spark, staging)))
        )
        assert list(warehouse.current().tables) == ["report.vw_staffing"]
        assert warehouse.current().read("report.vw_staffing").count() == 9
    assert {
        name: warehouse.current().read(f"report.{name}").count() for name in VIEWS
    } == row_counts
    assert row_counts["vw_staffing"] == 2


def test_dropped_rows_are_quarantined_verbatim_with_their_reason(staging, warehouse):
    with warehouse.update() as draft:
        reconcile_load(draft, staging)
    quarantined = {
        subject: collect_rows(draft.read(f"quarantine.{subject}"), "sy", "outcome")
        for subject in staging
    }
    assert quarantined == {
        "enrollment": [
            ("2020", "no grade cell"),
            ("2025-26", "bad year"),
            ("2026", "no org"),
        ],
        "attendance": [("2026", "no subgroup")],
        "staffing": [("2026", "no subgroup")],
        "expenditures": [("2011", "no org")],
    }
    for subject, df in staging.items():
        assert draft.read(f"quarantine.{subject}").columns == [*df.columns, "outcome"]
