"""Test CSV ingestion into staging and downstream tables, using valid and malformed synthetic files."""

import os
from collections import Counter

import pytest

from chalkmart.cli import main
from chalkmart.operators.checks import ConstraintViolation
from chalkmart.plans.staging import queries
from chalkmart.plans.staging.deliveries import (
    REJECTED_LINES,
    load_deliveries,
    mark_superseded,
    stage_files,
)
from chalkmart.plans.staging.verification import verify_staging
from chalkmart.sources.csv_folder import read_csv_folder
from chalkmart.sources.inputs import StagingFolder, read_landing
from tests.support import (
    assert_matches_reference_sql,
    csv_header,
    csv_line,
    collect_rows,
    settings,
    write_data_folder,
)


@pytest.fixture
def csv_folder(tmp_path):
    org = {"sy": "2026", "org_code": "00420001", "org_name": '"Oak, ""Old"" \\"'}
    files = {
        "old/Enrollment.csv": [
            csv_header("enrollment"),
            csv_line("enrollment", **org, k_cnt="1"),
        ],
        "Enrollment.csv": [
            "\ufeff" + csv_header("enrollment"),
            csv_line("enrollment", **org, k_cnt='"1,204"', g1_cnt=" 6 "),
            "",
            '2026,"unclosed',
        ],
        "attendance 2026.csv": [
            csv_header("attendance"),
            csv_line("attendance", **org, stu_grp="All Students", attend_rate="94.5%"),
        ],
        "staffing.csv": [csv_header("attendance"), "x"],
        "transport.csv": ["riders"],
    }
    for index, (name, lines) in enumerate(files.items()):
        path = tmp_path / "csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
        os.utime(path, (index + 1, index + 1))
    return str(tmp_path / "csv")


def test_load_accounts_for_every_line_and_is_idempotent(spark, warehouse, csv_folder):
    files_and_lines = read_csv_folder(spark, csv_folder)
    for _ in range(2):
        with warehouse.update() as draft:
            file_log = load_deliveries(draft, *files_and_lines)
    assert collect_rows(
        file_log, "file_id", "subject", "status", "loaded_rows", "rejected_rows"
    ) == [
        (1, "enrollment", "superseded", 0, 1),
        (2, "enrollment", "loaded", 1, 2),
        (3, "attendance", "loaded", 1, 0),
        (4, "staffing", "bad header", 0, 1),
        (5, None, "unknown subject", 0, 0),
    ]
    staged = collect_rows(
        draft.read("stg.enrollment"), "org_code", "org_name", "pk_cnt", "g1_cnt"
    )
    assert staged == [("00420001", 'Oak, "Old" \\', None, " 6 ")]
    rejected = draft.read(REJECTED_LINES).filter("file_id = 2")
    assert collect_rows(rejected, "line_no", "reason", "line_text") == [
        (3, "blank line", ""),
        (4, "malformed record", '2026,"unclosed'),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 3001)]
    (tmp_path / "staffing.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        _, lines_df = read_csv_folder(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    assert collect_rows(lines_df, "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_load_fails_on_row_count_mismatch(spark, warehouse, awkward_dir):
    files, lines = read_landing(spark, awkward_dir)
    with pytest.raises(ConstraintViolation), warehouse.update() as draft:

        def write_with_missing_row(table, df):
            return draft.replace(table, df.offset(1) if table == "stg.staffing" else df)

        stage_files(write_with_missing_row, mark_superseded(files), lines)


def test_preview_returns_source_rows_and_small_tables_in_full(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        stg_expenditures=[{"sy": "2020", "ind_value": " 1,0"}] * 2,
        stg_staffing=[{"sy": str(year)} for year in range(9)],
    )
    preview_rows = queries.staging_preview(spark, data_dir).collect()
    assert Counter(name for name, _ in preview_rows) == {
        "expenditures": 2,
        "staffing": 5,
    }
    assert len({cells[0] for name, cells in preview_rows if name == "staffing"}) == 5
    assert (
        "expenditures",
        ["2020", None, None, None, None, " 1,0", None],
    ) in preview_rows


@pytest.mark.parametrize(
    "query", [queries.staging_rows_by_year, queries.staging_subgroups]
)
def test_results_are_sorted_with_nulls_first(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    assert result.collect() == collect_rows(result)


def test_verify_staging_writes_each_check_result(spark, warehouse, awkward_dir):
    with warehouse.update() as draft:
        verify_staging(draft, StagingFolder(spark, awkward_dir))
    assert draft.read("verify.preview").count() == 20
    for table, query in {
        "verify.district_codes": queries.staging_code_format,
        "verify.rows_by_year": queries.staging_rows_by_year,
        "verify.cast_failures": queries.staging_cast_failures,
        "verify.subgroups": queries.staging_subgroups,
    }.items():
        assert_matches_reference_sql(draft.read(table), query, awkward_dir)


def test_cli_runs_end_to_end_from_csv_to_view(
    spark, warehouse, csv_folder, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="holds no staging"):
        main(["rebuild", warehouse.root])
    main(["stage", warehouse.root, csv_folder])
    with pytest.raises(SystemExit, match="run 'rebuild' first"):
        main(["check", warehouse.root])
    main(["rebuild", warehouse.root])
    capsys.readouterr()
    main(["check", warehouse.root])
    assert capsys.readouterr().out.count("PASS") == 7
    statement = """SELECT org_code, total_enrolled, attend_rate, school_key
        FROM vw_operations_summary JOIN dim_school USING (org_code)"""
    main(["sql", warehouse.root, statement, "--output", str(tmp_path / "out")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("00420001", 1210, 94.5, 1)
    ]
