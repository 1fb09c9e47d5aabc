"""Test incremental ingestion: files are staged once, replaced on resend and loaded into the star.

All files, including the malformed ones, are synthetic.
"""

import json
import os

import pytest

from chalkmart.cli import main
from chalkmart.model.dimensions import DIMENSIONS, SCHOOL
from chalkmart.model.facts import ENROLLMENT, FACTS
from chalkmart.model.star import LiveStar, StoredStar
from chalkmart.operators.checks import ConstraintViolation
from chalkmart.plans.loading.rebuild import rebuild
from chalkmart.plans.staging import arrivals
from chalkmart.plans.staging.arrivals import ingest_folder, staged_records
from chalkmart.plans.staging.deliveries import (
    REJECTED_LINES,
    MixedSourcesError,
    read_staging,
)
from chalkmart.streaming.feeds import process_new_files
from tests.support import csv_header, csv_line, collect_rows


class Inbox:
    """A landing folder where each file's modification time is one second after the previous one."""

    def __init__(self, path):
        self.path, self.sent = path, 0

    def send(self, name, subject, *rows, more=()):
        lines = [
            csv_header(subject),
            *(csv_line(subject, **row) for row in rows),
            *more,
        ]
        self.write(name, "\n".join(lines))

    def write(self, name, text):
        self.sent += 1
        (self.path / name).parent.mkdir(parents=True, exist_ok=True)
        (self.path / name).write_text(text)
        os.utime(self.path / name, (self.sent, self.sent))

    def label(self, file, file_id, file_name):
        label = {
            "file": file,
            "file_id": file_id,
            "file_name": file_name,
            "subject": "enrollment",
        }
        self.write(f"labels/{self.sent}.json", json.dumps(label))


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


def enrollment_row(org_code, count, year="2026"):
    return {"sy": year, "org_code": org_code, "k_cnt": str(count)}


def test_stages_only_new_files_and_replaces_resent_files(warehouse, inbox, monkeypatch):
    monkeypatch.setattr(arrivals, "FILES_PER_UPDATE", 2)
    inbox.send(
        "enrollment north.csv",
        "enrollment",
        enrollment_row("007", 1),
        more=["cut,short"],
    )
    inbox.send("enrollment+south.csv", "enrollment", enrollment_row("008", 2))
    inbox.write("buses.csv", "riders")
    ingest_folder(warehouse, str(inbox.path))
    inbox.send("enrollment north.csv", "enrollment", enrollment_row("007", 3))
    log_df = ingest_folder(warehouse, str(inbox.path))

    snapshot = warehouse.current()
    assert collect_rows(log_df, "file_id", "file_name", "status", "load_run") == [
        (1, "enrollment north.csv", "replaced", 1),
        (2, "enrollment+south.csv", "loaded", 1),
        (3, "buses.csv", "unknown subject", 1),
        (4, "enrollment north.csv", "loaded", 2),
    ]
    staged = collect_rows(
        staged_records(snapshot), "load_run", "line_no", "fields[3]", "fields[8]"
    )
    assert staged == [(1, 2, "008", "2"), (2, 2, "007", "3")]
    assert collect_rows(snapshot.read(REJECTED_LINES), "line_text") == [
        ("cut,short",),
        ("riders",),
    ]
    ingest_folder(warehouse, str(inbox.path))
    assert warehouse.current().version == snapshot.version


def test_labels_determine_file_precedence(warehouse, inbox):
    for name, count in (("a.csv", 1), ("b b.csv", 2), ("c.csv", 3)):
        inbox.send(name, "enrollment", enrollment_row(name, count))
    inbox.label("a.csv", 5, "north")
    inbox.label("b b.csv", 6, "south")
    ingest_folder(warehouse, str(inbox.path))
    inbox.write("empty.csv", "")
    inbox.label("empty.csv", 9, "north")
    inbox.label("c.csv", 2, "south")
    log_df = ingest_folder(warehouse, str(inbox.path))

    statuses = [(2, "superseded"), (5, "replaced"), (6, "loaded"), (9, "bad header")]
    assert collect_rows(log_df, "file_id", "status") == statuses
    assert collect_rows(warehouse.current().read("stg.enrollment"), "k_cnt") == [("2",)]
    inbox.label("c.csv", 6, "another file under a used id")
    with pytest.raises(ConstraintViolation, match="file ids"):
        ingest_folder(warehouse, str(inbox.path))


@pytest.mark.parametrize("folder_first", [True, False])
def test_rejects_mixed_file_id_sources(warehouse, inbox, awkward_dir, folder_first):
    inbox.send("enrollment.csv", "enrollment", enrollment_row("007", 1))
    stage_args = ["stage", warehouse.root, str(inbox.path)]
    loads = [
        lambda: main(stage_args),
        lambda: process_new_files(warehouse, awkward_dir),
    ]
    run_first_load, run_second_load = loads if folder_first else reversed(loads)
    run_first_load()
    version_before = warehouse.current().version
    with pytest.raises((MixedSourcesError, SystemExit), match="is staged from"):
        run_second_load()
    assert warehouse.current().version == version_before


def test_incremental_load_matches_full_rebuild(spark, warehouse, inbox):
    spending = {"sy": "2020", "dist_code": "A", "ind_value": "7"}
    inbox.send(
        "enrollment 1.csv", "enrollment", enrollment_row("M", 1), enrollment_row("M", 2)
    )
    inbox.send(
        "enrollment 2.csv",
        "enrollment",
        enrollment_row("M", 1),
        enrollment_row("M", 9, year="2019"),
    )
    inbox.send("expenditures.csv", "expenditures", spending)
    main(["ingest", warehouse.root, str(inbox.path)])
    rebuild(warehouse)
    (initial_folder,) = warehouse.current().tables[ENROLLMENT.table].folders
    inbox.send("enrollment 1.csv", "enrollment", enrollment_row("M", 3))
    inbox.send(
        "attendance.csv",
        "attendance",
        {"sy": "2027", "org_code": "A", "stu_grp": "Girls"},
    )
    main(["add", warehouse.root, str(inbox.path)])

    snapshot = warehouse.current()
    staging = read_staging(snapshot)
    stored = StoredStar(staging, snapshot)
    rebuilt = LiveStar(spark, staging)
    assert [stored.fact(fact).count() for fact in FACTS] == [3, 1, 0, 1]
    row_counts_df = spark.table("vw_dq_rowcounts").filter("subject <> 'attendance'")
    assert collect_rows(row_counts_df, "sum(staging_rows)", "sum(fact_rows)") == [
        (4, 4)
    ]
    for fact in FACTS:
        expected = rebuilt.described(fact)
        assert collect_rows(stored.described(fact), *expected.columns) == collect_rows(
            expected
        )
    for dimension in DIMENSIONS:
        members_df = stored.dimension(dimension).drop(dimension.key)
        assert collect_rows(members_df) == collect_rows(rebuilt.dimension(dimension))
    assert collect_rows(stored.dimension(SCHOOL), "school_key", "org_code") == [
        (1, "M"),
        (2, "A"),
    ]
    assert snapshot.tables[ENROLLMENT.table].folders[initial_folder] == [2019]
    main(["add", warehouse.root, str(inbox.path)])
    assert warehouse.current().version == snapshot.version
