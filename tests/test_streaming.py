"""Test that streaming results are unaffected by micro-batch boundaries, failures and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chalkmart.plans.staging.deliveries import FILE_LOG, REJECTED_LINES
from chalkmart.sources.inputs import stream_input
from chalkmart.sources.layouts import SUBJECTS
from chalkmart.streaming import attendance_feed as feed
from chalkmart.streaming import queries
from chalkmart.streaming.feeds import (
    FEED_TABLES,
    process_new_files,
    process_new_updates,
    read_feed,
)
from chalkmart.streaming.runner import run_available_now, follow, id_range_filter
from tests.support import assert_matches_reference_sql, make_input_df, collect_rows

NUM_PARTS = 3


def deliver(
    source_dir: str, landing_dir: Path, table_name: str, part: int, file_name: str = ""
) -> None:
    """Write every third row of an input table to a separate file in the landing directory."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    rows = table.take(list(range(part, table.num_rows, NUM_PARTS)))
    pq.write_table(rows, landing_dir / "unfinished")
    (landing_dir / "unfinished").rename(table_dir / f"{file_name or part}.parquet")


@pytest.mark.parametrize(
    ("table", "query"),
    [
        (feed.CURRENT_REVISIONS, queries.stream_attendance_latest),
        (feed.DAILY_QUALITY, queries.stream_attendance_daily_quality),
        (feed.DISTRICT_ATTENDANCE, queries.stream_district_attendance),
    ],
)
def test_feed_recovers_from_failure_and_redelivery(
    spark, warehouse, awkward_dir, tmp_path, table, query
):
    def fail_on_second_batch(draft, updates):
        is_second_batch = table in draft
        FEED_TABLES[table](draft, updates)
        if is_second_batch:
            raise InterruptedError("stopped")

    deliver(awkward_dir, tmp_path, "attendance_updates", 0)
    deliver(awkward_dir, tmp_path, "attendance_updates", 1)
    per_file_stream = stream_input(
        spark, str(tmp_path), "attendance_updates", max_batch_bytes=1
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_available_now(warehouse, table, per_file_stream, fail_on_second_batch)
    assert warehouse.current().version == 1

    deliver(awkward_dir, tmp_path, "attendance_updates", 2)
    deliver(awkward_dir, tmp_path, "attendance_updates", 0, "again")
    result = process_new_updates(warehouse, str(tmp_path), table)
    columns = query(spark, awkward_dir).columns
    assert_matches_reference_sql(result.select(*columns), query, awkward_dir)


def test_files_are_staged_exactly_once_despite_duplicate_notifications(
    warehouse, awkward_dir, tmp_path
):
    for part in range(NUM_PARTS):
        deliver(awkward_dir, tmp_path, "landing_lines", part)
    deliver(awkward_dir, tmp_path, "landing_files", 1)
    process_new_files(warehouse, str(tmp_path))
    for part in range(NUM_PARTS):
        deliver(awkward_dir, tmp_path, "landing_files", part, f"later{part}")
    file_log = process_new_files(warehouse, str(tmp_path))

    assert_matches_reference_sql(file_log, queries.stream_csv_ingest, awkward_dir)
    snapshot = warehouse.current()
    written = [
        line
        for table in (REJECTED_LINES, *(f"stg.{subject}" for subject in SUBJECTS))
        for line in collect_rows(
            snapshot.read(table).filter("line_no > 1"), "file_id", "line_no"
        )
    ]
    assert len(set(written)) == len(written)
    assert collect_rows(snapshot.read(FILE_LOG), "count(*)", "sum(data_lines)") == [
        (40, len(written))
    ]

    process_new_files(warehouse, str(tmp_path))
    assert warehouse.current().version == snapshot.version


def test_running_stream_processes_new_files(spark, warehouse, awkward_dir, tmp_path):
    deliver(awkward_dir, tmp_path, "attendance_updates", 0)
    updates = stream_input(spark, str(tmp_path), "attendance_updates")
    stream = follow(
        warehouse, "quality", updates, feed.keep_daily_quality, every="1 second"
    )
    try:
        stream.processAllAvailable()
        for part in range(1, NUM_PARTS):
            deliver(awkward_dir, tmp_path, "attendance_updates", part)
        stream.processAllAvailable()
    finally:
        stream.stop()
    daily_quality_df = warehouse.current().read(feed.DAILY_QUALITY)
    assert_matches_reference_sql(
        daily_quality_df, queries.stream_attendance_daily_quality, awkward_dir
    )


def test_empty_feed_produces_empty_table(warehouse, tmp_path):
    (tmp_path / "attendance_updates.parquet").mkdir()
    assert process_new_updates(warehouse, str(tmp_path), feed.DAILY_QUALITY).isEmpty()


@pytest.mark.parametrize("table", [feed.CURRENT_REVISIONS, feed.DISTRICT_ATTENDANCE])
def test_batch_writes_only_changed_rows(spark, warehouse, monkeypatch, table):
    def make_update(update_id, org, district, rate):
        base_row = {
            "sy": "2026",
            "stu_grp": "All Students",
            "org_type": "School",
            "org_code": org,
        }
        return base_row | {
            "update_id": update_id,
            "dist_code": district,
            "attend_rate": rate,
        }

    def apply_and_count_writes(*updates):
        before = warehouse.current().tables
        with warehouse.update() as draft:
            FEED_TABLES[table](
                draft, make_input_df(spark, "attendance_updates", updates)
            )
        added = {
            name: draft.tables[name].folders.keys() - before[name].folders
            for name in before
        }
        return sum(
            draft.read_folders(name, folders).count()
            for name, folders in added.items()
            if folders
        )

    monkeypatch.setattr("chalkmart.sources.warehouse.MAX_FOLDERS", 2)
    apply_and_count_writes(
        *(make_update(number, str(number), "A", "90") for number in range(100))
    )
    assert 1 <= apply_and_count_writes(make_update(200, "7", "B", "50")) <= 3
    assert (
        apply_and_count_writes(
            make_update(200, "7", "B", "50"), make_update(150, "7", "A", "10")
        )
        == 0
    )
    apply_and_count_writes(make_update(300, "7", "C", "60"))
    apply_and_count_writes(make_update(301, "8", "C", "70"))

    snapshot = warehouse.current()
    assert all(len(metadata.folders) <= 2 for metadata in snapshot.tables.values())
    if table == feed.DISTRICT_ATTENDANCE:
        actual = collect_rows(
            read_feed(snapshot, table), "dist_code", "schools", "attend_rate"
        )
        assert actual == [("A", 98, 90.0), ("C", 2, 65.0)]
    else:
        actual = collect_rows(
            read_feed(snapshot, table), "count(*)", "sum(attend_rate)"
        )
        assert actual == [(100, 98 * 90 + 60 + 70)]


def test_id_range_filter_stays_selective_with_single_late_id(spark):
    batch = spark.range(1000).selectExpr("IF(id = 0, 5, 90000 + id) AS id")
    assert spark.range(100_000).filter(id_range_filter(batch, "id")).count() == 1000
