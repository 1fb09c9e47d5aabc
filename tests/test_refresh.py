"""Test that refreshes are idempotent, ignore order and batching, and rewrite only affected years."""

from datetime import UTC, datetime
from typing import NamedTuple

import pytest

from chalkmart.model.dimensions import DATE, SCHOOL, STUDENT_GROUP
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT
from chalkmart.model.org_years import HEADLINE_COLUMNS
from chalkmart.plans.loading.rebuild import rebuild
from chalkmart.plans.loading.star_load import load_star
from chalkmart.plans.refresh import changes, queries
from chalkmart.plans.refresh.amended import amended_attendance, amended_enrollment
from chalkmart.plans.refresh.attendance import REJECTED_UPDATES
from chalkmart.plans.refresh.changes import apply_changes
from chalkmart.plans.refresh.summary import SUMMARY_TABLE, write_summary
from chalkmart.sources.inputs import StagingFolder, read_input
from chalkmart.sources.warehouse import Snapshot, Warehouse
from tests.support import (
    assert_matches_reference_sql,
    make_input_df,
    collect_rows,
    write_data_folder,
)

SURROGATE_KEYS = ("school_key", "date_key", "grade_key", "student_group_key")


class History(NamedTuple):
    warehouse: Warehouse
    loaded: Snapshot
    refreshed: Snapshot


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    """Load a warehouse, apply the newer changes, then apply the older ones with some duplicates."""
    warehouse = Warehouse.scratch(spark)
    staging = StagingFolder(spark, awkward_dir, ("enrollment", "attendance"))
    with warehouse.update() as draft:
        write_summary(draft, load_star(draft, staging, (ENROLLMENT, ATTENDANCE)))
    loaded = warehouse.current()
    releases = read_input(spark, awkward_dir, "enrollment_releases")
    updates = read_input(spark, awkward_dir, "attendance_updates")
    since_cutoff = ">= timestamp'2026-09-03'"
    with warehouse.update() as draft:
        apply_changes(
            draft,
            releases.filter(f"released_at {since_cutoff}"),
            updates.filter(f"revised_at {since_cutoff}"),
        )
    with warehouse.update() as draft:
        late_or_duplicate = (
            f"(revised_at {since_cutoff}) IS NOT TRUE OR update_id % 2 = 0"
        )
        apply_changes(
            draft,
            releases.filter(f"NOT released_at {since_cutoff}"),
            updates.filter(late_or_duplicate),
        )
    return History(warehouse, loaded, warehouse.current())


def test_late_releases_do_not_overwrite_newer_ones(history, awkward_dir):
    fact_df = history.refreshed.read(ENROLLMENT.table).drop(*SURROGATE_KEYS)
    assert_matches_reference_sql(
        fact_df, queries.fact_enrollment_year_refresh, awkward_dir
    )


def test_attendance_merge_handles_late_and_duplicate_updates(history, awkward_dir):
    fact_df = history.refreshed.read(ATTENDANCE.table).drop(*SURROGATE_KEYS)
    assert_matches_reference_sql(fact_df, queries.fact_attendance_merge, awkward_dir)


def test_refreshed_summary_matches_full_rebuild(history, awkward_dir):
    summary_df = history.refreshed.read(SUMMARY_TABLE).select(*HEADLINE_COLUMNS)
    assert_matches_reference_sql(
        summary_df, queries.operations_summary_refresh, awkward_dir
    )


@pytest.mark.parametrize(
    ("fact", "amend", "deliveries"),
    [
        (ENROLLMENT, amended_enrollment, "enrollment_releases"),
        (ATTENDANCE, amended_attendance, "attendance_updates"),
    ],
)
def test_loading_amended_staging_matches_refreshed_fact(
    history, awkward_dir, fact, amend, deliveries
):
    spark = history.warehouse.spark
    staged_df = StagingFolder(spark, awkward_dir)[fact.subject]
    fact_df = fact.rows(amend(staged_df, read_input(spark, awkward_dir, deliveries)))
    assert collect_rows(fact_df) == collect_rows(
        history.refreshed.read(fact.table), *fact_df.columns
    )


@pytest.mark.parametrize(
    "dimension", [SCHOOL, DATE, STUDENT_GROUP], ids=lambda dim: dim.name
)
def test_refresh_preserves_surrogate_keys_and_assigns_new_ones_sequentially(
    history, dimension
):
    before, after = (
        collect_rows(
            snapshot.read(dimension.table), dimension.key, *dimension.natural_key
        )
        for snapshot in (history.loaded, history.refreshed)
    )
    assert len(after) > len(before)
    assert after[: len(before)] == before
    assert [key for key, _ in after] == list(range(1, len(after) + 1))


def test_invalid_updates_are_quarantined_once(spark, history, awkward_dir):
    invalid_df = read_input(spark, awkward_dir, "attendance_updates").filter(
        "org_code IS NULL OR stu_grp IS NULL OR try_cast(sy AS int) IS NULL"
    )
    assert collect_rows(history.refreshed.read(REJECTED_UPDATES)) == collect_rows(
        invalid_df.distinct()
    )


def test_refresh_rewrites_only_affected_years_and_rolls_back_on_failure(
    spark, history, monkeypatch
):
    warehouse = history.warehouse
    before = history.refreshed
    later_ts = datetime(2027, 1, 1, tzinfo=UTC)
    release_without_counts = make_input_df(
        spark,
        "enrollment_releases",
        [{"released_at": later_ts, "sy": "2024", "org_code": "01000001"}],
    )
    record_key = {"sy": "2023", "org_code": "01000001", "stu_grp": "Girls"}
    correction = make_input_df(
        spark,
        "attendance_updates",
        [record_key | {"update_id": 9999, "received_at": later_ts}],
    )

    def fail_refresh(*_):
        raise InterruptedError

    monkeypatch.setattr(changes, "refresh_summary", fail_refresh)
    with pytest.raises(InterruptedError), warehouse.update() as draft:
        apply_changes(draft, release_without_counts, correction)

    def get_year_folder_pairs(snapshot, fact):
        folders = snapshot.tables[fact.table].folders
        return {(year, folder) for folder, years in folders.items() for year in years}

    for fact, year in ((ENROLLMENT, 2024), (ATTENDANCE, 2023)):
        changed_partitions = get_year_folder_pairs(
            before, fact
        ) ^ get_year_folder_pairs(draft, fact)
        assert {changed_year for changed_year, _ in changed_partitions} == {year}
    assert draft.read_years(ENROLLMENT.table, [2024]).isEmpty()
    assert warehouse.current().tables == before.tables


def test_replay_does_not_publish_new_version(spark, history, awkward_dir):
    releases = read_input(spark, awkward_dir, "enrollment_releases")
    with history.warehouse.update() as draft:
        years = apply_changes(
            draft, releases, read_input(spark, awkward_dir, "attendance_updates")
        )
    assert years == []
    assert history.warehouse.current().version == history.refreshed.version


def test_views_reflect_refresh_and_rebuild_warns_when_discarding_it(
    spark, tmp_path, caplog
):
    org_year = {"sy": "2026", "org_code": "A"}
    record_key = org_year | {"stu_grp": "All Students"}
    data_dir = write_data_folder(
        tmp_path / "data",
        stg_enrollment=[org_year | {"k_cnt": "5"}],
        stg_attendance=[record_key | {"attend_rate": "90%"}],
        attendance_updates=[record_key | {"update_id": 1, "attend_rate": "101%"}],
    )

    def query_views():
        rates = spark.sql("SELECT attend_rate FROM vw_operations_summary")
        return collect_rows(rates), spark.table("vw_dq_flagged").count()

    root = str(tmp_path / "warehouse")
    rebuild(Warehouse(spark, root), StagingFolder(spark, data_dir))
    assert query_views() == ([(90.0,)], 0)
    with Warehouse(spark, root).update() as draft:
        apply_changes(draft, updates=read_input(spark, data_dir, "attendance_updates"))
    assert query_views() == ([(101.0,)], 1) and "loses" not in caplog.text
    rebuild(Warehouse(spark, root), StagingFolder(spark, data_dir))
    assert (
        query_views() == ([(90.0,)], 0)
        and "fact.attendance loses the changes" in caplog.text
    )
