"""Tests for atomic warehouse commits and snapshot isolation."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from chalkmart.sources.folders import Folder, shared_root
from chalkmart.sources.warehouse import MAX_FOLDERS, Warehouse
from tests.support import collect_rows


def make_yearly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "school_year int, value string")


def test_failed_update_commits_nothing(spark, warehouse):
    with warehouse.update() as txn:
        txn.replace("dim.a", spark.range(1))
    with pytest.raises(RuntimeError), warehouse.update() as txn:
        txn.replace("dim.a", spark.range(5))
        txn.replace("dim.b", spark.range(5))
        raise RuntimeError("stopped")
    assert collect_rows(warehouse.current().read("dim.a")) == [(0,)]
    assert "dim.b" not in warehouse.current()


def test_snapshot_is_isolated_from_later_updates(spark, warehouse):
    with warehouse.update() as txn:
        txn.append("stg.a", spark.range(1))
    snapshot = warehouse.current()
    with warehouse.update() as txn:
        assert collect_rows(txn.append("stg.a", spark.range(1, 3))) == [(1,), (2,)]
    assert collect_rows(snapshot.read("stg.a")) == [(0,)]
    assert collect_rows(warehouse.current().read("stg.a")) == [(0,), (1,), (2,)]


def test_replace_years_clears_listed_years_without_rows_and_keeps_unlisted_years(
    spark, warehouse
):
    with warehouse.update() as txn:
        txn.replace(
            "fact.a",
            make_yearly_df(spark, (-1, "a"), (2025, "b"), (2026, "c")),
            by_year=True,
        )
    with warehouse.update() as txn:
        txn.replace_years(
            "fact.a",
            make_yearly_df(spark, (2026, "d"), (2027, "e")),
            [2025, 2026, 2027],
        )
    assert collect_rows(warehouse.current().read("fact.a")) == [
        (-1, "a"),
        (2026, "d"),
        (2027, "e"),
    ]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with warehouse.update() as txn:
        txn.append("stg.a", spark.range(1))
        with pytest.raises(ValueError, match="stg.a"):
            txn.append("stg.a", make_yearly_df(spark, (2026, "a")))


def test_concurrent_updates_fail_on_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.update() as outer_txn:
        outer_txn.replace("dim.a", spark.range(9))
        with warehouse.update() as inner_txn:
            inner_txn.replace("dim.a", spark.range(1))
    assert collect_rows(warehouse.current().read("dim.a")) == [(0,)]


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    folders = []
    for row_count in range(3):
        with warehouse.update() as txn:
            txn.replace("dim.a", spark.range(row_count))
        folders += [
            f"{warehouse.root}/{folder}" for folder in txn.tables["dim.a"].folders
        ]
    assert warehouse.unused_folders(keep_versions=2) == folders[:1]
    assert all(Path(folder).exists() for folder in folders)


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(Warehouse.scratch(spark).root).parent == checkpoint_dir
    with Folder.temporary(spark, "test") as folder:
        folder.create_file("note", "é".encode())
        assert folder.read_file("note").decode() == "é"
        assert Path(folder.path).parent == checkpoint_dir
    assert not Path(folder.path).exists()
    assert checkpoint_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("by_year", [False, True])
def test_compaction_limits_folder_count_without_rewriting_large_folder(
    spark, warehouse, by_year
):
    def make_batch(start, end):
        return spark.range(start, end, 1, 1).selectExpr(
            "int(id % 2) AS school_year", "id"
        )

    with warehouse.update() as txn:
        txn.append("stg.a", make_batch(-300_000, 0), by_year)
        (large_folder,) = txn.tables["stg.a"].folders
        for row_id in range(MAX_FOLDERS + 3):
            txn.append("stg.a", make_batch(row_id, row_id + 1), by_year)
            assert len(txn.tables["stg.a"].folders) <= MAX_FOLDERS
    assert large_folder in txn.tables["stg.a"].folders
    assert collect_rows(txn.read("stg.a").filter("id >= 0")) == collect_rows(
        make_batch(0, MAX_FOLDERS + 3)
    )


def test_finds_latest_version_for_any_manifest_count(warehouse):
    manifest_dir = Path(warehouse.root) / "_manifests"
    manifest_dir.mkdir(parents=True)
    for version in range(20):
        assert warehouse.current().version == version
        (manifest_dir / f"{version + 1}.json").write_text("{}")
