"""Incremental staging of new files. A redelivered file replaces its previously staged rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.expressions import literal
from chalkmart.operators.checks import UniqueRule, enforce
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name
from chalkmart.plans.staging.deliveries import (
    CSV_FOLDER,
    FILE_LOG,
    mark_superseded,
    next_run_number,
    require_source,
    source_of,
    stage_files,
)
from chalkmart.sources.csv_folder import list_csv_files, read_csv_lines
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import STAGING_COLUMNS, SUBJECTS
from chalkmart.sources.warehouse import Draft, Snapshot, Warehouse

FILES_PER_UPDATE = 10_000

LoadFiles = Callable[[Draft, DataFrame, DataFrame, int], object]

_UNIQUE_IDS = UniqueRule("file ids are unique", FILE_LOG, ("file_id",))


class StagingChanges(NamedTuple):
    """The staging rows inserted from new files, and those deleted because they were replaced."""

    added: Staging
    withdrawn: Staging


def stage_arrivals(
    draft: Draft, files: DataFrame, lines: DataFrame, run: int
) -> StagingChanges | None:
    """Append the files whose ids are not in the file log. Return None if all are already logged.

    Only the highest id per file name is current, even if that file is rejected. A superseded
    file's rows are deleted from staging, and its status in the log becomes 'replaced'.
    """
    require_source(draft, source_of(files))
    log_dfs = [draft.read(FILE_LOG)] if FILE_LOG in draft else []
    new_files = files.join(log_dfs[0], "file_id", "left_anti") if log_dfs else files
    flagged_files = checkpoint(
        mark_superseded(
            union_by_name([new_files.selectExpr("*", "true AS is_new"), *log_dfs])
        )
    )
    if log_dfs and flagged_files.filter("is_new").isEmpty():
        return None
    deleted = (
        _delete_staged_rows(
            draft, flagged_files.filter("is_superseded AND status = 'loaded'")
        )
        if log_dfs
        else {}
    )
    appended = {}

    def append(table: str, df: DataFrame) -> DataFrame:
        appended[table] = draft.append(table, df)
        return appended[table]

    files_to_stage = flagged_files.filter("is_new").selectExpr(
        *files.columns, "is_superseded"
    )
    stage_files(append, files_to_stage, lines, run=run)
    return StagingChanges(
        {subject: appended[f"stg.{subject}"] for subject in SUBJECTS}, deleted
    )


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    load: LoadFiles = stage_arrivals,
    run: int | None = None,
) -> DataFrame:
    """Ingest the folder's unprocessed CSV files with `load`, and return the file log.

    Files are committed in batches, each together with its log entries. An interrupted run therefore
    neither loses nor duplicates data, and a run without new files is a no-op. The log records the
    `run` number, which defaults to the last logged run plus one.
    """
    run = run or next_run_number(warehouse.current())
    while True:
        with warehouse.update() as draft:
            files, lines = _new_deliveries(draft, folder)
            load(draft, files, lines, run)
        if files.count() < FILES_PER_UPDATE:
            return draft.read(FILE_LOG)


def staged_records(snapshot: Snapshot) -> DataFrame:
    """Return each staged row as a `fields` array with its lineage: file, line and load run."""
    records = union_by_name(
        snapshot.read(f"stg.{subject}").selectExpr(
            "file_id",
            "line_no",
            f"'{subject}' AS subject",
            f"array({', '.join(columns)}) AS fields",
        )
        for subject, columns in STAGING_COLUMNS.items()
    )
    run_lookup = Lookup(
        snapshot.read(FILE_LOG).selectExpr("file_id", "load_run"), ("file_id",)
    )
    lineage_df = run_lookup.join(records, spread_by=("line_no",))
    return lineage_df.selectExpr("file_id", "line_no", "subject", "load_run", "fields")


def _new_deliveries(draft: Draft, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the folder's next batch of up to `FILES_PER_UPDATE` unlogged files and their lines."""
    require_source(draft, CSV_FOLDER)
    log_dfs = [draft.read(FILE_LOG)] if FILE_LOG in draft else []
    pending_files = list_csv_files(draft.spark, folder, *log_dfs)
    files = checkpoint(pending_files.orderBy("file_id").limit(FILES_PER_UPDATE))
    enforce(lambda _: union_by_name([files, *log_dfs]), [_UNIQUE_IDS])
    paths = [path for (path,) in files.selectExpr("path").dropna().collect()]
    return files, read_csv_lines(files, folder, paths)


def _delete_staged_rows(draft: Draft, replaced_files: DataFrame) -> Staging:
    """Delete the replaced files' rows from staging, rewriting only the affected folders."""
    subjects = [
        subject
        for (subject,) in replaced_files.selectExpr("subject").distinct().collect()
    ]
    if not subjects:
        return {}
    files = Lookup(
        replaced_files.selectExpr("file_id", "true AS is_replaced"), ("file_id",)
    )
    deleted = {}
    for subject in subjects:
        table = f"stg.{subject}"
        if folders := _find_affected_folders(draft, table, files):
            deleted[subject] = files.join(
                draft.read_folders(table, folders), "left_semi"
            )
            draft.rewrite(table, folders, lambda df: files.join(df, "left_anti"))
    status_update = {"status": F.expr("IF(is_replaced, 'replaced', status)")}
    folders = _find_affected_folders(draft, FILE_LOG, files)
    draft.rewrite(
        FILE_LOG,
        folders,
        lambda log_df: files.join(log_df, "left").withColumns(status_update),
    )
    return deleted


def _find_affected_folders(draft: Draft, table: str, files: Lookup) -> list[str]:
    folder_file_ids = union_by_name(
        draft.read_folders(table, [folder]).selectExpr(
            f"{literal(folder)} AS folder", "file_id"
        )
        for folder in draft.tables[table].folders
    )
    affected_df = (
        files.join(folder_file_ids.distinct(), "left_semi", spread_by=())
        .selectExpr("folder")
        .distinct()
    )
    return [folder for (folder,) in affected_df.collect()]
