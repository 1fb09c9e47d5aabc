"""Load delivered CSV files into staging and reconcile every file and line.

A delivery is one row of `files` (file_id, file_name, subject, received_at) and its rows in `lines`
(file_id, line_no, line_text). Lines are validated individually, so no task holds a whole file.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from chalkmart.functions.csv_lines import is_header, is_valid_record, split_record
from chalkmart.functions.expressions import array_of, is_in, aliased_columns
from chalkmart.operators.checks import RowRule, enforce
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name
from chalkmart.operators.together import run_concurrently
from chalkmart.sources.folders import Folder, checkpoint
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import STAGING_COLUMNS, SUBJECTS
from chalkmart.sources.warehouse import Draft, Snapshot

FILE_LOG = "stg.file_log"
REJECTED_LINES = "quarantine.lines"

# Delivery sources. Each assigns file IDs independently.
LANDING_TABLES = "landing tables"
CSV_FOLDER = "CSV folder"

WriteTable = Callable[[str, DataFrame], DataFrame]

_ALL_LINES_WRITTEN = RowRule(
    "files whose written rows differ from their lines",
    FILE_LOG,
    "loaded_rows + rejected_rows <> data_lines",
)


class MixedSourcesError(ValueError):
    """Raised when staging was loaded from a different source, so file IDs could collide."""


def require_source(snapshot: Snapshot, source: str) -> None:
    """Raise `MixedSourcesError` if the previously logged files are not from `source`."""
    current_source = (
        source_of(snapshot.read(FILE_LOG)) if FILE_LOG in snapshot else source
    )
    if current_source != source:
        raise MixedSourcesError(
            f"{snapshot.root} is staged from the {current_source}, not from the {source}"
        )


def source_of(files: DataFrame) -> str:
    """Infer the delivery source. Only files from a CSV folder have a `path` column."""
    return CSV_FOLDER if "path" in files.columns else LANDING_TABLES


def load_deliveries(
    draft: Draft, files: DataFrame, lines: DataFrame, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Overwrite the subjects' staging tables with the latest delivery of each file name.

    Files and tables of other subjects are untouched. Returns the file log. Both the log and the
    quarantine table cover this load only.
    """
    require_source(draft, source_of(files))
    other_subjects = [subject for subject in SUBJECTS if subject not in subjects]
    selected_files = mark_superseded(files).filter(
        f"{is_in('subject', other_subjects)} IS NOT TRUE"
    )
    return stage_files(draft.replace, selected_files, lines, subjects)


def read_staging(snapshot: Snapshot) -> Staging:
    """Read the existing staging tables, dropping `file_id` and `line_no`."""
    return {
        subject: snapshot.read(f"stg.{subject}").drop("file_id", "line_no")
        for subject in SUBJECTS
        if f"stg.{subject}" in snapshot
    }


def mark_superseded(files: DataFrame) -> DataFrame:
    """Add `is_superseded`, which is true when a later file has the same name."""
    latest_files = files.groupBy("file_name").agg(
        *aliased_columns(file_id="max(file_id)", is_newest="true")
    )
    joined = files.join(latest_files.drop("file_name"), "file_id", "left")
    return joined.selectExpr(*files.columns, "is_newest IS NULL AS is_superseded")


def next_run_number(snapshot: Snapshot) -> int:
    """Return the `load_run` number for the next load that appends to the file log."""
    if FILE_LOG not in snapshot:
        return 1
    return (
        snapshot.read(FILE_LOG)
        .selectExpr("coalesce(max(load_run), 0) + 1")
        .collect()[0][0]
    )


def stage_files(
    write_table: WriteTable,
    files: DataFrame,
    lines: DataFrame,
    subjects: Sequence[str] = SUBJECTS,
    run: int = 1,
) -> DataFrame:
    """Write each line to staging or quarantine, then write and return the file log.

    `files` must include `is_superseded`. The log counts the rows actually written, and the load
    fails if those counts do not reconcile with the input lines.
    """
    spark = files.sparkSession
    validated_files = checkpoint(_validate_files(files, lines))
    routed_lines = _route_lines(validated_files, lines)
    with Folder.temporary(spark, "lines") as folder:
        # Partition the lines by destination in one pass, so each table scans only its partition.
        routed_lines.write.parquet(folder.path, partitionBy="destination")
        partitioned_lines = spark.read.schema(routed_lines.schema).parquet(folder.path)

        def write_staging(subject: str) -> DataFrame:
            records = _parse_records(
                partitioned_lines.filter(f"destination = '{subject}'"), subject
            )
            return write_table(f"stg.{subject}", records).selectExpr(
                "file_id", "true AS is_loaded"
            )

        def write_quarantine() -> DataFrame:
            rejected_lines = partitioned_lines.filter(
                "destination = 'quarantine'"
            ).drop("destination")
            data_lines = write_table(REJECTED_LINES, rejected_lines).filter(
                "line_no > 1"
            )
            return data_lines.selectExpr("file_id", "false AS is_loaded")

        written_dfs = run_concurrently(
            spark,
            [
                write_quarantine,
                *(partial(write_staging, subject) for subject in subjects),
            ],
        )
    log_entries = _build_file_log(validated_files, union_by_name(written_dfs))
    file_log = write_table(FILE_LOG, log_entries.selectExpr("*", f"{run} AS load_run"))
    enforce(lambda _: file_log, [_ALL_LINES_WRITTEN])
    return file_log


def _validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's validation `status` and `data_lines` count."""
    header_cases = " ".join(
        f"WHEN {is_header('line_text', STAGING_COLUMNS[subject])} THEN {index}"
        for index, subject in enumerate(SUBJECTS)
    )
    file_stats = lines.groupBy("file_id").agg(
        *aliased_columns(
            header_index=f"max(CASE WHEN line_no <> 1 THEN NULL {header_cases} END)",
            data_lines="count_if(line_no > 1)",
        )
    )
    status_expr = f"""CASE
        WHEN is_superseded THEN 'superseded'
        WHEN {is_in("subject", SUBJECTS)} IS NOT TRUE THEN 'unknown subject'
        WHEN subject = get({array_of(SUBJECTS)}, header_index) THEN 'loaded'
        ELSE 'bad header' END"""
    return files.join(file_stats, "file_id", "left").selectExpr(
        *files.drop("is_superseded").columns,
        f"{status_expr} AS status",
        "coalesce(data_lines, 0) AS data_lines",
    )


def _route_lines(validated_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each line's `destination`, plus a rejection `reason` for quarantined lines.

    A rejected file is quarantined in full, including its header line.
    """
    valid_record_cases = " ".join(
        f"WHEN '{subject}' THEN {is_valid_record('line_text', len(columns))}"
        for subject, columns in STAGING_COLUMNS.items()
    )
    reason_expr = f"""CASE
        WHEN status <> 'loaded' THEN status
        WHEN CASE subject {valid_record_cases} END THEN NULL
        WHEN trim(line_text) = '' THEN 'blank line'
        ELSE 'malformed record' END"""
    status_lookup = Lookup(
        validated_files.selectExpr("file_id", "subject", "status"), ("file_id",)
    )
    return (
        status_lookup.join(lines)
        .filter("line_no > 1 OR status <> 'loaded'")
        .selectExpr(
            "file_id", "line_no", "subject", f"{reason_expr} AS reason", "line_text"
        )
        .selectExpr("*", "IF(reason IS NULL, subject, 'quarantine') AS destination")
    )


def _parse_records(lines: DataFrame, subject: str) -> DataFrame:
    """Parse valid CSV lines into the subject's all-string schema."""
    columns = (
        f"fields[{index}] AS {name}"
        for index, name in enumerate(STAGING_COLUMNS[subject])
    )
    parsed = lines.selectExpr(
        "file_id", "line_no", f"{split_record('line_text')} AS fields"
    )
    return parsed.selectExpr("file_id", "line_no", *columns)


def _build_file_log(validated_files: DataFrame, written_rows: DataFrame) -> DataFrame:
    counts = written_rows.groupBy("file_id").agg(
        *aliased_columns(
            loaded_rows="count_if(is_loaded)", rejected_rows="count_if(NOT is_loaded)"
        )
    )
    return validated_files.join(counts, "file_id", "left").fillna(
        0, ["loaded_rows", "rejected_rows"]
    )
