"""Read a folder of CSV files as deliveries, with one row per file and one row per line.

A sender may supply labels (file metadata) as `.json` files in a `labels` folder next to the CSVs.
Each JSON line names a `file` and gives its `file_id`, `file_name` and `subject`. Labels arrive
after their files. If a folder has any labels, a file is skipped until its label arrives.

Without labels, the subject is parsed from the file name and IDs follow modification time order.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chalkmart.functions.expressions import is_in, aliased_columns
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.numbering import number_rows
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.layouts import SUBJECTS

_CSV_READ_OPTIONS = {"pathGlobFilter": "*.{csv,CSV}", "recursiveFileLookup": True}
_LABEL_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}
_LABEL_SCHEMA = "file string, file_id bigint, file_name string, subject string"
_LABEL_PATH_PATTERN = "/labels/[^/]*$"
_DECODED_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_FILE_COLUMNS = ("file_id", "file_name", "subject", "received_at", "path")


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Recursively read the `.csv` files under `folder` and return `(files, lines)`."""
    files = checkpoint(list_csv_files(spark, folder))
    return files, read_csv_lines(files, folder)


def list_csv_files(
    spark: SparkSession, folder: str, seen_files: DataFrame | None = None
) -> DataFrame:
    """List the folder's CSV files without opening them, excluding any in `seen_files`.

    An unlabeled file that is overwritten in place counts as a new file. A zero-byte file is only
    discovered through its label.
    """
    # List labels first so that the file listing includes every file they reference.
    labels = (
        spark.read.json(folder, _LABEL_SCHEMA, mode="FAILFAST", **_LABEL_READ_OPTIONS)
        .filter(f"_metadata.file_path RLIKE '{_LABEL_PATH_PATTERN}'")
        .selectExpr(
            "*",
            f"regexp_replace({_DECODED_PATH}, '{_LABEL_PATH_PATTERN}', '/') || file AS place",
        )
    )
    listing = spark.read.load(folder, "binaryFile", **_CSV_READ_OPTIONS).selectExpr(
        "_metadata.file_path AS path",
        "modificationTime AS received_at",
        f"{_DECODED_PATH} AS place",
    )
    if not labels.isEmpty():
        labeled_files = (
            labels.distinct().join(listing, "place", "left").selectExpr(*_FILE_COLUMNS)
        )
        if seen_files is None:
            return labeled_files
        return labeled_files.join(seen_files, ["file_id", "file_name"], "left_anti")
    arrival_keys = ("received_at", "path")
    max_file_id = 0
    if seen_files is not None:
        listing = listing.join(seen_files, list(arrival_keys), "left_anti")
        max_file_id = seen_files.selectExpr("coalesce(max(file_id), 0)").collect()[0][0]
    file_name_expr = "substring_index(place, '/', -1) AS file_name"
    subject_expr = f"regexp_substr(lower(file_name), '{'|'.join(SUBJECTS)}') AS subject"
    numbered_files = number_rows(listing, arrival_keys, "file_id", after=max_file_id)
    return numbered_files.selectExpr("*", file_name_expr, subject_expr).selectExpr(
        *_FILE_COLUMNS
    )


def read_csv_lines(
    files: DataFrame, folder: str, paths: Iterable[str] | None = None
) -> DataFrame:
    """Read the lines of the listed files. If `paths` is given, only those files are opened.

    Large files are read in parallel splits, and line numbers are derived from per-split row counts.
    """
    raw_lines = files.sparkSession.read.text(folder, **_CSV_READ_OPTIONS)
    if paths is not None:
        raw_lines = raw_lines.filter(is_in("_metadata.file_path", paths))
    lines = checkpoint(
        raw_lines.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_id",
            "value AS line_text",
        )
    )
    split_stats = lines.groupBy("path", "split").agg(
        *aliased_columns(first_id="min(line_id)", size="count(*)")
    )
    preceding_lines_expr = "sum(size) OVER (PARTITION BY file_id ORDER BY split) - size"
    offsets = split_stats.join(files, "path").selectExpr(
        "path", "split", "file_id", f"{preceding_lines_expr} + 1 - first_id AS shift"
    )
    lines_with_offsets = Lookup(checkpoint(offsets), ("path", "split")).join(lines)
    return lines_with_offsets.selectExpr(
        "file_id", "CAST(line_id + shift AS int) AS line_no", "line_text"
    )
