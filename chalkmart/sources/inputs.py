"""Readers for a data directory that stores each input table as `<name>.parquet`."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkmart.sources.layouts import INPUT_SCHEMAS, SUBJECTS

Staging = Mapping[str, DataFrame]
"""All-string DataFrames keyed by subject. A job may be given only the subjects it needs."""

MAX_BATCH_BYTES = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landing tables and return `(files, lines)`."""
    files = read_input(spark, data_dir, "landing_files")
    return files, read_input(spark, data_dir, "landing_lines")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    # The file source accepts a single file only as a glob pattern, hence the braces.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path_glob)


class StagingFolder(Mapping[str, DataFrame]):
    """The `stg_<subject>` tables in a data directory, loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, subjects: Sequence[str] = SUBJECTS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(subjects)

    def __getitem__(self, subject: str) -> DataFrame:
        if self._tables[subject] is None:
            self._tables[subject] = read_input(
                self._spark, self._data_dir, f"stg_{subject}"
            )
        return self._tables[subject]

    def __contains__(self, subject: object) -> bool:
        return subject in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)
