"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chalkmart.operators.lookup import BROADCAST_LIMIT_SETTING
from chalkmart.plain_sql import statement_for
from chalkmart.sources.layouts import INPUT_SCHEMAS, STAGING_COLUMNS

# Disable broadcast joins and partition coalescing to get the plans used for large tables.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_input_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame from the rows, using an input table's schema."""
    return spark.createDataFrame(make_input_table(table_name, rows))


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def csv_header(subject: str) -> str:
    """Return the CSV header line for a subject."""
    return ",".join(STAGING_COLUMNS[subject]).upper()


def csv_line(subject: str, **fields: str) -> str:
    """Build a CSV line for a subject. Omitted fields are empty."""
    return ",".join(fields.get(column, "") for column in STAGING_COLUMNS[subject])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting column expressions."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for ours, theirs in zip(actual, expected):
        assert ours == theirs or all(
            map(_is_close, ours, theirs)
        ), f"{ours} is not {theirs}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(result_df: DataFrame, query, data_dir: str) -> None:
    """Assert that the schema and rows match the query's reference SQL run in DuckDB."""
    assert_matches_statement(result_df, statement_for(query), data_dir, INPUT_SCHEMAS)


def assert_matches_statement(
    result_df: DataFrame, statement: str, data_dir: str, table_names: Iterable[str]
) -> None:
    """Assert that the schema and rows match a DuckDB statement over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = _without_time_zones(connection.sql(statement).to_arrow_table())
    actual = _without_time_zones(result_df.toArrow())
    assert actual.schema == expected.schema
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _without_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in _without_time_zones(table).columns]
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return tuple((value is not None, value) for value in values)


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
