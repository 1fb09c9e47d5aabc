"""Helpers to union, unpivot and deduplicate DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chalkmart.functions.expressions import (
    Constant,
    literal,
    aliased_columns,
    struct_of,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Constant]]
) -> DataFrame:
    """Build a small inline table with `VALUES`, so the optimizer can inspect its contents."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into (`column_name`, `value`) rows, including nulls."""
    return df.selectExpr(*columns).unpivot([], None, "column_name", "value")


def unpivot_groups(
    df: DataFrame, id_columns: Sequence[str], groups: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Unpivot groups of columns into one row per input row and group.

    Every group must map the same output column names to expressions.
    """
    return df.selectExpr(*id_columns, f"inline({_array_of_structs(groups)})")


def summarize_groups(
    df: DataFrame, groups: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in a single scan, returning one row per `by` key and group of aggregates.

    Every group must map the same output column names to aggregates or constants. Without `by`, an
    empty input still produces one row per group.
    """
    summary_df = df.groupBy(*by).agg(
        *aliased_columns(summary=_array_of_structs(groups))
    )
    return summary_df.selectExpr(*by, "inline(summary)")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. `order_by` must break all ties between non-identical rows.

    Spark keeps one row per key and task before the shuffle, so hot keys do not cause skew.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _place")
    return ranked_df.filter("_place = 1").drop("_place")


def distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate rows of several long strings, which Spark hashes faster as a single struct."""
    return df.selectExpr("struct(*) AS texts").distinct().selectExpr("texts.*")


def _array_of_structs(groups: Iterable[Mapping[str, str]]) -> str:
    return f"array({', '.join(struct_of(**group) for group in groups)})"
