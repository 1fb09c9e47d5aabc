"""Exact ranks and quantiles computed from value frequencies.

Window functions run over each group's distinct values rather than its rows, so skewed groups cost
no more than others. Best suited to low-cardinality measures, such as rates and sizes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint


def histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the `frequency` of each value in each group."""
    return df.groupBy(*keys, value).agg(*aliased_columns(frequency="count(*)"))


def with_quantiles(
    histogram_df: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Add a column to a histogram for each named quantile, computed per group.

    A quantile is the lowest value with at least that percentage of the group at or below it, so the
    median of an even number of values is the lower middle one.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(frequency) OVER ({partition_clause} ORDER BY {value}) AS _reached",
        f"sum(frequency) OVER ({partition_clause}) AS _total",
    )
    quantile_exprs = [
        f"min(IF(100 * _reached >= {percentile} * _total, {value}, NULL)) OVER ({partition_clause}) AS {name}"
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.selectExpr("* EXCEPT (_reached, _total)", *quantile_exprs)


def with_rank(
    df: DataFrame, keys: Sequence[str], value: str, rank_column: str
) -> DataFrame:
    """Add each row's descending rank in its group. Ties share a rank; null keys form a group."""
    df = checkpoint(df)
    cumulative_count = (
        f"sum(frequency) OVER (PARTITION BY {', '.join(keys)} ORDER BY {value} DESC)"
    )
    ranks_df = histogram(df, keys, value).selectExpr(
        *keys,
        value,
        f"CAST({cumulative_count} - frequency + 1 AS int) AS {rank_column}",
    )
    return Lookup(checkpoint(ranks_df), (*keys, value), null_matches=True).join(df)
