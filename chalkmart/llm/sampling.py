"""Bounded-size sampling for fitting dictionaries and codebooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns


def hash_sample(
    df: DataFrame, column: str, sample_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to `sample_size` distinct values of `column` per `by` group, each with its `slot`.

    Values are hashed into buckets (`slot`), and each bucket keeps the value with the lowest hash.
    This takes a single pass, is unaffected by row order or duplicates, and distributes large groups
    across many tasks.
    """
    hash_expr = f"xxhash64({column})"
    bucketed_df = df.selectExpr(
        *by, column, f"pmod({hash_expr}, {sample_size}) AS slot"
    )
    agg_exprs = {column: f"min(struct({hash_expr}, {column})).{column}"}
    return bucketed_df.groupBy(*by, "slot").agg(*aliased_columns(**agg_exprs))


def sample_passage(text_col: str, length: int) -> str:
    """Build a SQL expression that extracts up to `length` characters at a hash-derived offset."""
    num_offsets_expr = f"greatest(length({text_col}) - {length} + 1, 1)"
    return f"substr({text_col}, 1 + int(pmod(xxhash64({text_col}), {num_offsets_expr})), {length})"
