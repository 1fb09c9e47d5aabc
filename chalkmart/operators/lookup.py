"""Broadcast or salted joins to a lookup table that is usually small but grows with the data."""

import math
from collections import defaultdict
from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from chalkmart.functions.expressions import is_in
from chalkmart.sources.folders import checkpoint

BROADCAST_LIMIT_SETTING = "spark.chalkmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

_SAMPLED_SHARE = 0.01
_HOT_SAMPLED_ROWS = 10
_HOT_SHARE_OF_PARTITION = 0.5
_SALTS_PER_PARTITION = 4


class Lookup:
    """A reusable lookup over a stored or checkpointed table whose size is estimated once.

    A table within the broadcast limit is broadcast to avoid a shuffle. A larger one uses a
    sort-merge join with salted hot keys. Both strategies return the same rows.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        null_matches: bool = False,
        may_broadcast: bool = True,
    ):
        self.table = table
        self.on = tuple(on)
        self.null_matches = null_matches
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.is_small = may_broadcast and estimate_memory_bytes(table) <= int(limit)
        self._salt_counts: dict[DataFrame, str | None] = {}

    @property
    def added_columns(self) -> tuple[str, ...]:
        return tuple(name for name in self.table.columns if name not in self.on)

    def narrowed(self, *columns: str) -> "Lookup":
        """Return a copy projected to the join keys and `columns`, reusing the size estimate."""
        projected = copy(self)
        projected.table = self.table.selectExpr(*self.on, *columns)
        return projected

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] | None = None,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup table; `how` is inner, left, left_semi or left_anti.

        Hot keys are salted with a hash of the `spread_by` columns (all columns by default). Pass
        only columns that the query already reads, or an empty sequence if the join key is unique
        in `rows`. Rows that are identical in all these columns are left to Spark's adaptive skew
        join. Predicate pushdown is preserved.

        Hot keys are detected once per `skewed_like` DataFrame (`rows` by default). Join keys must
        have the same types on both sides, or a hot key would hash differently on each.
        """
        for key in self.on:
            if rows.schema[key].dataType != self.table.schema[key].dataType:
                raise TypeError(
                    f"the two sides of a lookup differ in the type of {key}"
                )
        if self.is_small:
            return self._equi_join(rows, F.broadcast(self.table), self.on, how)
        spread_by = rows.columns if spread_by is None else spread_by
        salt_count_expr = (
            self._salts_for(rows if skewed_like is None else skewed_like)
            if spread_by
            else None
        )
        # The merge hint stops Spark from broadcasting the table if it underestimates its size.
        if salt_count_expr is None:
            return self._equi_join(rows, self.table.hint("merge"), self.on, how)
        salted_df = rows.selectExpr(
            "*", f"pmod(hash({', '.join(spread_by)}), {salt_count_expr}) AS _salt"
        )
        replicated_df = self.table.selectExpr(
            "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
        )
        return self._equi_join(
            salted_df, replicated_df.hint("merge"), (*self.on, "_salt"), how
        ).drop("_salt")

    def _salts_for(self, rows: DataFrame) -> str | None:
        if rows not in self._salt_counts:
            self._salt_counts[rows] = _salt_count(rows, self.on)
        return self._salt_counts[rows]

    def _equi_join(
        self, rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        if not self.null_matches:
            return rows.join(table, list(on), how)
        key_aliases = {key: f"_lookup_{key}" for key in on}
        condition = " AND ".join(
            f"{key} <=> {alias}" for key, alias in key_aliases.items()
        )
        joined_df = rows.join(
            table.withColumnsRenamed(key_aliases), F.expr(condition), how
        )
        return joined_df.drop(*key_aliases.values())


def _salt_count(rows: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salt buckets per key, or None if no key is hot.

    A key is hot if a sample shows that it would fill half a shuffle partition, so there are at
    most twice as many hot keys as partitions. The bucket count scales with the key's row count.
    Sampling affects only partitioning, not results.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(on)})"
    sample_df = rows.sample(_SAMPLED_SHARE, seed=0).selectExpr(
        f"{key_hash} AS key_hash"
    )
    key_counts_df = checkpoint(sample_df.groupBy("key_hash").count())
    partition_size = (
        key_counts_df.selectExpr("coalesce(sum(count), 0)").collect()[0][0]
        / num_partitions
    )
    hot_threshold = max(
        _HOT_SAMPLED_ROWS, math.ceil(_HOT_SHARE_OF_PARTITION * partition_size)
    )
    keys_by_salt_count = defaultdict(list)
    for key, row_count in key_counts_df.filter(f"count >= {hot_threshold}").collect():
        num_salts = 2 ** max(
            math.ceil(math.log2(_SALTS_PER_PARTITION * row_count / partition_size)), 1
        )
        keys_by_salt_count[num_salts].append(key)
    cases = [
        f"WHEN {is_in(key_hash, keys)} THEN {num_salts}"
        for num_salts, keys in keys_by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else None


def estimate_memory_bytes(df: DataFrame) -> int:
    """Return an upper bound on the DataFrame's in-memory size in a hash join.

    Supports scalar, struct and array columns. Spark's own estimate is the compressed file size,
    which can be far too low for repeated strings.
    """
    size_exprs = (_value_size_expr(field.name, field.dataType) for field in df.schema)
    return df.selectExpr(f"coalesce(sum(40L + {' + '.join(size_exprs)}), 0)").collect()[
        0
    ][0]


def _value_size_expr(value: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case ArrayType():
            element_size = _value_size_expr("element", kind.elementType)
            payload_size = (
                f"aggregate({value}, 0L, (total, element) -> total + {element_size})"
            )
        case StructType():
            payload_size = " + ".join(
                _value_size_expr(f"{value}.{field.name}", field.dataType)
                for field in kind
            )
        case _:
            return "24L"
    return f"24L + coalesce({payload_size}, 0)"
