"""Write streams to the warehouse with one atomic commit per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chalkmart.functions.expressions import aliased_columns
from chalkmart.operators.reshape import union_by_name
from chalkmart.sources.warehouse import Draft, Snapshot, Warehouse

ApplyBatch = Callable[[Draft, DataFrame], None]

_MAX_ID_RANGES = 32


def follow(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream `name`, using the `availableNow` trigger unless `every` is set.

    Spark may replay the last micro-batch after a restart, so `apply_batch` must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Warehouse(batch_df.sparkSession, warehouse.root).update() as draft:
            apply_batch(draft, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    warehouse: Warehouse, table: str, stream_df: DataFrame, apply_batch: ApplyBatch
) -> Snapshot:
    """Process all available input and return a snapshot. Create `table` even with no input."""
    follow(warehouse, table, stream_df, apply_batch).awaitTermination()
    with warehouse.update() as draft:
        if table not in draft:
            apply_batch(draft, warehouse.spark.createDataFrame([], stream_df.schema))
    return draft


def filter_unprocessed(
    df: DataFrame, draft: Draft, log_table: str, id_column: str
) -> DataFrame:
    """Return the rows whose ID is not yet in `log_table`."""
    if log_table not in draft:
        return df
    return df.join(
        draft.read(log_table).filter(id_range_filter(df, id_column)),
        id_column,
        "left_anti",
    )


def id_range_filter(df: DataFrame, id_column: str) -> str:
    """Build a SQL predicate that covers the IDs in `df` with a bounded number of ranges.

    IDs increase over time, so this skips most files even when a batch mixes late and new IDs.
    """
    bounds = aliased_columns(low=f"min({id_column})", high=f"max({id_column})")
    min_id, max_id = df.agg(*bounds).collect()[0]
    if min_id is None:
        return "false"
    ranges_df = df.groupBy(
        *aliased_columns(
            span=f"{id_column} DIV {(max_id - min_id) // _MAX_ID_RANGES + 1}"
        )
    ).agg(*bounds)
    predicates = (
        f"{id_column} BETWEEN {row.low} AND {row.high}" for row in ranges_df.collect()
    )
    return f"({' OR '.join(predicates)})"


def running_totals(
    df: DataFrame,
    draft: Draft,
    table: str,
    keys: Sequence[str],
    counters: Sequence[str],
) -> DataFrame:
    """Sum the counters in `df` by key, including any existing totals in `table`."""
    dfs = [df, draft.read(table)] if table in draft else [df]
    return (
        union_by_name(dfs)
        .groupBy(*keys)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in counters}))
    )
