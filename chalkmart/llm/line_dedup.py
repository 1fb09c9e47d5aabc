"""Line-level deduplication to remove boilerplate repeated across documents."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns
from chalkmart.llm.expressions import (
    ROW_KEY,
    TEXT,
    join_on_row_key,
    let,
    lower_ascii,
    unique_column_name,
    with_expressions,
)
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint

_LINES = rf"split({TEXT}, '\n')"
_SPACES = r"' \t\n\u000B\u000C\r'"


def drop_shared_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    report: bool = False,
) -> DataFrame:
    """Remove lines duplicated across documents from `text`, leaving other lines unchanged.

    A line's deduplication key is the line with whitespace trimmed and A-Z lowercased. If a key has
    at least `min_length` characters and appears in at least `min_documents` documents, the line is
    kept only in the one with the largest `doc_id`. If `report` is set, `n_lines` (the original
    count) and `n_dropped` are added or replaced. Other columns are unchanged, regardless of name.

    Null or empty text counts as one empty line and is unchanged. Text with all lines removed becomes
    an empty string. Rows with the same id are treated as one document: they count once, and all keep
    or all drop a given line. The same applies to rows with a null id, which sorts below any other.
    Texts and lines are never truncated. No rows are dropped. Empty input returns an empty DataFrame.
    """
    dropped_col = unique_column_name(documents, "dropped")
    positions_df = shared_line_positions(documents, min_length, min_documents)
    joined_df = join_on_row_key(
        documents, checkpoint(positions_df).withColumnRenamed("positions", dropped_col)
    )
    kept_positions_expr = f"array_except(sequence(0, size(lines) - 1), {dropped_col})"
    deduped_expr = let(
        "lines",
        _LINES,
        rf"array_join(transform({kept_positions_expr}, at -> lines[at]), '\n')",
    )
    columns = {"text": f"IF({dropped_col} IS NULL, text, {deduped_expr})"}
    if report:
        columns["n_lines"] = f"bigint(size({_LINES}))"
        columns["n_dropped"] = f"bigint(coalesce(array_size({dropped_col}), 0))"
    return with_expressions(joined_df, **columns).drop(dropped_col)


def shared_line_positions(
    documents: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return each affected document's `row_key` and the `positions` of the lines to drop.

    Lines are shuffled only as 128-bit hashes. To avoid skew from lines that appear in every
    document, counting has two stages: the first is distributed by document and the second is
    pre-aggregated before its shuffle. Hot keys are salted in the join.
    """
    hash_expr = (
        f"IF(length(key) >= {min_length}, unhex(md5({lower_ascii('key')})), NULL)"
    )
    keys_expr = f"transform({_LINES}, line -> btrim(line, {_SPACES}))"
    hashed_df = documents.selectExpr(
        "doc_id",
        f"{ROW_KEY} AS row_key",
        f"transform({keys_expr}, key -> {hash_expr}) AS hashes",
    )
    lines_df = (
        checkpoint(hashed_df)
        .selectExpr("doc_id", "row_key", "posexplode(hashes) AS (position, line_hash)")
        .filter("line_hash IS NOT NULL")
    )
    duplicates_df = (
        lines_df.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(*aliased_columns(holders="count(*)", keeper="max(doc_id)"))
        .filter(f"holders >= {min_documents}")
        .drop("holders")
    )
    return (
        Lookup(checkpoint(duplicates_df), ("line_hash",))
        .join(lines_df)
        .filter("NOT doc_id <=> keeper")
        .groupBy("row_key")
        .agg(*aliased_columns(positions="collect_set(position)"))
    )
