"""SQL expressions for text, and helpers for joining operator results back to documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.operators.lookup import Lookup

TEXT = "coalesce(text, '')"

ROW_KEY = f"unhex(md5(concat(coalesce(string(doc_id), ''), ':', {TEXT})))"
"""128-bit key that identifies documents even with null or duplicate ids. Duplicate rows share it."""


def lower_ascii(text: str) -> str:
    """Lowercase A-Z only, using `lower` as a fast path for ASCII-only text."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translated})"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, each given as a SQL expression."""
    return rows.withColumns(
        {name: F.expr(value) for name, value in expressions.items()}
    )


def join_on_row_key(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a checkpointed DataFrame with at most one row per `row_key`.

    Documents are shuffled only if `results_df` is too large to broadcast. The join key is unique
    except for duplicate rows, so no salting is needed.
    """
    join_key = unique_column_name(documents, "row_key")
    lookup = Lookup(results_df.withColumnRenamed("row_key", join_key), (join_key,))
    keyed_df = documents.withColumn(join_key, F.expr(ROW_KEY)).drop(
        *lookup.added_columns
    )
    return lookup.join(keyed_df, how, spread_by=()).drop(join_key)
