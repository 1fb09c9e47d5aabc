"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | None

ALWAYS_TRUE = "true"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for `agg` and `select`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def literal(value: Constant) -> str:
    """Format a constant as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def array_of(values: Iterable[Constant]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Constant]) -> str:
    """Build an IN predicate over constants. An empty list evaluates to false."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def all_not_null(*columns: str) -> str:
    """True where none of the columns is null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def pushdown_barrier(expression: str) -> str:
    """Block predicate pushdown through an expensive expression without changing its value.

    The optimizer inlines an expression at every reference to its column in a filter, but cannot
    inline the output of a generator. Use at most one per `selectExpr`.
    """
    return f"explode(array({expression}))"


def struct_of(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
