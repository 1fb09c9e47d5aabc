"""SQL expressions for numeric parsing and deterministic arithmetic."""

import re
from string import digits


def to_number(text: str, data_type: str, strip: str = "") -> str:
    """Parse a string as `int` or `decimal(p,s)` after removing the characters in `strip`.

    Accepts an optional sign and ASCII digits, plus one optional decimal point for decimals.
    Surrounding spaces are ignored and ties round away from zero. Invalid input and overflow
    return null.

    `try_cast` alone would also accept exponents, tabs and non-ASCII digits, and it throws and
    catches an exception for every blank or suppressed value. A regex filters those out first. The
    regex costs more than the cast, so typical values take a fast path of a few byte comparisons.
    """
    cleaned = text
    for character in strip:
        cleaned = f"replace({cleaned}, '{character}', '')"
    suffixes = digits if data_type == "int" else strip + digits
    fast_path = f"{text} >= '0' AND {text} < ':' AND contains('{suffixes}', substring({text}, -1))"
    allowed_chars = f"{re.escape(strip)} "
    if data_type != "int":
        fast_path += f" AND length({text}) = octet_length({text})"
        allowed_chars += "."
        # Appending an exponent makes the cast fail if the value already ends in one or in a tab.
        cleaned = f"concat(rtrim({cleaned}), 'e0')"
    matches_regex = (
        rf"{text} RLIKE r'\A[{allowed_chars}+-]*+[0-9][0-9{allowed_chars}]*+\z'"
    )
    return (
        f"IF({fast_path} OR {matches_regex}, try_cast({cleaned} AS {data_type}), NULL)"
    )


def mean(value: str) -> str:
    """Average decimals as a double. The sum is exact, so the result is independent of row order."""
    return ratio(f"sum({value})", f"count({value})")


def rounded_mean(value: str, data_type: str) -> str:
    """Average decimals as `data_type`, rounding once. Casting `avg` would round twice."""
    total, count = f"sum({value})", f"count({value})"
    return f"IF({count} > 1, CAST({total} / {count} AS {data_type}), CAST({total} AS {data_type}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null unless `denominator` is positive."""
    return f"IF({denominator} > 0, CAST({numerator} AS double) / CAST({denominator} AS double), NULL)"


def is_percentage(value: str) -> str:
    """True if the value is between 0 and 100 inclusive."""
    return f"({value} BETWEEN 0 AND 100)"
