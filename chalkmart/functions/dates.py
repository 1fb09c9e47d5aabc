"""SQL expressions for school years and dates."""

MICROSECONDS_PER_DAY = 86_400_000_000


def year_label(year: str) -> str:
    """Format a school year from its end year, e.g. 2026 becomes '2025-2026'."""
    return f"concat(CAST({year} - 1L AS string), '-', CAST({year} AS string))"


def prior_year_value(value: str, *partition_by: str) -> str:
    """Return `value` for the previous school year in the partition, or null if it is missing.

    Requires one row per partition key and year, which bounds each window by the number of years.
    """
    window = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY school_year)"
    return (
        f"IF(lag(school_year) {window} = school_year - 1L, lag({value}) {window}, NULL)"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {MICROSECONDS_PER_DAY})) DIV {MICROSECONDS_PER_DAY}"
    return f"date_from_unix_date(CAST({days} AS int))"
