"""Reference SQL over the input tables, used to validate query results in DuckDB.

Each query's SQL is in a `.sql` file of the same name in its package. The statements share the CTEs
in `model/cleaned_inputs.sql`, but share no code with the Spark jobs.
"""

from collections.abc import Callable
from importlib.resources import files


def statement_for(query: Callable) -> str | None:
    """Return the complete SQL statement for a query, or None if it has no SQL equivalent."""
    package, _, _ = query.__module__.rpartition(".")
    sql_file = files(package) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_ctes = (files("chalkmart.model") / "cleaned_inputs.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
