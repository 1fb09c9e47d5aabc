"""Reference SQL for the corpus queries expressible in SQL, used to validate results in DuckDB."""

from collections.abc import Callable
from importlib.resources import files


def statement_for(query: Callable) -> str | None:
    """Read this package's `.sql` file named after the query, or return None if there is none."""
    sql_file = files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
