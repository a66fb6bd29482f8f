"""Reference SQL that defines the expected result of each query.

Each package stores these files in its ``sql`` directory, named after the query. They are written for
DuckDB and favor clarity over scalability. The library never executes them: they serve as
documentation, and the tests compare query results against them.
"""

from collections.abc import Callable
from importlib import resources


def get_reference_sql(query: Callable, name: str | None = None) -> str | None:
    """Return the reference SQL for a query function or job class, or None if it has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{name or query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
