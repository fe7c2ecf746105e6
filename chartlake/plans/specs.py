"""DuckDB reference queries that specify each job's output, stored in `.sql` files next to the job modules."""

import sys
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_PATH = Path(__file__).with_name("shared_tables.sql")


def get_spec_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, which reads views named after the raw tables, or None if it has none."""
    path = Path(sys.modules[job.__module__].__file__).with_name(f"{job.__name__}.sql")
    return with_shared_tables(path.read_text("utf-8")) if path.exists() else None


def with_shared_tables(query: str) -> str:
    """Prepend the definitions in `shared_tables.sql` to a query."""
    return f"{_SHARED_TABLES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"
