"""DuckDB reference queries that define each job's expected output on a fresh lake.

Each query is stored next to its job as ``{job}.sql``, expects the input tables to be registered as
views of the same name, and may use the shared definitions in ``terms.sql``. The tests compare job
output against these queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_TERMS_SQL_PATH = Path(__file__).with_name("terms.sql")


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the self-contained reference query for a job, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return f"{_TERMS_SQL_PATH.read_text()}SELECT * FROM (\n{sql_path.read_text()})"
