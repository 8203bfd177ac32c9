"""Load the DuckDB reference queries that independently define each job over a data directory.

Tests compare every job with its reference query. A query's first line can list the shared
definitions in ``sql/`` that it depends on, for example ``-- with: staged_rows``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_WITH_DIRECTIVE = "-- with: "


def load_job_sql(job: Callable) -> str:
    """Load a job's query from ``sql/`` next to its module, including any shared definitions."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return include_shared_definitions(path.read_text(encoding="utf-8"))


def include_shared_definitions(query: str) -> str:
    """Prepend the shared definitions listed on a query's first line as CTEs."""
    definitions = _load_shared_definitions(query)
    if not definitions:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _load_shared_definitions(query: str) -> dict[str, str]:
    first_line = query.partition("\n")[0]
    definitions: dict[str, str] = {}
    if first_line.startswith(_WITH_DIRECTIVE):
        for name in first_line.removeprefix(_WITH_DIRECTIVE).split(", "):
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            definitions |= _load_shared_definitions(sql) | {name: sql}
    return definitions
