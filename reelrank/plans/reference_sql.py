"""DuckDB reference SQL for jobs whose result SQL can state exactly.

The SQL files beside this module each hold one job's final query; they are
appended to ``sql/shared_views.sql``, which types and cleans the raw tables.
Tests run them against the raw tables registered as DuckDB views and compare
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "shared_views"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    prefix = (_SQL_DIR / f"{_SHARED}.sql").read_text()
    out = {}
    for path in sorted(_SQL_DIR.glob("*.sql")):
        if path.stem != _SHARED:
            out[path.stem] = prefix + "\n" + path.read_text()
    return out
