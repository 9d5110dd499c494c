"""Query plans over the marketplace tables: relations, analyses, checks and loads.

``sql/`` holds, for many queries, a plain SQL statement of the same result
over the stored tables registered as views under their own names. The
tests run it in DuckDB as an independent statement of what the query returns.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement that states the result of query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
