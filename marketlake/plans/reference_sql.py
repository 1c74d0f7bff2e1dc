"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the named query's result over the landed
tables registered as views under their table names (DuckDB dialect).  The tests
compare every such query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
