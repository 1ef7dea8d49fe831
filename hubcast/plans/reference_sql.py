"""Plain SQL statements of what some jobs compute, for checking them independently.

Each ``<name>.sql`` file beside this module states a job's result over the
hub tables registered as views under their own names (DuckDB dialect).  The
test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
