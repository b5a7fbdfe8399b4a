"""Reference SQL of the jobs, one ``<job>.sql`` file per job in the ``sql`` folder.

Each file is plain SQL (DuckDB dialect) over the tables registered as views under their own
names; tests run it and compare the result with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
