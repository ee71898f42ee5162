"""DuckDB statements that state what each job returns, for checking the Spark jobs.

The statements run over the input tables registered as views under their own
names.  ``common.sql`` holds the shared parsing and enrichment steps; each job's
file is one SELECT over them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "common")


def statement(name: str) -> str:
    """The full DuckDB statement for one job."""
    return f"{_read('common')}\nSELECT * FROM (\n{_read(name)}\n) AS result"
