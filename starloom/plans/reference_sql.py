"""Reference SQL (DuckDB dialect) stating what a query returns, kept beside the query code.

Each file in ``sql/`` is named for the query whose result it states and runs over
the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/{name}.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
