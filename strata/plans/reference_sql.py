"""Plain-SQL statements of what several queries return.

Each `sql/<query>.sql` file states a query's result in portable SQL over the
data set's tables registered as views under their own names. They serve as an
independent cross-check of the DataFrame implementations.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
