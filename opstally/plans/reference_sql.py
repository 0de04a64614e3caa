"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of that name
over the source tables registered as views under their own names.  The test
suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
