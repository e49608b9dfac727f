"""Reference SQL of the queries, for checking the Spark plans.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect) what one
query returns, over the input tables registered as views under their own
names.  The files continue the shared ``WITH`` list of ``sql/common.sql``,
which defines the current encounters, the cohort and the four signals once.
The test-suite runs them with DuckDB on small tables and compares the rows
with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
COMMON = "common"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != COMMON)


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or body.lstrip().upper().startswith("SELECT"):
        return body
    return (SQL_DIR / f"{COMMON}.sql").read_text().rstrip() + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
