"""DuckDB SQL that states what many of the jobs return.

Each ``forecourt/plans/sql/<name>.sql`` file computes the result of the job
of the same name over the input tables registered as views under their
table names.  Each file continues the shared steps in
``current_valid_sales.sql`` (current rows, parsed descriptions, rule
violations, valid rows, sales and the loaded rows of both models).  The
statements are an independent second implementation, used by the tests to
check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
SHARED = "current_valid_sales"

# Jobs whose result is, by definition, that of another statement.
SAME_AS = {
    "incremental_mart_a_refresh": "mart_a_sales",
}


def _statement(name: str) -> str:
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    return f"WITH {shared.strip()}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)
    out = {name: _statement(name) for name in names}
    for alias, name in SAME_AS.items():
        out[alias] = out[name]
    return out
