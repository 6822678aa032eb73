"""Reference SQL for the queries whose result SQL can state.

Each ``plans/sql/<query>.sql`` file is DuckDB SQL over views named after
the input tables, with the same defaults as the query's job function
(trailing windows end today; product-sales ranges cover 2023; run
comparisons take the newest stored run and the one before it).  The tests
run each query on Spark and compare its rows with the SQL's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
