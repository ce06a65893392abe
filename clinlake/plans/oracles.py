"""Reference SQL stating what several jobs return, for DuckDB over the source tables.

Each ``sql/<name>.sql`` file holds the statement for the job of that name;
shared layer definitions live in ``sql/_layers.sql`` as a WITH-list that the
statements build on.  The tests compare the Spark jobs with these.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def layers_sql() -> str:
    return (SQL_DIR / "_layers.sql").read_text()


def sql_for(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if "{layers}" in body:
        body = body.replace("{layers}", layers_sql())
    return body


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
