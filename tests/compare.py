"""Result comparison helpers: multisets of rows with tolerant floats."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

SOURCE_TABLES = ("patients", "subscriptions", "lab_results", "clinical_visits", "state_policy", "guideline_pages",
                 "guideline_chunks", "patient_questions", "question_embeddings")


def _cell(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, _dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_cell(x) for x in v))
    return ("s", str(v))


def normalise(rows) -> list:
    return sorted((tuple(_cell(v) for v in row) for row in rows), key=repr)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]
