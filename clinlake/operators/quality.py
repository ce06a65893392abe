"""Declared data checks: not-null, unique and accepted values.

A check's failure count follows the usual data-test conventions:

* ``not_null``: rows whose column is NULL;
* ``unique``: distinct non-NULL values occurring in more than one row;
* ``accepted_values``: distinct non-NULL values outside the list (exact).

Per table there are at most three passes.  All not-null checks run in one
aggregate with no shuffle of rows.  All unique checks share one shuffle:
the checked columns are unpivoted into (column, value) pairs and counted
together, with a partial aggregate before the shuffle.  All accepted-value
checks unpivot only the rejected values, so almost nothing is shuffled.
Each pass ends in a one-row aggregate that gives every declared column its
count, zeros included.  Results are a DataFrame of
``(table_name, column_name, check_name, failures)``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "column_name", "check_name", "failures"]


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str  # 'not_null', 'unique' or 'accepted_values'
    values: tuple[str, ...] = ()


def not_null(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in columns]


def unique(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "unique") for c in columns]


def accepted(table: str, column: str, values: Sequence[str]) -> list[Rule]:
    return [Rule(table, column, "accepted_values", tuple(values))]


def check_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: rows whose column is NULL (NaN is not NULL)."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring in two or more rows, printed as a string."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` with its row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _one_row_per_rule(counts: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Turn a one-row frame of counts ``m0, m1, ...`` into one result row per rule."""
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(r.column).alias("column_name"),
            F.lit(r.check).alias("check_name"),
            F.col(f"m{i}").cast("long").alias("failures"),
        )
        for i, r in enumerate(rules)
    ])).alias("r")
    return counts.select(stacked).select(F.lit(table).alias("table_name"), "r.column_name", "r.check_name",
                                         "r.failures")


def _not_null_pass(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame | None:
    """All not_null checks of one table in one aggregate (no shuffle of the rows)."""
    if not rules:
        return None
    counts = df.agg(*[F.count_if(F.col(r.column).isNull()).alias(f"m{i}") for i, r in enumerate(rules)])
    return _one_row_per_rule(counts, table, rules)


def _pairs(df: DataFrame, entries: list) -> DataFrame:
    """Unpivot (column_name, value) structs, dropping NULL entries."""
    return df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("p")).select(
        "p.column_name", "p.value"
    )


def _per_column_counts(pairs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row: the number of pair rows per checked column (0 when none)."""
    return pairs.agg(*[
        F.count_if(F.col("column_name") == F.lit(r.column)).alias(f"m{i}") for i, r in enumerate(rules)
    ])


def _unique_pass(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame | None:
    """Unique checks of one table: one shuffle of (column, value) pairs for all checked columns."""
    if not rules:
        return None
    entries = [
        F.when(F.col(r.column).isNotNull(),
               F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).cast("string").alias("value")))
        for r in rules
    ]
    repeated = (
        _pairs(df, entries).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return _one_row_per_rule(_per_column_counts(repeated, rules), table, rules)


def _accepted_pass(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame | None:
    """Accepted-value checks of one table: only rejected values are unpivoted and de-duplicated."""
    if not rules:
        return None
    entries = []
    for r in rules:
        c = F.col(r.column)
        entries.append(F.when(
            c.isNotNull() & ~c.isin(*r.values),
            F.struct(F.lit(r.column).alias("column_name"), c.cast("string").alias("value")),
        ))
    rejected = _pairs(df, entries).distinct()
    return _one_row_per_rule(_per_column_counts(rejected, rules), table, rules)


def run_checks(tables: dict[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Failure count of every rule, one row per (table, column, check), zeros included."""
    rules = list(rules)
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        df = tables[table]
        mine = [r for r in rules if r.table == table]
        for check, run in (("not_null", _not_null_pass), ("unique", _unique_pass),
                           ("accepted_values", _accepted_pass)):
            part = run(df, table, [r for r in mine if r.check == check])
            if part is not None:
                parts.append(part)
    result = reduce(lambda a, b: a.unionByName(b), parts)
    return result.select(*RESULT_COLUMNS)
