"""Data checks of stored tables, most of them counted while the tables are written.

NULLs and values outside a list are counted by metrics that ride along with the write, so they cost
no scan.  What needs the whole column, repeated values and the distinct ones among those rejected,
is found in one pass over the stored table; a list that rejected nothing is not looked at again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.quality import RESULT_COLUMNS, Rule

SCHEMA = "table_name string, column_name string, check_name string, failures long"


def _fails(rule: Rule) -> Column:
    """Whether a row fails a rule that can be judged row by row."""
    column = F.col(rule.column)
    return column.isNull() if rule.check == "not_null" else column.isNotNull() & ~column.isin(*rule.values)


class WriteChecks:
    """Collects the failure counts of ``rules`` as their tables are written."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = list(rules)
        self._seen: dict[str, Observation] = {}

    def of(self, table: str) -> list[Rule]:
        return [r for r in self.rules if r.table == table]

    def watched(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` with the table's row-by-row checks attached; write exactly this."""
        counts = [F.count_if(_fails(r)).alias(f"m{i}") for i, r in enumerate(self.of(table)) if r.check != "unique"]
        if not counts:
            return df
        self._seen[table] = Observation()
        return df.observe(self._seen[table], *counts)

    def _stored_pass(self, stored: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
        """The rules that need all values of a column: one shuffle of (rule, value) pairs for the table."""
        entries = [
            F.when(F.col(r.column).isNotNull() if r.check == "unique" else _fails(r),
                   F.struct(F.lit(i).alias("rule"), F.col(r.column).cast("string").alias("value")))
            for i, r in enumerate(rules)
        ]
        pairs = stored.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("p")).groupBy("p.rule", "p.value").agg(F.count(F.lit(1)).alias("n"))
        repeats = F.array(*[F.lit(r.check == "unique") for r in rules])
        failing = pairs.where((F.col("n") > 1) | ~repeats[F.col("rule")])
        counts = failing.agg(*[F.count_if(F.col("rule") == i).alias(f"m{i}") for i in range(len(rules))])
        rows = F.explode(F.array(*[
            F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check_name"), F.col(f"m{i}").alias("failures")) for i, r in enumerate(rules)
        ])).alias("r")
        return counts.select(rows).select(F.lit(table).alias("table_name"), "r.*")

    def report(self, spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
        """``(table_name, column_name, check_name, failures)`` for every rule, after all writes.

        Each check's count means what it does in ``quality``: rows for NULLs, distinct values otherwise.
        """
        known, parts = [], []
        for table in dict.fromkeys(r.table for r in self.rules):
            seen = self._seen[table].get if table in self._seen else {}
            open_rules = []
            for i, rule in enumerate(self.of(table)):
                count = seen.get(f"m{i}")
                if rule.check == "not_null" or count == 0:
                    known.append((table, rule.column, rule.check, count))
                else:
                    open_rules.append(rule)
            if open_rules:
                parts.append(self._stored_pass(stored[table], table, open_rules))
        return reduce(lambda a, b: a.unionByName(b), parts, spark.createDataFrame(known, SCHEMA)).select(*RESULT_COLUMNS)
