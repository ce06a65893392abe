"""Load audits over the raw sources: counts, NULL profile, orphans, repeats.

Per-patient child rows are counted before they meet the parent table, so
the one heavily referenced integration account is reduced map-side and
the anti join moves one row per distinct id, not one per result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import tokenize
from clinlake.operators import pii

NULL_PROFILE_COLUMNS = ("patient_id", "state", "gender_identity", "hrt_regimen", "birth_date", "start_date")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with all its rows counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_profile(patients: DataFrame, columns=NULL_PROFILE_COLUMNS) -> DataFrame:
    """NULL count of each listed column, one row per column (one scan)."""
    counts = patients.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in columns
    ])).alias("p")
    return counts.select(pairs).select("p.column_name", "p.null_count")


def orphan_counts(patients: DataFrame, children: dict[str, DataFrame], key: str = "patient_id") -> DataFrame:
    """Child rows whose key has no equal parent key; a NULL key is an orphan."""
    parents = patients.where(F.col(key).isNotNull()).select(key).distinct()
    parts = []
    for name, child in children.items():
        per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphaned = per_key.join(parents, on=key, how="left_anti")
        parts.append(
            orphaned.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_count")).select(
                F.lit(name).alias("table_name"), "orphan_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_deliveries(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, by its first column: rows, distinct ids, exact repeats, conflicting ids.

    Rows are hash-partitioned by id once; the three nested groupings all
    include the id, so they reuse that partitioning without a new shuffle.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        cols = df.columns
        others = [c for c in cols if c != "received_at"]
        keyed = df.where(F.col(key).isNotNull()).repartition(key)
        whole = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        variants = whole.groupBy(*others).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_w"))
        per_id = variants.groupBy(key).agg(
            F.sum("_n").alias("_rows"), F.sum("_w").alias("_whole"), F.count(F.lit(1)).alias("_variants")
        )
        parts.append(per_id.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.coalesce(F.sum(F.col("_rows") - F.col("_whole")), F.lit(0)).cast("long").alias("exact_repeats"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_ids"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids", "exact_repeats", "conflicting_ids"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def tokenize_patient_ids(sources: dict[str, DataFrame]) -> DataFrame:
    """Token of every distinct non-NULL patient id seen in any source."""
    ids = reduce(
        lambda a, b: a.unionByName(b),
        [df.select("patient_id").where(F.col("patient_id").isNotNull()) for df in sources.values()],
    ).distinct()
    return ids.select("patient_id", tokenize("patient_id").alias("patient_token"))


def current_policy_lookup(silver_patients: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Per patient token: its state, how many open policy rows match it, and the status when exactly one."""
    patients = silver_patients.groupBy("patient_token").agg(F.max("state").alias("state"))
    open_rows = (
        dim_policy.where(F.col("is_current") & F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("open_policies"), F.max("policy_status").alias("_status"))
    )
    joined = patients.join(open_rows, on="state", how="left")
    n = F.coalesce(F.col("open_policies"), F.lit(0)).cast("long")
    return joined.select(
        "patient_token", "state", n.alias("open_policies"), F.when(n == 1, F.col("_status")).alias("policy_status")
    )


def query_audit_trail(questions: DataFrame, silver_patients: DataFrame, passages: DataFrame, profile: str = "module") -> DataFrame:
    """Per request: whose context and which passages its prompt received, and what was removed from it.

    ``passages`` holds the ranked chunks of each request.  Only ids, tokens and entity names are
    kept, never text.  Lists are in order of position and of rank, and empty rather than NULL.
    """
    asked = questions.dropDuplicates(["request_id"])
    removed = F.transform(pii.kept_spans(pii.spans_column(F.col("question"), profile, None), profile), lambda s: s["entity"])
    known = silver_patients.select("patient_token").distinct().withColumn("_known", F.lit(True))
    ranked = passages.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))).alias("_ranked"))
    joined = asked.select("request_id", "asked_at", "patient_token", removed.alias("_removed")).join(known, "patient_token", "left").join(ranked, "request_id", "left")
    return joined.select(
        "request_id", "asked_at", "patient_token", F.coalesce("_known", F.lit(False)).alias("context_found"),
        F.coalesce("_removed", F.array().cast("array<string>")).alias("redacted_entities"),
        F.coalesce(F.transform("_ranked", lambda r: r["chunk_id"]), F.array().cast("array<bigint>")).alias("chunk_ids"))
