"""Mart layer: per-patient summaries and the patient context paragraph.

Facts are reduced to one row per patient before they meet the dimension
(aggregate before join), so the three mart inputs share one key and each
join moves per-patient rows, never per-result rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.config import LOOKBACK_DAYS, as_date, as_timestamp
from clinlake.functions import latest_by, number_text, round_half_away_int

LATEST_ORDER = ("lab_date", "lab_id", "result_value")

MART_COLUMNS = [
    "patient_token", "patient_id_raw", "state", "gender_identity", "hrt_regimen", "hrt_category",
    "age_years", "age_band", "subscription_status", "plan_type", "mrr", "tenure_months",
    "latest_lab_date", "lab_text", "completed_90d", "no_shows_90d", "policy_status",
    "rag_context_text", "_updated_at",
]


def latest_lab_per_test(fact_labs: DataFrame) -> DataFrame:
    """Newest result per (patient_id_raw, test_name): greatest date, then lab_id, then value."""
    return _latest_lab(fact_labs)


def latest_lab_per_test_from_silver(silver_labs: DataFrame, dim: DataFrame) -> DataFrame:
    """Same rows as ``latest_lab_per_test`` over the fact table, reduced before the join.

    The fact only adds the patient token to each lab row, and the token of
    a patient id is one value, so the newest row per (patient, test) is
    picked from silver (map-side partial aggregate, so the heavy account is
    reduced in every input partition) and only those rows meet the
    dimension.  Rows tied on (date, lab_id, value) would otherwise be
    broken by the token, which is equal for all of them.
    """
    fact_like = silver_labs.withColumn(
        "is_in_therapeutic_target",
        F.coalesce(
            F.col("therapeutic_target_low").isNotNull()
            & F.col("result_value").between(F.col("therapeutic_target_low"), F.col("therapeutic_target_high")),
            F.lit(False),
        ),
    ).withColumn("patient_token", F.lit(None).cast("string"))
    latest = _latest_lab(fact_like).drop("patient_token")
    tokens = dim.select("patient_id_raw", "patient_token").dropDuplicates(["patient_id_raw"])
    return latest.join(tokens, on="patient_id_raw", how="left").select(
        "patient_id_raw", "test_name", "lab_id", "patient_token", "lab_date", "result_value", "unit", "flag",
        "therapeutic_target_low", "therapeutic_target_high", "is_in_therapeutic_target",
    )


def _latest_lab(fact_labs: DataFrame) -> DataFrame:
    return latest_by(
        fact_labs,
        keys=["patient_id_raw", "test_name"],
        order=list(LATEST_ORDER),
        payload=["patient_token", "unit", "flag", "therapeutic_target_low", "therapeutic_target_high",
                 "is_in_therapeutic_target"],
    ).select(
        "patient_id_raw", "test_name", "lab_id", "patient_token", "lab_date", "result_value", "unit", "flag",
        "therapeutic_target_low", "therapeutic_target_high", "is_in_therapeutic_target",
    )


def lab_item(
    test: Column, value: Column, unit: Column, flag: Column, in_target: Column, low: Column, high: Column
) -> Column:
    """One rendered lab item; NULL (skipped) when the unit, or an out-of-target flag, is NULL."""
    value_text = number_text(F.round(value, 1))
    target = F.concat(
        F.lit(" [IN THERAPEUTIC TARGET "),
        round_half_away_int(low).cast("string"),
        F.lit("-"),
        round_half_away_int(high).cast("string"),
        F.lit("]"),
    )
    outside = F.concat(F.lit(" ["), flag, F.lit(" — outside target]"))
    return F.concat(test, F.lit(" "), value_text, F.lit(" "), unit, F.when(in_target, target).otherwise(outside))


def lab_summaries(latest: DataFrame) -> DataFrame:
    """Per patient: newest lab date and the latest result of each test as one text."""
    item = lab_item(
        F.col("test_name"), F.col("result_value"), F.col("unit"), F.col("flag"),
        F.col("is_in_therapeutic_target"), F.col("therapeutic_target_low"), F.col("therapeutic_target_high"),
    )
    entry = F.when(item.isNotNull(), F.struct(F.col("test_name").alias("k"), item.alias("v")))
    grouped = latest.groupBy("patient_id_raw").agg(
        F.max("lab_date").alias("latest_lab_date"),
        F.array_sort(F.collect_list(entry)).alias("_items"),
    )
    text = F.array_join(F.transform(F.col("_items"), lambda e: e["v"]), ", ")
    return grouped.select(
        "patient_id_raw",
        "latest_lab_date",
        F.when(F.size("_items") > 0, text).alias("lab_text"),
    )


def recent_visits(fact_visits: DataFrame, as_of=None, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Completed and no-show visits on or after ``as_of - days``; future visits count."""
    cutoff = F.lit(as_date(as_of) - _dt.timedelta(days=days))
    recent = F.col("visit_date") >= cutoff
    return fact_visits.groupBy("patient_id_raw").agg(
        F.count_if(F.col("is_completed") & recent).alias("completed_90d"),
        F.count_if(F.col("is_no_show") & recent).alias("no_shows_90d"),
    )


def current_policies(dim_policy: DataFrame) -> DataFrame:
    """Open policy rows (state, policy_status); a state may have several."""
    return dim_policy.where(F.col("is_current")).select("state", "policy_status")


def context_text() -> Column:
    """The one-paragraph patient context; a NULL unguarded field makes it NULL."""
    c = F.col
    labs = F.when(
        c("lab_text").isNull(), F.lit("No lab results on file. ")
    ).otherwise(F.concat(F.lit("Last labs ("), c("latest_lab_date").cast("string"), F.lit("): "), c("lab_text"), F.lit(". ")))
    return F.concat(
        F.lit("Patient "), F.substring(c("patient_token"), 1, 8), F.lit(": "),
        c("gender_identity"), F.lit(", age "), c("age_years").cast("string"),
        F.lit(", state: "), c("state"), F.lit(" ("), F.coalesce(c("policy_status"), F.lit("Unknown policy")), F.lit(")."),
        F.lit(" HRT: "), c("hrt_category"), F.lit(" ("), c("hrt_regimen"), F.lit(")."),
        F.lit(" Subscription: "), F.coalesce(c("subscription_status"), F.lit("Unknown")),
        F.lit(" ("), F.coalesce(c("plan_type"), F.lit("Unknown")),
        F.lit(", $"), round_half_away_int(c("mrr")).cast("string"), F.lit("/mo, "),
        F.coalesce(c("tenure_months"), F.lit(0)).cast("string"), F.lit(" months tenure). "),
        labs,
        F.lit("Visits last 90 days: "), F.coalesce(c("completed_90d"), F.lit(0)).cast("string"),
        F.lit(" completed, "), F.coalesce(c("no_shows_90d"), F.lit(0)).cast("string"), F.lit(" no-shows."),
    )


def patient_context(
    dim: DataFrame,
    summaries: DataFrame,
    visits: DataFrame,
    policies: DataFrame,
    loaded_at=None,
) -> DataFrame:
    """The mart: one row per dimension row (a second open policy row repeats it).

    ``policies`` holds the open rows of the hand-kept policy table; callers
    pass it through ``bounded_broadcast`` so it is broadcast only after a
    size check.  Everything else joins on the patient key.
    """
    joined = (
        dim.join(summaries, on="patient_id_raw", how="left")
        .join(visits, on="patient_id_raw", how="left")
        .join(policies, on="state", how="left")
    )
    return joined.select(
        *[c for c in MART_COLUMNS if c not in ("rag_context_text", "_updated_at")],
        context_text().alias("rag_context_text"),
        F.lit(as_timestamp(loaded_at)).cast("timestamp").alias("_updated_at"),
    )
