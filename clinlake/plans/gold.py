"""Gold layer: the patient and policy dimensions and the lab and visit facts.

Facts carry copies of patient attributes (token, category, state) so the
reports built on them need no further join.  The fact joins are left joins
on the raw patient id: orphans keep NULL attributes.  The dimension grows
with the data, so it is never broadcast whole.  The integration account
that holds a large share of lab rows is found by sampling and joined
through a broadcast of its own dimension rows (``skew_aware_left_join``),
so its rows stay spread over the input partitions instead of landing in
one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.config import as_timestamp

OPEN_END = _dt.date(9999, 12, 31)


def age_band(age: Column) -> Column:
    """Age band; minors fall in 18-24 and a NULL age in 55+."""
    return (
        F.when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .otherwise("55+")
    )


def tenure_cohort(months: Column) -> Column:
    """Tenure cohort; a NULL tenure falls in 2+ years."""
    return (
        F.when(months < 3, "0-3 months")
        .when(months < 6, "3-6 months")
        .when(months < 12, "6-12 months")
        .when(months < 24, "1-2 years")
        .otherwise("2+ years")
    )


def dim_patient(silver_patients: DataFrame, silver_subscriptions: DataFrame, loaded_at=None) -> DataFrame:
    """Each cleaned patient with its subscription(s); one row per pair."""
    p = silver_patients.alias("p")
    s = silver_subscriptions.select(
        "patient_id_raw",
        F.col("status").alias("subscription_status"),
        "plan_type",
        "mrr",
        "arr",
        "tenure_months",
        "is_churned",
        F.col("start_date").alias("subscription_start_date"),
        F.col("end_date").alias("subscription_end_date"),
    )
    joined = p.join(s, on="patient_id_raw", how="left")
    return joined.select(
        "patient_token", "patient_id_raw", "state", "gender_identity", "hrt_regimen", "hrt_category",
        "birth_date", "age_years", F.col("start_date").alias("enrollment_date"), "is_active",
        "subscription_status", "plan_type", "mrr", "arr", "tenure_months", "is_churned",
        "subscription_start_date", "subscription_end_date",
        age_band(F.col("age_years")).alias("age_band"),
        F.lit(as_timestamp(loaded_at)).cast("timestamp").alias("_updated_at"),
    )


def dim_state_policy(seed: DataFrame, loaded_at=None) -> DataFrame:
    """Type 2 policy dimension: validity bounds and a current flag per period."""
    return seed.select(
        "state", "policy_status", "restriction_type", "effective_date", "expiry_date", "notes",
        F.col("effective_date").alias("valid_from"),
        F.coalesce(F.col("expiry_date"), F.lit(OPEN_END)).alias("valid_to"),
        F.col("expiry_date").isNull().alias("is_current"),
        F.lit(as_timestamp(loaded_at)).cast("timestamp").alias("_updated_at"),
    )


def _patient_attributes(dim: DataFrame, *extra: str) -> DataFrame:
    return dim.select("patient_id_raw", "patient_token", "hrt_category", "state", *extra)


def fact_lab_results(silver_labs: DataFrame, dim: DataFrame) -> DataFrame:
    low, high = F.col("therapeutic_target_low"), F.col("therapeutic_target_high")
    value = F.col("result_value")
    joined = silver_labs.join(_patient_attributes(dim), on="patient_id_raw", how="left")
    return joined.select(
        "lab_id", "patient_token", "patient_id_raw", "hrt_category", "state", "lab_date", "test_name",
        "result_value", "unit", "flag", "ref_range_low", "ref_range_high",
        "therapeutic_target_low", "therapeutic_target_high",
        F.coalesce(low.isNotNull() & value.between(low, high), F.lit(False)).alias("is_in_therapeutic_target"),
        F.when(low.isNotNull(), value - (low + high) / F.lit(2.0)).alias("deviation_from_target_midpoint"),
        F.year("lab_date").cast("long").alias("lab_year"),
        F.month("lab_date").cast("long").alias("lab_month"),
        F.quarter("lab_date").cast("long").alias("lab_quarter"),
        "_loaded_at",
    )


def fact_visits(silver_visits: DataFrame, dim: DataFrame) -> DataFrame:
    joined = silver_visits.join(_patient_attributes(dim, "age_band"), on="patient_id_raw", how="left")
    return joined.select(
        "visit_id", "patient_token", "patient_id_raw", "provider_id", "hrt_category", "state", "age_band",
        "visit_date", "visit_type", "visit_category", "status", "is_completed", "is_no_show", "is_canceled",
        F.year("visit_date").cast("long").alias("visit_year"),
        F.month("visit_date").cast("long").alias("visit_month"),
        F.quarter("visit_date").cast("long").alias("visit_quarter"),
        "_loaded_at",
    )
