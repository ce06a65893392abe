"""Silver layer: typed, filtered and enriched copies of the bronze tables.

Rows without keys are dropped, repeats stay.  The as-of date replaces the
current date in ages and tenures so a rebuild is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.config import as_date, as_timestamp
from clinlake.functions import calendar_months_between, calendar_years_between, flag, tokenize

# Lab reference ranges and therapeutic targets, by exact test name:
# test -> (reference low, reference high, target low, target high); None is no target.
LAB_RANGES = {
    "Estradiol": (50.0, 300.0, 100.0, 200.0),
    "Testosterone": (30.0, 900.0, 0.0, 55.0),
    "Hemoglobin": (11.5, 17.5, None, None),
    "Potassium": (3.5, 5.5, None, None),
}

RANGE_COLUMNS = ("ref_range_low", "ref_range_high", "therapeutic_target_low", "therapeutic_target_high")

# Therapy category by regimen substring, first match wins.
HRT_CATEGORIES = (("Estradiol", "Feminising HRT"), ("Testosterone", "Masculinising HRT"))
HRT_OTHER = "No HRT / Other"


def _loaded(loaded_at) -> Column:
    return F.lit(as_timestamp(loaded_at)).cast("timestamp").alias("_loaded_at")


def hrt_category(regimen: Column) -> Column:
    expr = F.lit(HRT_OTHER)
    for needle, label in reversed(HRT_CATEGORIES):
        expr = F.when(regimen.contains(needle), F.lit(label)).otherwise(expr)
    return expr


def lab_range(test_name: Column, index: int, ranges: dict[str, tuple] = LAB_RANGES) -> Column:
    """One of the four range columns, looked up by exact test name (NULL if unknown)."""
    expr = F.lit(None).cast("double")
    for test, bounds in reversed(list(ranges.items())):
        value = bounds[index]
        expr = F.when(test_name == F.lit(test), F.lit(value).cast("double")).otherwise(expr)
    return expr


def visit_category(visit_type: Column) -> Column:
    return (
        F.when(visit_type == "Intake", "Onboarding")
        .when(visit_type.contains("HRT"), "HRT Management")
        .when(visit_type == "Mental Health", "Behavioural Health")
        .when(visit_type == "Urgent", "Urgent Care")
        .otherwise("Administrative")
    )


def silver_patients(bronze: DataFrame, as_of=None, loaded_at=None) -> DataFrame:
    as_of_col = F.lit(as_date(as_of))
    return bronze.where(F.col("patient_id").isNotNull() & F.col("start_date").isNotNull()).select(
        tokenize("patient_id").alias("patient_token"),
        F.col("patient_id").alias("patient_id_raw"),
        "state",
        "gender_identity",
        "hrt_regimen",
        "birth_date",
        "start_date",
        "is_active",
        calendar_years_between(as_of_col, F.col("birth_date")).alias("age_years"),
        hrt_category(F.col("hrt_regimen")).alias("hrt_category"),
        _loaded(loaded_at),
    )


def silver_subscriptions(bronze: DataFrame, as_of=None, loaded_at=None) -> DataFrame:
    tenure_end = F.coalesce(F.col("end_date"), F.lit(as_date(as_of)))
    return bronze.where(F.col("subscription_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        "subscription_id",
        F.col("patient_id").alias("patient_id_raw"),
        "plan_type",
        "status",
        "mrr",
        "start_date",
        "end_date",
        (F.col("mrr") * F.lit(12.0)).alias("arr"),
        calendar_months_between(tenure_end, F.col("start_date")).alias("tenure_months"),
        flag(F.col("status") == "Canceled").alias("is_churned"),
        _loaded(loaded_at),
    )


def usable_lab_value(value: Column) -> Column:
    """A result value silver keeps: non-NULL, not NaN and at least 0."""
    return value.isNotNull() & ~F.isnan(value) & (value >= 0)


def silver_lab_results(bronze: DataFrame, loaded_at=None, ranges: dict[str, tuple] = LAB_RANGES) -> DataFrame:
    """Cleaned results with the reference range and target of their test, as ``ranges`` gives them."""
    keep = F.col("lab_id").isNotNull() & F.col("patient_id").isNotNull() & usable_lab_value(F.col("result_value"))
    test = F.col("test_name")
    return bronze.where(keep).select(
        "lab_id",
        F.col("patient_id").alias("patient_id_raw"),
        F.col("date").alias("lab_date"),
        "test_name",
        F.col("result_value").cast("double").alias("result_value"),
        "unit",
        "flag",
        *[lab_range(test, i, ranges).alias(name) for i, name in enumerate(RANGE_COLUMNS)],
        _loaded(loaded_at),
    )


def rejected_lab_rows(raw: DataFrame) -> DataFrame:
    """Raw lab rows that silver drops, with the first reason that applies."""
    value = F.col("result_value")
    reason = (
        F.when(F.col("lab_id").isNull() | F.col("patient_id").isNull(), "missing_id")
        .when(value.isNull() | F.isnan(value), "missing_value")
        .when(value < 0, "negative_value")
    )
    return raw.select(*raw.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def silver_clinical_visits(bronze: DataFrame, loaded_at=None) -> DataFrame:
    status = F.col("status")
    return bronze.where(F.col("visit_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        "visit_id",
        F.col("patient_id").alias("patient_id_raw"),
        "provider_id",
        F.col("date").alias("visit_date"),
        "visit_type",
        "status",
        flag(status == "Completed").alias("is_completed"),
        flag(status == "No-Show").alias("is_no_show"),
        flag(status == "Canceled").alias("is_canceled"),
        visit_category(F.col("visit_type")).alias("visit_category"),
        _loaded(loaded_at),
    )
