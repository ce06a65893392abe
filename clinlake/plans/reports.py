"""Reporting views and load-audit reports.

Every report is one grouped aggregate (partial aggregation before the
shuffle), over a gold table that already carries the patient attributes.
Rates use ``try_divide`` so an empty denominator gives NULL, not an error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.config import LOOKBACK_DAYS, as_date
from clinlake.functions import tokenize
from clinlake.plans.gold import tenure_cohort
from clinlake.plans.mart import LATEST_ORDER

DASHBOARD_TESTS = ("Estradiol", "Testosterone", "Potassium")


def clinical_dashboard(dim: DataFrame, fact_labs: DataFrame, as_of=None, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per dimension row: latest Estradiol, Testosterone and Potassium, overdue and out-of-range flags.

    The latest result of each pivoted test and the newest date over all tests
    come out of one aggregate per patient token (a ``max`` over a struct led
    by the ordering columns), so there is a single shuffle of the facts.
    """
    picks = []
    for test in DASHBOARD_TESTS:
        row = F.struct(*[F.col(c) for c in LATEST_ORDER], F.col("unit"), F.col("flag"))
        picks.append(F.max(F.when(F.col("test_name") == test, row)).alias(f"_{test}"))
    latest = fact_labs.where(F.col("patient_token").isNotNull()).groupBy("patient_token").agg(
        *picks, F.max("lab_date").alias("latest_lab_date")
    )
    joined = dim.join(latest, on="patient_token", how="left")
    cutoff = F.lit(as_date(as_of) - _dt.timedelta(days=days))
    flags = [F.col(f"_{t}.flag") for t in DASHBOARD_TESTS]
    out_of_range = F.lit(False)
    for fl in flags:
        out_of_range = out_of_range | F.coalesce(fl != "Normal", F.lit(False))
    return joined.select(
        "patient_token", "gender_identity", "hrt_category", "hrt_regimen", "state", "age_band",
        F.col("enrollment_date").alias("start_date"), "tenure_months", "subscription_status", "plan_type",
        "mrr", "is_active",
        F.col("_Estradiol.result_value").alias("latest_estradiol_value"),
        F.col("_Estradiol.unit").alias("estradiol_unit"),
        F.col("_Estradiol.flag").alias("estradiol_flag"),
        F.col("_Testosterone.result_value").alias("latest_testosterone_value"),
        F.col("_Testosterone.unit").alias("testosterone_unit"),
        F.col("_Testosterone.flag").alias("testosterone_flag"),
        F.col("_Potassium.result_value").alias("latest_potassium_value"),
        F.col("_Potassium.flag").alias("potassium_flag"),
        "latest_lab_date",
        (F.col("latest_lab_date").isNull() | (F.col("latest_lab_date") < cutoff)).alias("labs_overdue_90d"),
        out_of_range.alias("has_out_of_range_lab"),
    )


def _lab_trend_groups(fact_labs: DataFrame) -> DataFrame:
    return fact_labs.withColumn("lab_quarter_start", F.trunc("lab_date", "quarter"))


def _lab_trend_measures(unique_patients) -> list:
    flag = F.col("flag")
    return [
        F.count(F.lit(1)).alias("lab_count"),
        unique_patients.alias("unique_patients"),
        F.avg("result_value").alias("avg_result_value"),
        F.min("result_value").alias("min_result_value"),
        F.max("result_value").alias("max_result_value"),
        F.stddev_samp("result_value").alias("stddev_result_value"),
        F.count_if(F.col("is_in_therapeutic_target")).alias("in_target_count"),
        F.count_if(flag == "Normal").alias("normal_count"),
        F.count_if(flag == "High").alias("high_count"),
        F.count_if(flag == "Low").alias("low_count"),
        F.avg("deviation_from_target_midpoint").alias("avg_deviation_from_target"),
    ]


LAB_TREND_KEYS = ["lab_quarter_start", "test_name", "unit", "hrt_category", "state"]

LAB_TREND_COLUMNS = [
    "lab_quarter_start", "lab_year", "lab_quarter_num", "test_name", "unit", "hrt_category", "state",
    "lab_count", "unique_patients", "avg_result_value", "min_result_value", "max_result_value",
    "stddev_result_value", "in_target_count", "normal_count", "high_count", "low_count",
    "therapeutic_target_rate", "avg_deviation_from_target",
]


def _lab_trend_finish(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "lab_quarter_start",
        F.year("lab_quarter_start").cast("long").alias("lab_year"),
        F.quarter("lab_quarter_start").cast("long").alias("lab_quarter_num"),
        *LAB_TREND_COLUMNS[3:17],
        F.try_divide(F.col("in_target_count").cast("double"), F.col("lab_count")).alias("therapeutic_target_rate"),
        "avg_deviation_from_target",
    )


def lab_trends(fact_labs: DataFrame) -> DataFrame:
    """Outcome trends by quarter, test, unit, category and state (exact distinct patients)."""
    grouped = _lab_trend_groups(fact_labs).groupBy(*LAB_TREND_KEYS).agg(
        *_lab_trend_measures(F.count_distinct("patient_token"))
    )
    return _lab_trend_finish(grouped)


# Relative standard deviation asked of the HyperLogLog++ sketch: about 1.6% standard
# error, so 95% of groups fall within about 3.2% of the exact count.
APPROX_DISTINCT_RSD = 0.02


def lab_trends_approx(fact_labs: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """``lab_trends`` with a sketch for distinct patients: no second shuffle for the distinct."""
    grouped = _lab_trend_groups(fact_labs).groupBy(*LAB_TREND_KEYS).agg(
        *_lab_trend_measures(F.approx_count_distinct("patient_token", rsd)),
        F.count("patient_token").alias("_with_token"),
    )
    bounded = F.when(
        F.col("_with_token") > 0,
        F.greatest(F.lit(1).cast("long"), F.least(F.col("unique_patients"), F.col("_with_token"))),
    ).otherwise(F.lit(0).cast("long"))
    return _lab_trend_finish(grouped.withColumn("unique_patients", bounded))


SUBSCRIPTION_KEYS = [
    "state", "gender_identity", "hrt_category", "plan_type", "subscription_status", "cohort_month", "tenure_cohort",
]


def subscription_health(dim: DataFrame, dims=SUBSCRIPTION_KEYS) -> DataFrame:
    """Patients, revenue and churn of each group; ``dims`` is any choice of ``SUBSCRIPTION_KEYS``."""
    status = F.col("subscription_status")
    grouped = (
        dim.withColumn("cohort_month", F.trunc("enrollment_date", "month"))
        .withColumn("tenure_cohort", tenure_cohort(F.col("tenure_months")))
        .groupBy(*dims)
        .agg(
            F.count_distinct("patient_token").alias("patient_count"),
            F.count_if(status == "Active").alias("active_count"),
            F.count_if(status == "Canceled").alias("churned_count"),
            F.sum("mrr").alias("total_mrr"),
            F.avg("mrr").alias("avg_mrr_per_patient"),
            F.avg("tenure_months").alias("avg_tenure_months"),
        )
    )
    return grouped.select(
        *dims, "patient_count", "active_count", "churned_count", "total_mrr",
        (F.col("total_mrr") * F.lit(12.0)).alias("arr_projection"),
        "avg_mrr_per_patient", "avg_tenure_months",
        F.try_divide(F.col("churned_count").cast("double"), F.col("patient_count")).alias("churn_rate"),
    )


def mrr_by_plan(raw_subscriptions: DataFrame) -> DataFrame:
    """Load audit: count, total and mean MRR by status and plan, ordered NULLs first."""
    return (
        raw_subscriptions.groupBy("status", "plan_type")
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            F.round(F.sum("mrr"), 2).alias("total_mrr"),
            F.round(F.avg("mrr"), 2).alias("avg_mrr"),
        )
        .orderBy(F.col("status").asc_nulls_first(), F.col("plan_type").asc_nulls_first())
    )


def active_revenue(mrr_report: DataFrame) -> DataFrame:
    """One row: the Active rows' rounded totals summed, and twelve times that."""
    total = F.coalesce(F.sum(F.when(F.col("status") == "Active", F.col("total_mrr"))), F.lit(0.0))
    return mrr_report.agg(total.alias("active_mrr")).select(
        "active_mrr", (F.col("active_mrr") * F.lit(12.0)).alias("active_arr")
    )


def lab_flag_distribution(raw_labs: DataFrame) -> DataFrame:
    """Load audit: rows and mean value by test and flag, as given."""
    return (
        raw_labs.groupBy("test_name", "flag")
        .agg(
            F.count(F.lit(1)).alias("result_count"),
            F.round(F.avg(F.col("result_value").cast("double")), 2).alias("avg_value"),
        )
        .orderBy(F.col("test_name").asc_nulls_first(), F.col("flag").asc_nulls_first())
    )


def overdue_patients_by_state(dashboard: DataFrame) -> DataFrame:
    token = F.col("patient_token")
    grouped = (
        dashboard.where(F.col("is_active"))
        .groupBy("state", "hrt_category")
        .agg(
            F.count_distinct(token).alias("patients"),
            F.count_distinct(F.when(F.col("labs_overdue_90d"), token)).alias("overdue"),
            F.count_distinct(F.when(F.col("has_out_of_range_lab"), token)).alias("out_of_range"),
        )
    )
    return grouped.withColumn(
        "overdue_rate", F.try_divide(F.col("overdue").cast("double"), F.col("patients"))
    )


def visit_outcomes_by_provider(fact_visits: DataFrame) -> DataFrame:
    grouped = fact_visits.groupBy("provider_id", "visit_category").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("is_completed")).alias("completed"),
        F.count_if(F.col("is_no_show")).alias("no_shows"),
        F.count_if(F.col("is_canceled")).alias("canceled"),
        F.count_distinct("patient_id_raw").alias("patients"),
    )
    return grouped.withColumn("no_show_rate", F.try_divide(F.col("no_shows").cast("double"), F.col("visits")))


def policy_exposure(mart: DataFrame) -> DataFrame:
    active = F.col("subscription_status") == "Active"
    return mart.groupBy("policy_status").agg(
        F.count_distinct("patient_token").alias("patients"),
        F.count_distinct(F.when(active, F.col("patient_token"))).alias("active_patients"),
        F.sum(F.when(active, F.col("mrr"))).alias("active_mrr"),
        F.count_distinct("state").alias("states"),
    )


def target_rate_by_tenure(fact_labs: DataFrame, dim: DataFrame) -> DataFrame:
    """Target share by category, test and tenure cohort.

    Results with a target are first counted per (token, category, test), so
    the join to the dimension moves one row per patient and test, not one
    per result, and the heavy integration account is reduced map-side.
    """
    per_patient = (
        fact_labs.where(F.col("therapeutic_target_low").isNotNull() & F.col("patient_token").isNotNull())
        .groupBy("patient_token", "hrt_category", "test_name")
        .agg(
            F.count(F.lit(1)).alias("_results"),
            F.count_if(F.col("is_in_therapeutic_target")).alias("_in_target"),
        )
    )
    cohorts = dim.select("patient_token", tenure_cohort(F.col("tenure_months")).alias("tenure_cohort"))
    grouped = per_patient.join(cohorts, on="patient_token", how="inner").groupBy(
        "hrt_category", "test_name", "tenure_cohort"
    ).agg(F.sum("_results").alias("results"), F.sum("_in_target").alias("in_target"))
    return grouped.withColumn(
        "target_rate", F.try_divide(F.col("in_target").cast("double"), F.col("results"))
    )


def retention_curve(dim: DataFrame) -> DataFrame:
    """Per enrolment cohort month and observed tenure: subscriptions that lasted at least that long.

    Subscriptions are counted once per (cohort, tenure) value, then a running
    sum from the longest tenure down gives ``retained``; ``retention`` is its
    share of the cohort's subscriptions.  Patients without a subscription
    are left out.  The running sum is partitioned by cohort month, so it
    moves one row per distinct tenure, never per patient.
    """
    subs = dim.where(F.col("subscription_status").isNotNull() & F.col("tenure_months").isNotNull())
    counted = subs.groupBy(F.trunc("enrollment_date", "month").alias("cohort_month"), "tenure_months").agg(
        F.count(F.lit(1)).alias("subscriptions")
    )
    longest_first = Window.partitionBy("cohort_month").orderBy(F.col("tenure_months").desc())
    cohort = Window.partitionBy("cohort_month")
    return counted.select(
        "cohort_month",
        "tenure_months",
        F.sum("subscriptions").over(
            longest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).cast("long").alias("retained"),
        F.sum("subscriptions").over(cohort).cast("long").alias("cohort_size"),
    ).withColumn("retention", F.col("retained") / F.col("cohort_size"))


def visits_under_policy(visits: DataFrame, patient_states: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Visits and no-shows by quarter, state, and the state policy in force on the day of the visit.

    ``visits`` holds each visit once, ``patient_states`` one ``(patient_token, state)`` per patient.  A
    state's periods are gathered into one row, so a visit meets them in a single join and counts once
    under each distinct status in force, however many periods overlap; under NULL when there is none.
    """
    periods = dim_policy.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "policy_status")).alias("periods"))
    placed = (
        visits.where(F.col("patient_id").isNotNull()).select("patient_id", "date", "status", tokenize("patient_id").alias("patient_token"))
        .join(patient_states.select("patient_token", "state"), "patient_token", "left").join(periods, "state", "left")
    )
    in_force = F.filter("periods", lambda p: (p["valid_from"] <= F.col("date")) & (F.col("date") < p["valid_to"]))
    status = F.explode_outer(F.array_distinct(F.transform(in_force, lambda p: p["policy_status"])))
    counted = placed.select("patient_id", "date", "state", "status", status.alias("policy_status"))
    return counted.groupBy(F.trunc("date", "quarter").alias("quarter_start"), "state", "policy_status").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "No-Show").alias("no_shows"),
        F.count_if(F.col("status") == "Canceled").alias("canceled"),
        F.count_distinct("patient_id").alias("patients"),
    ).withColumn("no_show_rate", F.col("no_shows") / F.col("visits"))


def mrr_movements(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Monthly recurring revenue of each plan: opening, new, ended and closing, by count and by amount.

    ``subscriptions`` is the cleaned table.  One that ends before it starts, or has no start, is left
    out.  Starts and ends become movements that are added up by plan and month before the running
    totals, so those windows hold one row per month.  Months without movement are listed too, up to
    the last that ended before ``as_of``.
    """
    last = F.trunc(F.lit(as_date(as_of)), "month") - F.expr("INTERVAL 1 MONTH")
    amount = F.coalesce(F.nanvl("mrr", F.lit(0.0)), F.lit(0.0)).alias("mrr")
    valid = subscriptions.where(F.col("start_date").isNotNull() & F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(True)))
    once = valid.dropDuplicates(["subscription_id"]).select("plan_type", "start_date", "end_date", amount)
    moves = F.array(F.struct(F.trunc("start_date", "month").alias("month"), F.lit(1).alias("new"), F.lit(0).alias("ended")),
                    F.struct(F.trunc("end_date", "month").alias("month"), F.lit(0).alias("new"), F.lit(1).alias("ended")))
    monthly = once.select("plan_type", "mrr", F.inline(moves)).where(F.col("month") <= last).groupBy("plan_type", "month").agg(
        F.sum("new").alias("new_count"), F.sum("ended").alias("ended_count"),
        F.sum(F.col("new") * F.col("mrr")).alias("new_mrr"), F.sum(F.col("ended") * F.col("mrr")).alias("ended_mrr"))
    # Each month with movement also stands for the quiet ones up to the next.
    by_month = Window.partitionBy("plan_type").orderBy("month")
    until = F.coalesce(F.lead("month").over(by_month) - F.expr("INTERVAL 1 MONTH"), last)
    listed = monthly.withColumn("_until", until).withColumnRenamed("month", "_moved") \
        .withColumn("month", F.explode(F.sequence("_moved", "_until", F.expr("INTERVAL 1 MONTH"))))
    for name in ("new_count", "ended_count", "new_mrr", "ended_mrr"):
        listed = listed.withColumn(name, F.when(F.col("month") == F.col("_moved"), F.col(name)).otherwise(0))
    closing_count = F.sum(F.col("new_count") - F.col("ended_count")).over(by_month)
    closing_mrr = F.sum(F.col("new_mrr") - F.col("ended_mrr")).over(by_month)
    closed = listed.withColumn("closing_count", closing_count).withColumn("closing_mrr", F.when(closing_count == 0, 0.0).otherwise(closing_mrr))
    opening = [F.lag(f"closing_{x}", 1, 0).over(by_month).alias(f"opening_{x}") for x in ("count", "mrr")]
    return closed.select("month", "plan_type", opening[0], "new_count", "ended_count", "closing_count",
                         opening[1], "new_mrr", "ended_mrr", "closing_mrr")


def provider_dashboard(dashboard: DataFrame, visits: DataFrame) -> DataFrame:
    """The dashboard rows that each provider may see: those of patients with a visit to that provider.

    ``visits`` holds each visit once, as last delivered.
    """
    seen = visits.where(F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull()).select("provider_id", "patient_id").distinct()
    assigned = seen.select("provider_id", tokenize("patient_id").alias("patient_token"))
    return assigned.join(dashboard, "patient_token").select("provider_id", *dashboard.columns)
