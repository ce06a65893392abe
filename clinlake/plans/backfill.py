"""Backfill of the dashboard's daily overdue and out-of-range counts.

Whether a patient's labs are overdue on day ``d`` depends only on the newest
lab date ``L``: overdue from ``L + 91`` on (always, without labs).  So each
patient contributes one "first overdue day", these are counted per day, and
a running sum over the requested days gives every day's count, instead of
rebuilding the dashboard once per day.  The running sum runs over one row
per day of the range, never over patient rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.config import LOOKBACK_DAYS
from clinlake.plans import reports


def overdue_trend_backfill(pipeline, start: _dt.date, end: _dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    spark = pipeline.spark
    dash = reports.clinical_dashboard(pipeline.dim_patient(), pipeline.fact_lab_results(), start, days)
    per_token = (
        dash.where(F.col("is_active"))
        .groupBy("patient_token")
        .agg(F.max("latest_lab_date").alias("latest"), F.max("has_out_of_range_lab").alias("oor"))
    )
    totals = per_token.agg(
        F.count(F.lit(1)).alias("active_patients"),
        F.count_if(F.col("oor")).alias("out_of_range"),
        F.count_if(F.col("latest").isNull()).alias("_never"),
    ).withColumn("_k", F.lit(1))
    first_overdue = F.greatest(F.date_add("latest", days + 1), F.lit(start))
    firsts = (
        per_token.where(F.col("latest").isNotNull())
        .select(first_overdue.alias("as_of"))
        .where(F.col("as_of") <= F.lit(end))
        .groupBy("as_of")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    n_days = (end - start).days + 1
    calendar = spark.range(max(n_days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = (
        calendar.join(firsts, on="as_of", how="left")
        .withColumn("_overdue_labs", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running))
        .withColumn("_k", F.lit(1))
    )
    return daily.join(F.broadcast(totals), on="_k", how="inner").select(
        "as_of", "active_patients", (F.col("_never") + F.col("_overdue_labs")).cast("long").alias("overdue"),
        "out_of_range",
    )
