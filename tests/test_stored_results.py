"""Lasting reports, checks counted while writing, and lab histories of a heavy account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.operators.quality import accepted, not_null, run_checks, unique
from clinlake.operators.write_checks import WriteChecks
from clinlake.plans import serving
from clinlake.sources.io import publish_table, write_table

from compare import normalise, spark_rows
from conftest import data_dir

REPORTS = ("clinical_dashboard", "lab_trends", "subscription_health")


def test_a_new_session_reads_the_published_reports(spark, tmp_path):
    folder = data_dir("sf0.001")
    jobs.publish_reports(spark, data_dir("sf0.01"), root=str(tmp_path)).collect()
    counts = {r.report: r.row_count for r in jobs.publish_reports(spark, folder, root=str(tmp_path)).collect()}
    later = spark.newSession()
    for name in REPORTS:
        expected = getattr(jobs, name)(spark, folder)
        stored = later.table(name)
        assert stored.columns == expected.columns and stored.count() == counts[name]
        assert normalise(spark_rows(stored)[1]) == normalise(spark_rows(expected)[1])
        spark.catalog.dropTempView(name)


def test_an_empty_report_is_a_table_without_rows(spark, tmp_path):
    stored = publish_table(spark.createDataFrame([], "a int"), "nothing_to_report", str(tmp_path))
    assert (stored.columns, stored.count()) == (["a"], 0)


def test_checks_while_writing_equal_checks_of_the_table(spark, tmp_path):
    rows = [(1, "x", "a"), (1, None, "b"), (2, "y", "b"), (None, "y", "c"), (None, "z", None), (3, "z", "c")]
    df = spark.createDataFrame(rows, "id int, kind string, flag string")
    rules = [*unique("t", "id", "kind"), *not_null("t", "id", "kind"), *accepted("t", "kind", ("x",)), *accepted("t", "flag", ("a", "b", "c")),
             *not_null("u", "id"), *accepted("v", "flag", ("a",))]
    checks = WriteChecks(rules)
    stored = {t: write_table(checks.watched(df, t), "test", t, str(tmp_path)) for t in ("t", "u", "v")}
    report = checks.report(spark, stored)
    assert normalise(spark_rows(report)[1]) == normalise(spark_rows(run_checks(stored, rules))[1])
    # Nothing is left to look up for a table whose checks all count rows.
    assert f"{tmp_path}/test/u" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_no_task_holds_a_heavy_account(spark):
    day = dt.date(2024, 1, 1)
    labs = spark.range(4000).select(
        F.concat(F.lit("lab"), "id").alias("lab_id"), F.when(F.col("id") % 10 > 0, "heavy").otherwise(F.concat(F.lit("p"), F.col("id") % 50)).alias("patient_id_raw"),
        F.date_add(F.lit(day), (F.col("id") % 700).cast("int")).alias("lab_date"), F.lit("Estradiol").alias("test_name"), F.col("id").cast("double").alias("result_value"))
    patients = labs.select("patient_id_raw").distinct()
    newest = serving.newest_results(labs, patients, 20)
    assert newest.where("patient_id_raw = 'heavy'").count() == 20 * serving.PARTS
    best = sorted(((r.lab_date, r.lab_id) for r in labs.where("patient_id_raw = 'heavy'").collect()), reverse=True)[:20]
    assert set(best) <= {(r.lab_date, r.lab_id) for r in newest.collect()}
    plan = newest._jdf.queryExecution().sparkPlan().toString()
    assert all("part" in line for line in plan.splitlines() if "Join" in line or "Window" in line)
