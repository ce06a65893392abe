"""The daily build: layer counts, reruns after a stop, and the load reconciliation."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.sources.io import read_written, write_table

from conftest import data_dir


def _counts(df):
    return {r["table_name"]: (r["layer"], r["row_count"]) for r in df.collect()}


def test_rerun_after_a_stop_equals_clean_run(spark):
    folder = data_dir("sf0.001")
    clean_root = tempfile.mkdtemp(prefix="build-clean-")
    clean = _counts(jobs.daily_build(spark, folder, root=clean_root))
    assert len(clean) == 18
    # A stopped attempt left a half-written, wrong table behind.
    root = tempfile.mkdtemp(prefix="build-stopped-")
    partial = read_written(spark, "raw", "lab_results", clean_root).limit(5)
    write_table(partial.unionByName(partial), "silver", "silver_lab_results", root)
    rerun = _counts(jobs.rerun_daily_build(spark, folder, root=root))
    assert rerun == clean
    again = _counts(jobs.rerun_daily_build(spark, folder, root=root))
    assert again == clean
    stored = read_written(spark, "mart", "patient_context", root).count()
    assert stored == clean["patient_context"][1]
    assert spark.table("quality_report").where(F.col("failures") > 0).count() > 0


def test_load_reconciles(spark):
    root = tempfile.mkdtemp(prefix="load-")
    rows = jobs.load_raw_sources(spark, data_dir("sf0.001"), root=root).collect()
    assert {r["status"] for r in rows} == {"Match"}
    assert len(rows) == 4
