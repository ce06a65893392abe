"""Refreshes of the stored patient mart against full builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.config import as_timestamp
from clinlake.plans import refresh
from clinlake.plans.pipeline import Pipeline
from clinlake.sources.io import read_table

from compare import normalise, spark_rows
from conftest import data_dir

AS_OF = dt.date(2025, 1, 1)


def full_build(spark, folder, moment):
    events = {t: read_table(spark, folder, t).where(F.col("received_at") < F.lit(as_timestamp(moment))) for t in refresh.EVENTS}
    return Pipeline(spark, folder, AS_OF, sources=events).patient_context()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshes_in_a_row_equal_one_full_build(spark, tmp_path, scale):
    folder, root = data_dir(scale), str(tmp_path)
    moments = ["2023-06-01", "2024-03-01", "2024-03-02", "2025-01-01"]
    for since, until in zip(moments, moments[1:]):
        new = jobs.refresh_patient_context(spark, folder, since=since, until=until, root=root)
        shown = ("patient_token", "rag_context_text")
        before, after = (full_build(spark, folder, m).select(*shown) for m in (since, until))
        assert normalise(spark_rows(new)[1]) == normalise(spark_rows(after.subtract(before))[1])
    stored = refresh.stored_mart(spark, folder, AS_OF, moments[-1], root=root)["patient_context"]
    assert normalise(spark_rows(stored)[1]) == normalise(spark_rows(full_build(spark, folder, moments[-1]).select(*stored.columns))[1])


def test_only_patients_with_deliveries_are_rendered_again(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    since, until = "2024-03-01", "2024-03-15"
    old = refresh.stored_mart(spark, folder, AS_OF, since, loaded_at="2024-03-01", root=root)["patient_context"]
    jobs.refresh_patient_context(spark, folder, since=since, until=until, loaded_at="2024-03-15", root=root)
    new = refresh.stored_mart(spark, folder, AS_OF, until, root=root)["patient_context"]
    received = F.col("received_at").between(F.lit(as_timestamp(since)), F.lit(as_timestamp(until) - dt.timedelta(microseconds=1)))
    touched = {r.patient_id for t in refresh.EVENTS for r in read_table(spark, folder, t).where(received).select("patient_id").collect()}
    rendered = {r.patient_id_raw for r in new.where(F.col("_updated_at") == F.lit(as_timestamp("2024-03-15"))).collect()}
    assert rendered and rendered <= touched
    assert rendered < {r.patient_id_raw for r in old.collect()}


def test_a_refresh_over_no_time_returns_nothing_and_none_runs_backwards(spark, tmp_path):
    folder = data_dir("sf0.001")
    assert jobs.refresh_patient_context(spark, folder, since="2024-05-01", until="2024-05-01", root=str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="before it begins"):
        jobs.refresh_patient_context(spark, folder, since="2024-05-02", until="2024-05-01", root=str(tmp_path))
