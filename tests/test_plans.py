"""Plan shape: the relational jobs stay JVM-side and windows are partitioned."""

from __future__ import annotations

import pytest

from clinlake import jobs
from clinlake.plans import gold

RELATIONAL = ["silver_lab_results", "lab_summaries", "recent_visits", "clinical_dashboard", "lab_trends",
              "subscription_health", "quality_report", "orphan_counts", "duplicate_deliveries", "lab_history",
              "target_rate_by_tenure", "visit_outcomes_by_provider"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_in_relational_jobs(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_history_window_is_partitioned_and_limited(spark, sf_dir):
    plan = _plan(jobs.lab_history(spark, sf_dir))
    assert "WindowGroupLimit" in plan
    assert "Window [" in plan and "patient_token" in plan


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(jobs.silver_lab_results(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(lab_id), IsNotNull(patient_id), IsNotNull(result_value)" in plan


@pytest.mark.parametrize("source, facts", [("silver_lab_results", gold.fact_lab_results), ("silver_clinical_visits", gold.fact_visits)])
def test_facts_join_in_one_pass_without_jobs_while_planning(spark, sf_dir, source, facts):
    rows, patients = getattr(jobs, source)(spark, sf_dir), jobs.dim_patient(spark, sf_dir)
    spark.sparkContext.setJobGroup(source, "planning a fact table")
    planned = facts(rows, patients)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup(source)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started
    assert _plan(planned).count("Join") == _plan(patients).count("Join") + _plan(rows).count("Join") + 1
    # A patient with two subscriptions has two dimension rows, so facts can only grow.
    assert planned.count() >= rows.count()
