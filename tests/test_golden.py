"""Hand-worked rows through the whole build: paragraphs, bands, orphans and dashboard flags.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinlake.plans import reports
from clinlake.plans.pipeline import Pipeline
from clinlake.sources.schemas import SOURCES

D = dt.date.fromisoformat
TS = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)

PATIENTS = [
    ("p1", "CO", "Trans Woman", "Estradiol + Spironolactone", D("1996-12-31"), D("2023-11-30"), True),
    ("p2", "TX", "Trans Man", "Testosterone (Injection)", D("2001-06-15"), D("2024-01-31"), False),
    ("p3", "WY", "Non-binary", "No HRT", None, D("2024-05-01"), True),
    ("p4", "CA", "Agender", "No HRT", D("1990-01-01"), None, True),
]
SUBSCRIPTIONS = [
    ("s1", "p1", "Annual", "Active", 82.5, D("2023-11-30"), None),
    ("s2", "p2", "Monthly", "Canceled", 99.0, D("2024-01-31"), D("2024-03-01")),
]
LABS = [
    ("l1", "p1", D("2024-06-15"), "Estradiol", 90.0, "pg/mL", "Normal", TS),
    ("l2", "p1", D("2024-09-15"), "Estradiol", 150.0, "pg/mL", "Normal", TS),
    ("l3", "p1", D("2024-09-15"), "Estradiol", 162.0, "pg/mL", "Normal", TS),
    ("l4", "p1", D("2024-09-15"), "Potassium", 4.1, "mmol/L", "Normal", TS),
    ("l5", "p2", D("2024-02-01"), "Testosterone", -1.0, "ng/dL", "Low", TS),
    ("l6", "p9", D("2024-12-01"), "Hemoglobin", 11.0, "g/dL", "Low", TS),
]
VISITS = [
    ("v1", "p1", "d1", D("2024-10-03"), "Follow-up HRT", "Completed", TS),
    ("v2", "p1", "d1", D("2024-10-02"), "Intake", "Completed", TS),
    ("v3", "p1", "d1", D("2025-02-01"), "Lab Review", "No-Show", TS),
]
POLICY = [
    ("CO", "Neutral", None, D("2020-01-01"), D("2023-01-01"), None),
    ("CO", "Protected", None, D("2023-01-01"), None, None),
]

P1 = ("Patient f64551fc: Trans Woman, age 29, state: CO (Protected). HRT: Feminising HRT "
      "(Estradiol + Spironolactone). Subscription: Active (Annual, $83/mo, 14 months tenure). "
      "Last labs (2024-09-15): Estradiol 162 pg/mL [IN THERAPEUTIC TARGET 100-200], "
      "Potassium 4.1 mmol/L [Normal — outside target]. Visits last 90 days: 1 completed, 1 no-shows.")
P2 = ("Patient 3946ca64: Trans Man, age 24, state: TX (Unknown policy). HRT: Masculinising HRT "
      "(Testosterone (Injection)). Subscription: Canceled (Monthly, $99/mo, 2 months tenure). "
      "No lab results on file. Visits last 90 days: 0 completed, 0 no-shows.")


def _pipeline(spark) -> Pipeline:
    sources = {
        "patients": spark.createDataFrame(PATIENTS, SOURCES["patients"]),
        "subscriptions": spark.createDataFrame(SUBSCRIPTIONS, SOURCES["subscriptions"]),
        "lab_results": spark.createDataFrame(LABS, SOURCES["lab_results"]),
        "clinical_visits": spark.createDataFrame(VISITS, SOURCES["clinical_visits"]),
        "state_policy": spark.createDataFrame(POLICY, SOURCES["state_policy"]),
    }
    return Pipeline(spark, "unused", as_of="2025-01-01", sources=sources)


def test_paragraphs(spark):
    mart = {r["patient_id_raw"]: r for r in _pipeline(spark).patient_context().collect()}
    assert mart["p1"]["rag_context_text"] == P1
    assert mart["p2"]["rag_context_text"] == P2
    assert mart["p3"]["rag_context_text"] is None
    assert mart["p3"]["age_band"] == "55+"
    assert "p4" not in mart
    assert mart["p2"]["completed_90d"] is None


def test_orphan_and_dropped_rows(spark):
    facts = {r["lab_id"]: r for r in _pipeline(spark).fact_lab_results().collect()}
    assert "l5" not in facts
    assert facts["l6"]["patient_token"] is None
    assert facts["l3"]["is_in_therapeutic_target"] is True


def test_dashboard_flags(spark):
    p = _pipeline(spark)
    rows = reports.clinical_dashboard(p.dim_patient(), p.fact_lab_results(), p.as_of).collect()
    assert len(rows) == 3
    assert all(r["labs_overdue_90d"] for r in rows)
    assert not any(r["has_out_of_range_lab"] for r in rows)
    p1 = [r for r in rows if r["state"] == "CO"][0]
    assert p1["latest_estradiol_value"] == 162.0


def test_recent_visits_count_future_visits(spark):
    rows = _pipeline(spark).recent_visits().where(F.col("patient_id_raw") == "p1").collect()
    assert (rows[0]["completed_90d"], rows[0]["no_shows_90d"]) == (1, 1)
