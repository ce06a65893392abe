"""Histories of lab results, dose-review worklist and visits by policy, on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from clinlake.functions import tokenize
from clinlake.plans import gold, lab_review, reports, silver
from clinlake.sources.schemas import SOURCES

NAN = float("nan")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def tokenize_text(patient: str) -> str:
    return hashlib.sha256(patient.encode()).hexdigest()


def at(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n)


def test_versions_follow_every_change(spark):
    def delivery(lab, received, value, unit="pg/mL"):
        return (lab, "p", day(0), "Estradiol", value, unit, "Normal", at(received))

    rows = [
        # Corrected, and then as it was: three versions.  A repeat without change opens none.
        delivery("a", 3, 100.0), delivery("a", 1, 100.0), delivery("a", 2, 120.0), delivery("a", 4, 100.0), delivery("a", 4, 100.0),
        # NULL equals NULL and NaN equals NaN.
        delivery("b", 1, None), delivery("b", 2, None), delivery("b", 3, NAN), delivery("b", 4, NAN), delivery("b", 5, NAN, None),
    ]
    labs = spark.createDataFrame(rows, SOURCES["lab_results"])
    expected = [("a", 1, 2, False), ("a", 2, 3, False), ("a", 3, None, True), ("b", 1, 3, False), ("b", 3, 5, False), ("b", 5, None, True)]
    for delivered in (labs, labs.orderBy("received_at", ascending=False)):
        got = sorted((r.lab_id, r.known_from, r.known_to, r.is_current) for r in lab_review.lab_result_versions(delivered).collect())
        assert got == [(lab, at(a), b and at(b), last) for lab, a, b, last in expected]


def test_first_delivery_of_nothing_but_nulls_opens_a_version(spark):
    labs = spark.createDataFrame([("a", None, None, None, None, None, None, at(1))], SOURCES["lab_results"])
    assert lab_review.lab_result_versions(labs).count() == 1


def worklist(spark, results, patients, **options):
    labs = spark.createDataFrame([(f"lab{i:02}", p, day(d), t, v, "u", "Normal", at(0)) for i, (p, d, t, v) in enumerate(results)], SOURCES["lab_results"])
    people = spark.createDataFrame([(p, "CA", "x", regimen, day(0), day(0), True) for p, regimen in patients], SOURCES["patients"])
    found = lab_review.titration_worklist(silver.silver_lab_results(labs), silver.silver_patients(people), "2024-06-01", **options)
    tokens = {r.t: r.patient_id for r in people.select("patient_id", tokenize("patient_id").alias("t")).collect()}
    return sorted((tokens[r.patient_token], r.hrt_category, r.test_name, r.lab_date, r.result_value, r.side, r.results_off, r.off_since) for r in found.collect())


def test_worklist_counts_the_current_streak(spark):
    fem, masc = "Feminising HRT", "Masculinising HRT"
    results = [
        ("ann", 1, "Estradiol", 90.0), ("ann", 2, "Estradiol", 150.0), ("ann", 3, "Estradiol", 250.0), ("ann", 4, "Estradiol", 99.0),  # off since day 3
        ("bea", 1, "Estradiol", 50.0), ("bea", 2, "Estradiol", 100.0),  # a bound is on target
        ("cleo", 1, "Testosterone", 60.0), ("cleo", 1, "Testosterone", 61.0),  # never on target
        ("dan", 5, "Testosterone", 500.0), ("dan", 5, "Testosterone", 200.0),  # same day: the greater lab id is later
        ("dan", 400, "Testosterone", 500.0),  # after the report date
        ("eli", 1, "Potassium", 9.0), ("nobody", 1, "Estradiol", 5.0), ("ann", 9, "estradiol", 5.0),
    ]
    patients = [("ann", "Estradiol"), ("ann", "Estradiol"), ("bea", "Estradiol"), ("cleo", "Estradiol"), ("dan", "Testosterone"), ("eli", "Estradiol")]
    assert worklist(spark, results, patients) == [
        ("ann", fem, "Estradiol", day(4), 99.0, "below", 2, day(3)),
        ("cleo", fem, "Testosterone", day(1), 61.0, "above", 2, day(1)),
        ("dan", masc, "Testosterone", day(5), 200.0, "below", 1, day(5)),
    ]
    assert worklist(spark, results, patients, targets=[(fem, "Potassium", 3.5, 5.5)]) == [("eli", fem, "Potassium", day(1), 9.0, "above", 1, day(1))]


def test_one_account_is_reduced_or_dealt_out_before_each_shuffle(spark):
    labs = spark.createDataFrame([], SOURCES["lab_results"])
    people = spark.createDataFrame([], SOURCES["patients"])
    plan = lab_review.titration_worklist(silver.silver_lab_results(labs), silver.silver_patients(people))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("part" in line for line in joins)


def test_lab_ranges_can_be_replaced(spark):
    labs = spark.createDataFrame([("a", "p", day(0), "Ferritin", 20.0, "u", "Low", at(0))], SOURCES["lab_results"])
    row = silver.silver_lab_results(labs, ranges={"Ferritin": (30, 200, None, None)}).first()
    assert (row.ref_range_low, row.ref_range_high, row.therapeutic_target_low) == (30.0, 200.0, None)


def test_visits_meet_the_policy_of_their_day(spark):
    policies = spark.createDataFrame([
        ("CA", "Neutral", None, day(0), day(10), None), ("CA", "Protected", None, day(10), day(20), None),
        ("CA", "Protected", None, day(15), None, None),  # overlaps with the same status
        ("TX", "Neutral", None, day(0), day(5), None), ("TX", "Restricted", None, day(8), day(12), None), ("TX", "Neutral", None, day(11), None, None),
        (None, "Neutral", None, day(0), None, None),
    ], SOURCES["state_policy"])
    visits = [("p", 0), ("p", 9), ("p", 10), ("p", 16), ("p", 30), ("q", 5), ("q", 7), ("q", 8), ("q", 11), ("gone", 3), (None, 3)]
    visits = spark.createDataFrame([(f"v{i}", p, "x", day(d), "Intake", "No-Show" if d == 16 else "Completed", at(0)) for i, (p, d) in enumerate(visits)], SOURCES["clinical_visits"])
    states = spark.createDataFrame([("p", "CA"), ("q", "TX")], "id string, state string").select(tokenize("id").alias("patient_token"), "state")
    got = {(r.state, r.policy_status): (r.visits, r.completed, r.no_shows, r.canceled, r.patients, r.no_show_rate)
           for r in reports.visits_under_policy(visits, states, gold.dim_state_policy(policies)).collect()}
    assert got.pop(("CA", "Protected")) == (3, 2, 1, 0, 1, pytest.approx(1 / 3))
    # The visit of day 11 in TX counts under both statuses, those of days 5 and 7 under none.
    assert {k: v[0] for k, v in got.items()} == {("CA", "Neutral"): 2, ("TX", "Restricted"): 2, ("TX", "Neutral"): 1, ("TX", None): 2, (None, None): 1}


def test_answers_are_reviewed_when_results_came_late_or_changed(spark):
    def lab(lab_id, date, received, value=100.0, patient="p", test="Estradiol"):
        return (lab_id, patient, day(date), test, value, "pg/mL", "Normal", at(received))

    labs = spark.createDataFrame([
        lab("a", 1, 2), lab("b", 5, 6), lab("b", 5, 12, 150.0),
        # Came after question 1 though taken before it; taken after question 1, so it doesn't count for it.
        lab("c", 3, 20, test="Potassium"), lab("d", 11, 11),
        # Moved to another patient after question 1, so its patient had it then and has nothing now.
        lab("e", 4, 5, test="Testosterone"), lab("e", 4, 30, test="Testosterone", patient="q"),
        # Corrected to a value that is no result.
        lab("f", 4, 5, test="Hemoglobin"), lab("f", 4, 10, NAN, test="Hemoglobin"),
    ], SOURCES["lab_results"])
    asked = [(1, tokenize_text("p"), "made up", at(10)), (1, tokenize_text("p"), "made up", at(10)), (2, tokenize_text("p"), "made up", at(40)),
             (3, None, "made up", at(10)), (4, tokenize_text("p"), None, at(0))]
    got = lab_review.answers_to_review(spark.createDataFrame(asked, SOURCES["patient_questions"]), labs).collect()
    assert sorted((r.request_id, r.test_name, r.then_lab_id, r.then_value, r.now_lab_id, r.now_value) for r in got) == [
        (1, "Estradiol", "b", 100.0, "b", 150.0), (1, "Potassium", None, None, "c", 100.0), (1, "Testosterone", "e", 100.0, None, None)]
