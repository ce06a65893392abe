"""The audit trail of questions, on rows made up for the test and against the jobs it reports on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.functions import tokenize
from clinlake.plans import audit

from conftest import data_dir


def test_trail_names_what_each_prompt_received(spark):
    asked = dt.datetime(2024, 5, 1)
    patients = spark.createDataFrame([("ann",), ("ann",)], "id string").select(tokenize("id").alias("patient_token"))
    token = patients.first().patient_token
    # The number, address and licence are invented.
    questions = spark.createDataFrame([
        (1, token, "Call (212) 555-0117 or write to ann@mail.invalid, then (212) 555-0118.", asked), (1, token, "Call (212) 555-0117 or write to ann@mail.invalid, then (212) 555-0118.", asked),
        (2, token.upper(), "Is 4 mmol/L in range?", asked), (3, None, None, asked),
    ], "request_id long, patient_token string, question string, asked_at timestamp")
    passages = spark.createDataFrame([(1, 2, 70), (1, 1, 90), (3, 1, 5)], "request_id long, rank int, chunk_id long")
    trail = audit.query_audit_trail(questions, patients, passages)
    assert trail.columns == ["request_id", "asked_at", "patient_token", "context_found", "redacted_entities", "chunk_ids"]
    got = {r.request_id: (r.context_found, r.redacted_entities, r.chunk_ids) for r in trail.collect()}
    assert got == {1: (True, ["PHONE_NUMBER", "EMAIL_ADDRESS", "PHONE_NUMBER"], [90, 70]), 2: (False, [], []), 3: (False, [], [5])}
    assert trail.count() == 3


def test_trail_agrees_with_redaction_and_retrieval(spark, tmp_path):
    folder = data_dir("odd")
    trail = jobs.query_audit_trail(spark, folder, root=str(tmp_path))
    removed = {r.request_id: r.spans for r in jobs.redact_text(spark, folder).collect()}
    assert {r.request_id: len(r.redacted_entities) for r in trail.collect()} == removed
    passages = {(r.request_id, r.rank, r.chunk_id) for r in jobs.nearest_passages(spark, folder).collect()}
    listed = trail.select("request_id", F.posexplode("chunk_ids").alias("place", "chunk_id")).collect()
    assert {(r.request_id, r.place + 1, r.chunk_id) for r in listed} == {p for p in passages if p[0] in removed}
