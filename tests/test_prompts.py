"""Context lookup, export and prompt assembly over hand-made rows.

Patients, questions, names and numbers here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from clinlake.functions import tokenize
from clinlake.plans import  serving
from clinlake.plans.mart import MART_COLUMNS

TEMPLATE = "CTX<{patient_context}>\nDOCS<{guideline_context}>"


def _mart(spark):
    rows = [
        ("a" * 64, "p1", "CO", "Patient aaaaaaaa: call 555-123-4567 about CO.", "Protected", "Active"),
        ("a" * 64, "p1", "CO", "Patient aaaaaaaa: second copy", None, "Active"),
        ("b" * 64, "p2", "TX", None, None, "Canceled"),
    ]
    df = spark.createDataFrame(
        rows, "patient_token string, patient_id_raw string, state string, rag_context_text string, "
              "policy_status string, subscription_status string")
    types = {"age_years": "bigint", "tenure_months": "bigint", "completed_90d": "bigint", "no_shows_90d": "bigint",
             "mrr": "double", "latest_lab_date": "date", "_updated_at": "timestamp"}
    for c in MART_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(types.get(c, "string")))
    return df.select(*MART_COLUMNS)


def _questions(spark):
    rows = [
        (1, "a" * 64, "Can Jane reach me at jane@example.org?"),
        (2, "b" * 64, "Any update?"),
        (3, "A" * 64, None),
        (4, None, "SSN 123-45-6789 please"),
        (1, "a" * 64, "Can Jane reach me at jane@example.org?"),
    ]
    return spark.createDataFrame(rows, "request_id long, patient_token string, question string")


def _chunks(spark):
    rows = [(10, 1, 3, 0, "Dose guidance.", [1.0, 0.0]), (11, 1, None, 0, "Monitoring.", [0.0, 1.0]),
            (12, 2, 5, 0, "Other.", [0.7, 0.7])]
    return spark.createDataFrame(rows, "chunk_id long, doc_id long, page int, chunk_no int, text string, "
                                       "embedding array<float>")


def _vectors(spark):
    return spark.createDataFrame([(1, [1.0, 0.1]), (2, [0.0, 1.0]), (4, None)],
                                 "request_id long, embedding array<float>")


def test_lookup_context(spark):
    out = {r["patient_token"]: (r["found"], r["context"]) for r in
           serving.lookup_context(_questions(spark), _mart(spark)).collect()}
    assert out["a" * 64] == (True, "Patient aaaaaaaa: call <PHONE_NUMBER> about CO.")
    assert out["b" * 64] == (True, None)
    assert out["A" * 64] == (False, "No patient context found.")
    assert len(out) == 3


def test_token_is_sha256_hex(spark):
    df = spark.createDataFrame([("p1",), (None,)], "id string")
    tokens = [r[0] for r in df.select(tokenize("id")).collect()]
    assert tokens[0] == "f64551fc" + tokens[0][8:] and len(tokens[0]) == 64
    assert tokens[1] is None
