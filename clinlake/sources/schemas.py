"""Declared schemas of the raw source tables.

Sources are read with these types instead of inferring them, so a file whose
columns cannot be read as declared fails the read rather than loading partly.
"""

from __future__ import annotations

from pyspark.sql import types as T

PATIENTS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("gender_identity", T.StringType()),
    T.StructField("hrt_regimen", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("mrr", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

LAB_RESULTS = T.StructType([
    T.StructField("lab_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("result_value", T.FloatType()),
    T.StructField("unit", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CLINICAL_VISITS = T.StructType([
    T.StructField("visit_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("visit_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STATE_POLICY = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("policy_status", T.StringType()),
    T.StructField("restriction_type", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("expiry_date", T.DateType()),
    T.StructField("notes", T.StringType()),
])

GUIDELINE_PAGES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

GUIDELINE_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

PATIENT_QUESTIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("patient_token", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

QUESTION_EMBEDDINGS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

ANNOTATED_QUESTIONS = T.StructType([
    T.StructField("annotation_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("entity", T.StringType()),
    ]))),
])

# Table name -> declared schema.
SOURCES: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "subscriptions": SUBSCRIPTIONS,
    "lab_results": LAB_RESULTS,
    "clinical_visits": CLINICAL_VISITS,
    "state_policy": STATE_POLICY,
    "guideline_pages": GUIDELINE_PAGES,
    "guideline_chunks": GUIDELINE_CHUNKS,
    "patient_questions": PATIENT_QUESTIONS,
    "question_embeddings": QUESTION_EMBEDDINGS,
    "annotated_questions": ANNOTATED_QUESTIONS,
}

# The four sources of the daily load, in load order.
RAW_EVENT_TABLES = ("patients", "subscriptions", "lab_results", "clinical_visits")
