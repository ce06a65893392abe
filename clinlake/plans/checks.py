"""The declared data checks of every layer, as data, and the jobs that run them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinlake.operators.quality import Rule, accepted, not_null, run_checks, unique
from clinlake.plans.pipeline import Pipeline

PLAN_TYPES = ("Monthly", "Annual")
SUBSCRIPTION_STATUSES = ("Active", "Canceled", "Past Due")
LAB_TESTS = ("Estradiol", "Testosterone", "Hemoglobin", "Potassium")
LAB_FLAGS = ("Normal", "High", "Low")
VISIT_TYPES = ("Intake", "Follow-up HRT", "Mental Health", "Urgent", "Lab Review")
VISIT_STATUSES = ("Completed", "No-Show", "Canceled")
HRT_CATEGORIES = ("Feminising HRT", "Masculinising HRT", "No HRT / Other")
POLICY_STATUSES = ("Protected", "Neutral", "Restricted")

BRONZE_RULES: list[Rule] = [
    *unique("bronze_patients", "patient_id"),
    *not_null("bronze_patients", "patient_id", "state", "gender_identity", "birth_date", "start_date", "is_active"),
    *unique("bronze_subscriptions", "subscription_id"),
    *not_null("bronze_subscriptions", "subscription_id", "patient_id", "plan_type", "status", "mrr"),
    *accepted("bronze_subscriptions", "plan_type", PLAN_TYPES),
    *accepted("bronze_subscriptions", "status", SUBSCRIPTION_STATUSES),
    *unique("bronze_lab_results", "lab_id"),
    *not_null("bronze_lab_results", "lab_id", "patient_id", "date", "test_name", "result_value", "unit", "flag"),
    *accepted("bronze_lab_results", "test_name", LAB_TESTS),
    *accepted("bronze_lab_results", "flag", LAB_FLAGS),
    *unique("bronze_clinical_visits", "visit_id"),
    *not_null("bronze_clinical_visits", "visit_id", "patient_id", "provider_id", "date", "visit_type", "status"),
    *accepted("bronze_clinical_visits", "visit_type", VISIT_TYPES),
    *accepted("bronze_clinical_visits", "status", VISIT_STATUSES),
]

SILVER_RULES: list[Rule] = [
    *unique("silver_patients", "patient_token", "patient_id_raw"),
    *not_null("silver_patients", "patient_token", "patient_id_raw", "state", "hrt_category", "age_years"),
    *accepted("silver_patients", "hrt_category", HRT_CATEGORIES),
    *unique("silver_subscriptions", "subscription_id"),
    *not_null("silver_subscriptions", "subscription_id", "patient_id_raw", "mrr", "is_churned"),
    *unique("silver_lab_results", "lab_id"),
    *not_null("silver_lab_results", "lab_id", "patient_id_raw", "result_value"),
    *unique("silver_clinical_visits", "visit_id"),
    *not_null("silver_clinical_visits", "visit_id", "patient_id_raw"),
]

GOLD_RULES: list[Rule] = [
    *unique("dim_patient", "patient_token", "patient_id_raw"),
    *not_null("dim_patient", "patient_token", "patient_id_raw", "state", "gender_identity"),
    *accepted("dim_patient", "hrt_category", HRT_CATEGORIES),
    *unique("fact_lab_results", "lab_id"),
    *not_null("fact_lab_results", "lab_id", "patient_token", "result_value"),
    *accepted("fact_lab_results", "flag", LAB_FLAGS),
    *unique("fact_visits", "visit_id"),
    *not_null("fact_visits", "visit_id", "patient_token"),
    *not_null("dim_state_policy", "state"),
    *accepted("dim_state_policy", "policy_status", POLICY_STATUSES),
    *unique("patient_context", "patient_token"),
    *not_null("patient_context", "patient_token", "rag_context_text", "state"),
]

ALL_RULES = BRONZE_RULES + SILVER_RULES + GOLD_RULES


def _tables(p: Pipeline, rules: list[Rule]) -> dict[str, DataFrame]:
    return {name: getattr(p, name)() for name in dict.fromkeys(r.table for r in rules)}


def quality_checks(p: Pipeline, rules: list[Rule]) -> DataFrame:
    return run_checks(_tables(p, rules), rules)


def stored_report(p: Pipeline) -> DataFrame:
    """Every declared check over the tables that a pipeline with ``checks`` has written, zeros included."""
    return p.checks.report(p.spark, _tables(p, p.checks.rules))
