"""Bronze layer: the raw sources as received, plus the load timestamp.

Nothing is filtered, trimmed or de-duplicated; the webhook delivery time is
not carried into bronze lab and visit tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.config import as_timestamp

BRONZE_COLUMNS = {
    "patients": ["patient_id", "state", "gender_identity", "hrt_regimen", "birth_date", "start_date", "is_active"],
    "subscriptions": ["subscription_id", "patient_id", "plan_type", "status", "mrr", "start_date", "end_date"],
    "lab_results": ["lab_id", "patient_id", "date", "test_name", "result_value", "unit", "flag"],
    "clinical_visits": ["visit_id", "patient_id", "provider_id", "date", "visit_type", "status"],
}


def bronze(raw: DataFrame, source: str, loaded_at=None) -> DataFrame:
    """Project a raw source to its bronze columns and stamp ``_loaded_at``."""
    stamp = F.lit(as_timestamp(loaded_at)).cast("timestamp")
    return raw.select(*BRONZE_COLUMNS[source], stamp.alias("_loaded_at"))


def bronze_patients(raw: DataFrame, loaded_at=None) -> DataFrame:
    return bronze(raw, "patients", loaded_at)


def bronze_subscriptions(raw: DataFrame, loaded_at=None) -> DataFrame:
    return bronze(raw, "subscriptions", loaded_at)


def bronze_lab_results(raw: DataFrame, loaded_at=None) -> DataFrame:
    return bronze(raw, "lab_results", loaded_at)


def bronze_clinical_visits(raw: DataFrame, loaded_at=None) -> DataFrame:
    return bronze(raw, "clinical_visits", loaded_at)
