"""Serving queries of the patient picker and the question flow, in batch.

Lookups take a table of requested patient tokens rather than one token at
a time: each is a join from the request table to the mart or the lab fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators import pii

NO_CONTEXT = "No patient context found."

PICKER_COLUMNS = ["patient_token", "display_id", "gender_identity", "hrt_category", "state",
                  "subscription_status", "age_band"]


def active_patients(mart: DataFrame, n: int = 500) -> DataFrame:
    """First ``n`` mart rows with an Active subscription, in token order (a global top-n)."""
    rows = mart.where(F.col("subscription_status") == "Active").select(
        "patient_token",
        F.substring("patient_token", 1, 8).alias("display_id"),
        "gender_identity", "hrt_category", "state", "subscription_status", "age_band",
    )
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in PICKER_COLUMNS]).limit(n)


def filter_cohort(
    picker: DataFrame,
    genders: Sequence[str] = (),
    categories: Sequence[str] = (),
    states: Sequence[str] = (),
) -> DataFrame:
    """AND of the non-empty membership filters, plus a display label."""
    out = picker
    for column, values in (("gender_identity", genders), ("hrt_category", categories), ("state", states)):
        if values:
            out = out.where(F.col(column).isin(*values))
    label = F.concat(
        F.lit("ID: "), F.col("display_id"), F.lit(" | "), F.col("gender_identity"), F.lit(" | "), F.col("state")
    )
    return out.withColumn("label", label)


def facet_values(picker: DataFrame, facets: Sequence[str] = ("gender_identity", "hrt_category", "state")) -> DataFrame:
    """Distinct (facet, value) pairs offered as picker filters; NULL kept as a value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in facets
    ])).alias("p")
    return picker.select(pairs).select("p.facet", "p.value").distinct()


def requested_tokens(questions: DataFrame) -> DataFrame:
    return questions.where(F.col("patient_token").isNotNull()).select("patient_token").distinct()


def lookup_context(questions: DataFrame, mart: DataFrame, profile: str = "module", word_lists=None) -> DataFrame:
    """Redacted context paragraph per requested token, or a fixed text when unknown.

    Of several mart rows for a token, the paragraph first in binary order
    (NULLs last) is used.
    """
    tokens = requested_tokens(questions)
    per_token = mart.join(tokens, on="patient_token", how="left_semi").groupBy("patient_token").agg(
        F.min("rag_context_text").alias("_text"), F.count(F.lit(1)).alias("_rows")
    )
    joined = tokens.join(per_token, on="patient_token", how="left")
    found = F.coalesce(F.col("_rows") > 0, F.lit(False))
    staged = pii.redact_text(joined, "_text", profile, word_lists, out_col="_redacted")
    return staged.select(
        "patient_token",
        found.alias("found"),
        F.when(found, F.col("_redacted")).otherwise(F.lit(NO_CONTEXT)).alias("context"),
    )


SUMMARY_COLUMNS = [
    "patient_token", "gender_identity", "hrt_category", "hrt_regimen", "age_years", "age_band", "state",
    "policy_status", "subscription_status", "plan_type", "mrr", "tenure_months", "completed_90d",
    "no_shows_90d", "latest_lab_date",
]


def patient_summary(questions: DataFrame, mart: DataFrame) -> DataFrame:
    """Fourteen mart attributes per requested token that the mart knows.

    Of several rows, the one first by paragraph then policy status (binary
    order, NULLs last) is taken; missing visit counts show as 0.
    """
    rest = [c for c in SUMMARY_COLUMNS if c != "patient_token"]
    order = F.struct(
        F.col("rag_context_text").isNull().alias("_t0"), F.col("rag_context_text").alias("_t1"),
        F.col("policy_status").isNull().alias("_p0"), F.col("policy_status").alias("_p1"),
        *[F.col(c) for c in rest if c != "policy_status"],
        F.col("policy_status"),
    )
    tokens = requested_tokens(questions)
    picked = (
        mart.join(tokens, on="patient_token", how="left_semi")
        .groupBy("patient_token")
        .agg(F.min(order).alias("_row"))
    )
    return picked.select(
        "patient_token",
        *[
            (F.coalesce(F.col(f"_row.{c}"), F.lit(0).cast("long")) if c in ("completed_90d", "no_shows_90d")
             else F.col(f"_row.{c}")).alias(c)
            for c in rest
        ],
    )


# A patient's results are dealt over so many tasks, as one account holds a large share of all.
PARTS = 16


def newest_results(silver_labs: DataFrame, patients: DataFrame, n: int) -> DataFrame:
    """Cleaned results of ``patients``, at least the newest ``n`` of each and at most ``n`` a part.

    Patients and results meet by patient and part, and each part is cut to ``n`` where they met, so no
    task holds more than a sixteenth of an account, and what goes on is small.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    asked = patients.select("patient_id_raw").distinct().select("patient_id_raw", parts)
    dealt = silver_labs.withColumn("part", F.pmod(F.hash("lab_id"), F.lit(PARTS))).join(asked, ["patient_id_raw", "part"], "left_semi")
    newest = Window.partitionBy("patient_id_raw", "part").orderBy(
        F.col("lab_date").desc(), F.col("test_name").asc(), F.col("lab_id").desc(), F.col("result_value").desc())
    return dealt.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= n).drop("_place", "part")


def lab_history(questions: DataFrame, fact_labs: DataFrame, n: int = 20) -> DataFrame:
    """Newest ``n`` results per requested token: date desc, test asc, lab id desc, value desc.

    ``row_number() <= n`` becomes a window group limit: each input partition
    keeps at most ``n`` rows per token before the shuffle, so a token with a
    very large history never moves more than ``n`` rows per partition.
    """
    wanted = fact_labs.join(requested_tokens(questions), on="patient_token", how="left_semi")
    w = Window.partitionBy("patient_token").orderBy(
        F.col("lab_date").desc(), F.col("test_name").asc(), F.col("lab_id").desc(), F.col("result_value").desc()
    )
    ranked = wanted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "patient_token", F.col("rank").cast("int").alias("rank"), "test_name", "result_value", "unit", "flag",
        "is_in_therapeutic_target", "therapeutic_target_low", "therapeutic_target_high", "lab_date",
    )


def latest_lab_panel(history: DataFrame) -> DataFrame:
    """Newest result per token and test within a lab history, with a display line."""
    cols = ["result_value", "unit", "flag", "lab_date", "is_in_therapeutic_target",
            "therapeutic_target_low", "therapeutic_target_high"]
    first = history.groupBy("patient_token", "test_name").agg(
        F.min(F.struct("rank", *cols)).alias("_r")
    ).select("patient_token", "test_name", *[F.col(f"_r.{c}").alias(c) for c in cols])
    low, high = F.col("therapeutic_target_low"), F.col("therapeutic_target_high")
    label = F.when(low.isNotNull(), F.when(F.col("is_in_therapeutic_target"), "IN TARGET").otherwise("OUT OF TARGET"))
    one_decimal = F.format_string("%.1f", F.bround(F.col("result_value"), 1))
    target = F.concat(
        F.lit(" ["), label, F.lit(": "),
        F.bround(low, 0).cast("long").cast("string"), F.lit("–"), F.bround(high, 0).cast("long").cast("string"),
        F.lit("]"),
    )
    display = F.concat(
        F.col("test_name"), F.lit(": "), one_decimal, F.lit(" "), F.coalesce(F.col("unit"), F.lit("None")),
        F.lit(" "), F.coalesce(F.col("flag"), F.lit("None")),
        F.when(label.isNotNull(), target).otherwise(F.lit("")),
    )
    return first.select(
        "patient_token", "test_name", "result_value", "unit", "flag", "lab_date",
        label.alias("target_label"), display.alias("display"),
    )


def sample_patient(mart: DataFrame, status: str = "Active", category: str = "Feminising HRT") -> DataFrame:
    """One patient of a cohort: smallest token, then paragraph (NULLs last)."""
    cohort = mart.where((F.col("subscription_status") == status) & (F.col("hrt_category") == category))
    return (
        cohort.select("patient_token", "rag_context_text")
        .orderBy(F.col("patient_token").asc(), F.col("rag_context_text").asc_nulls_last())
        .limit(1)
    )
