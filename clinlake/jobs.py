"""Runnable jobs: each takes a Spark session and a source folder.

A source folder holds one Parquet file (or folder) per source table, named
``<table>.parquet``.  Jobs that persist a table write it under the warehouse
root (``root=``, else a sub-folder of the session's ``spark.checkpoint.dir``)
and return the stored table; the others return a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.config import LOOKBACK_DAYS, as_date
from clinlake.operators import entity_tagger, quality, synthetic, upsert
from clinlake.operators.write_checks import WriteChecks
from clinlake.plans import audit, checks, gold, lab_review, privacy, refresh, reports, retrieval, serving
from clinlake.plans import silver as S
from clinlake.plans.backfill import overdue_trend_backfill as _overdue_backfill
from clinlake.plans.pipeline import LAYER_OF, Pipeline
from clinlake.sources.io import publish_table, publish_view, read_table, source_path, warehouse_root, write_table
from clinlake.sources.schemas import RAW_EVENT_TABLES
from clinlake.streaming import deliveries


def _p(spark, sf_dir, as_of=None, loaded_at=None) -> Pipeline:
    return Pipeline(spark, sf_dir, as_of, loaded_at)


# -- layer tables ----------------------------------------------------------------

def _layer(name: str, layer: str):
    def job(spark: SparkSession, sf_dir: str, as_of=None, loaded_at=None, root=None) -> DataFrame:
        df = getattr(_p(spark, sf_dir, as_of, loaded_at), name)()
        return write_table(df, layer, name, root)
    job.__name__ = name
    job.__doc__ = f"Build the {layer} table {name} from the sources and write it."
    return job


bronze_patients = _layer("bronze_patients", "bronze")
bronze_subscriptions = _layer("bronze_subscriptions", "bronze")
bronze_lab_results = _layer("bronze_lab_results", "bronze")
bronze_clinical_visits = _layer("bronze_clinical_visits", "bronze")
dim_patient = _layer("dim_patient", "gold")
dim_state_policy = _layer("dim_state_policy", "gold")
fact_lab_results = _layer("fact_lab_results", "gold")
fact_visits = _layer("fact_visits", "gold")
patient_context = _layer("patient_context", "mart")


def silver_patients(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    return _p(spark, sf_dir, as_of, loaded_at).silver_patients()


def silver_subscriptions(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    return _p(spark, sf_dir, as_of, loaded_at).silver_subscriptions()


def silver_lab_results(spark, sf_dir, loaded_at=None, ranges=S.LAB_RANGES) -> DataFrame:
    """Cleaned lab results; ``ranges`` maps a test to its reference range and target (four bounds, None for none)."""
    return S.silver_lab_results(_p(spark, sf_dir, None, loaded_at).bronze_lab_results(), loaded_at, ranges)


def silver_clinical_visits(spark, sf_dir, loaded_at=None) -> DataFrame:
    return _p(spark, sf_dir, None, loaded_at).silver_clinical_visits()


def rejected_lab_rows(spark, sf_dir, root=None) -> DataFrame:
    """Quarantine table of the raw lab rows silver drops, with the reason."""
    return write_table(S.rejected_lab_rows(read_table(spark, sf_dir, "lab_results")), "quarantine",
                       "rejected_lab_rows", root)


def tokenize_patient_ids(spark, sf_dir) -> DataFrame:
    return audit.tokenize_patient_ids({t: read_table(spark, sf_dir, t) for t in RAW_EVENT_TABLES})


def latest_lab_per_test(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    return _p(spark, sf_dir, as_of, loaded_at).latest_lab_per_test()


def lab_summaries(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    return _p(spark, sf_dir, as_of, loaded_at).lab_summaries()


def recent_visits(spark, sf_dir, as_of=None, days: int = LOOKBACK_DAYS) -> DataFrame:
    return _p(spark, sf_dir, as_of).recent_visits(days)


def current_policy_lookup(spark, sf_dir, as_of=None) -> DataFrame:
    p = _p(spark, sf_dir, as_of)
    return audit.current_policy_lookup(p.silver_patients(), p.dim_state_policy())


# -- build, load and checks -------------------------------------------------------

def load_raw_sources(spark, sf_dir, root=None) -> DataFrame:
    """Replace the four raw tables from their files and reconcile the row counts."""
    parts = []
    for name in RAW_EVENT_TABLES:
        src = read_table(spark, sf_dir, name)
        loaded = write_table(src, "raw", name, root)
        source_rows = src.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("table_name", F.lit(name))
        loaded_rows = loaded.agg(F.count(F.lit(1)).alias("loaded_rows")).withColumn("table_name", F.lit(name))
        parts.append(source_rows.join(loaded_rows, on="table_name").select("table_name", "source_rows", "loaded_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    status = F.when(F.col("source_rows") == F.col("loaded_rows"), "Match").otherwise("MISMATCH")
    return out.withColumn("status", status)


def _write_layers(spark, sf_dir, as_of, loaded_at, root) -> tuple[dict[str, DataFrame], Pipeline, dict[str, DataFrame]]:
    """Write the raw tables, then every layer from them, counting check failures on the way."""
    names = (*RAW_EVENT_TABLES, "state_policy")
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        stored = pool.map(lambda n: write_table(read_table(spark, sf_dir, n), "raw", n, root), names)
        raw = dict(zip(names, stored))
    p = Pipeline(spark, sf_dir, as_of, loaded_at, root=warehouse_root(spark, root), sources=raw, checks=WriteChecks(checks.ALL_RULES))
    return raw, p, p.build_all()


def daily_build(spark, sf_dir, as_of=None, loaded_at=None, root=None) -> DataFrame:
    """Full rebuild: raw load, every layer written whole, report views, then the checks.

    Every table is overwritten from the sources, so the result never depends
    on an earlier or interrupted run.  Returns ``(layer, table_name,
    row_count)`` for each written table; the check results are registered as
    the view ``quality_report``.
    """
    raw, p, tables = _write_layers(spark, sf_dir, as_of, loaded_at, root)
    publish_view(reports.clinical_dashboard(p.dim_patient(), p.fact_lab_results(), p.as_of), "clinical_dashboard")
    publish_view(reports.lab_trends(p.fact_lab_results()), "lab_trends")
    publish_view(reports.subscription_health(p.dim_patient()), "subscription_health")
    publish_view(write_table(checks.stored_report(p), "checks", "quality_report", root), "quality_report")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, df in [
            *[("raw", n, d) for n, d in raw.items()],
            *[(LAYER_OF[n], n, d) for n, d in tables.items()],
        ]
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_reports(spark, sf_dir, as_of=None, loaded_at=None, root=None) -> DataFrame:
    """Store the three business reports as tables of the catalogue; return how many rows each holds.

    Any later session on the same catalogue reads them by name.  Each report has its own files, so
    one can be shared without the others.
    """
    p = _p(spark, sf_dir, as_of, loaded_at)
    parts = [
        publish_table(report, name, root).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, report in (
            ("clinical_dashboard", reports.clinical_dashboard(p.dim_patient(), p.fact_lab_results(), p.as_of)),
            ("lab_trends", reports.lab_trends(p.fact_lab_results())),
            ("subscription_health", reports.subscription_health(p.dim_patient())),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rerun_daily_build(spark, sf_dir, as_of=None, loaded_at=None, root=None) -> DataFrame:
    """Run the daily build again: every table is overwritten, so a restart equals a clean run."""
    return daily_build(spark, sf_dir, as_of, loaded_at, root)


def quality_checks_bronze(spark, sf_dir, loaded_at=None) -> DataFrame:
    return checks.quality_checks(_p(spark, sf_dir, None, loaded_at), checks.BRONZE_RULES)


def quality_checks_silver(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    return checks.quality_checks(_p(spark, sf_dir, as_of, loaded_at), checks.SILVER_RULES)


def quality_checks_gold(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    return checks.quality_checks(_p(spark, sf_dir, as_of, loaded_at), checks.GOLD_RULES)


def quality_report(spark, sf_dir, as_of=None, loaded_at=None, root=None) -> DataFrame:
    """Write every layer and report all declared checks over the stored tables."""
    return checks.stored_report(_write_layers(spark, sf_dir, as_of, loaded_at, root)[1])


def quality_gate(spark, sf_dir, as_of=None, loaded_at=None, root=None) -> DataFrame:
    """Write every layer, then report the failing checks over the stored tables."""
    return quality_report(spark, sf_dir, as_of, loaded_at, root).where(F.col("failures") > 0)


def check_not_null(spark, sf_dir, table: str = "lab_results", column: str = "result_value") -> DataFrame:
    return quality.check_not_null(read_table(spark, sf_dir, table), table, column)


def check_unique(spark, sf_dir, table: str = "lab_results", column: str = "lab_id") -> DataFrame:
    return quality.check_unique(read_table(spark, sf_dir, table), column)


def check_accepted(spark, sf_dir, table: str = "lab_results", column: str = "test_name",
                   values=checks.LAB_TESTS) -> DataFrame:
    return quality.check_accepted(read_table(spark, sf_dir, table), column, values)


ROW_COUNT_TABLES = ("patients", "subscriptions", "lab_results", "clinical_visits", "state_policy",
                    "guideline_pages", "guideline_chunks", "patient_questions", "question_embeddings")


def row_counts(spark, sf_dir) -> DataFrame:
    return audit.row_counts({t: read_table(spark, sf_dir, t) for t in ROW_COUNT_TABLES})


def null_profile(spark, sf_dir) -> DataFrame:
    return audit.null_profile(read_table(spark, sf_dir, "patients"))


def orphan_counts(spark, sf_dir) -> DataFrame:
    children = {t: read_table(spark, sf_dir, t) for t in ("subscriptions", "lab_results", "clinical_visits")}
    return audit.orphan_counts(read_table(spark, sf_dir, "patients"), children)


def duplicate_deliveries(spark, sf_dir) -> DataFrame:
    return audit.duplicate_deliveries({t: read_table(spark, sf_dir, t) for t in RAW_EVENT_TABLES})


# -- reports -----------------------------------------------------------------------

def clinical_dashboard(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    p = _p(spark, sf_dir, as_of, loaded_at)
    return publish_view(reports.clinical_dashboard(p.dim_patient(), p.fact_lab_results(), p.as_of),
                        "clinical_dashboard")


def lab_trends(spark, sf_dir) -> DataFrame:
    return publish_view(reports.lab_trends(_p(spark, sf_dir).fact_lab_results()), "lab_trends")


def lab_trends_approx(spark, sf_dir) -> DataFrame:
    return reports.lab_trends_approx(_p(spark, sf_dir).fact_lab_results())


def subscription_health(spark, sf_dir, as_of=None) -> DataFrame:
    return publish_view(reports.subscription_health(_p(spark, sf_dir, as_of).dim_patient()), "subscription_health")


def churn_by_plan_and_tenure(spark, sf_dir, as_of=None, dims=("plan_type", "tenure_cohort")) -> DataFrame:
    """Churn rate and revenue of subscriptions by a choice of groups, whatever their status."""
    return reports.subscription_health(_p(spark, sf_dir, as_of).dim_patient(), dims).drop("arr_projection")


def retention_curve(spark, sf_dir, as_of=None) -> DataFrame:
    """Share of each enrolment cohort's subscriptions that reached each observed tenure."""
    return reports.retention_curve(_p(spark, sf_dir, as_of).dim_patient())


def mrr_movements(spark, sf_dir, as_of=None) -> DataFrame:
    """What each plan's monthly recurring revenue opened with, gained, lost and closed with."""
    return reports.mrr_movements(_p(spark, sf_dir, as_of).silver_subscriptions(), as_of)


def provider_dashboard(spark, sf_dir, as_of=None, root=None) -> DataFrame:
    """Write the dashboard of every provider's own patients; each provider's rows lie in a folder of their own."""
    p = _p(spark, sf_dir, as_of)
    visits = upsert.latest_versions(read_table(spark, sf_dir, "clinical_visits"), "visit_id", "received_at")
    rows = reports.provider_dashboard(reports.clinical_dashboard(p.dim_patient(), p.fact_lab_results(), p.as_of), visits)
    # Rebalancing brings a provider's rows together and still splits those of a very large one.
    stored = write_table(rows.hint("rebalance", F.col("provider_id")), "reports", "provider_dashboard", root, folders=["provider_id"])
    # A folder can't be named by an empty text, which comes back as NULL.
    return stored.withColumn("provider_id", F.coalesce("provider_id", F.lit(""))).select(*rows.columns)


def mrr_by_plan(spark, sf_dir) -> DataFrame:
    return reports.mrr_by_plan(read_table(spark, sf_dir, "subscriptions"))


def active_revenue(spark, sf_dir) -> DataFrame:
    return reports.active_revenue(reports.mrr_by_plan(read_table(spark, sf_dir, "subscriptions")))


def lab_flag_distribution(spark, sf_dir) -> DataFrame:
    return reports.lab_flag_distribution(read_table(spark, sf_dir, "lab_results"))


def overdue_patients_by_state(spark, sf_dir, as_of=None) -> DataFrame:
    p = _p(spark, sf_dir, as_of)
    return reports.overdue_patients_by_state(reports.clinical_dashboard(p.dim_patient(), p.fact_lab_results(), p.as_of))


def visit_outcomes_by_provider(spark, sf_dir) -> DataFrame:
    return reports.visit_outcomes_by_provider(_p(spark, sf_dir).fact_visits())


def policy_exposure(spark, sf_dir, as_of=None) -> DataFrame:
    return reports.policy_exposure(_p(spark, sf_dir, as_of).patient_context())


def target_rate_by_tenure(spark, sf_dir, as_of=None) -> DataFrame:
    p = _p(spark, sf_dir, as_of)
    return reports.target_rate_by_tenure(p.fact_lab_results(), p.dim_patient())


def overdue_trend_backfill(spark, sf_dir, start="2024-01-01", end="2024-12-31") -> DataFrame:
    return _overdue_backfill(_p(spark, sf_dir), as_date(start), as_date(end))


# -- serving -----------------------------------------------------------------------

def active_patients(spark, sf_dir, as_of=None, loaded_at=None, n: int = 500) -> DataFrame:
    return serving.active_patients(_p(spark, sf_dir, as_of, loaded_at).patient_context(), n)


def filter_cohort(spark, sf_dir, genders=(), categories=(), states=(), as_of=None) -> DataFrame:
    return serving.filter_cohort(active_patients(spark, sf_dir, as_of), genders, categories, states)


def facet_values(spark, sf_dir, as_of=None) -> DataFrame:
    return serving.facet_values(active_patients(spark, sf_dir, as_of))


def lookup_context(spark, sf_dir, as_of=None, loaded_at=None, profile: str = "module") -> DataFrame:
    mart = _p(spark, sf_dir, as_of, loaded_at).patient_context()
    return serving.lookup_context(read_table(spark, sf_dir, "patient_questions"), mart, profile)


def patient_summary(spark, sf_dir, as_of=None, loaded_at=None) -> DataFrame:
    mart = _p(spark, sf_dir, as_of, loaded_at).patient_context()
    return serving.patient_summary(read_table(spark, sf_dir, "patient_questions"), mart)


def lab_history(spark, sf_dir, n: int = 20) -> DataFrame:
    """Newest ``n`` results of each requested patient."""
    p, questions = _p(spark, sf_dir), read_table(spark, sf_dir, "patient_questions")
    asked = p.dim_patient().join(serving.requested_tokens(questions), on="patient_token", how="left_semi")
    newest = serving.newest_results(p.silver_lab_results(), asked, n)
    return serving.lab_history(questions, gold.fact_lab_results(newest, asked), n)


def latest_lab_panel(spark, sf_dir, n: int = 20) -> DataFrame:
    return serving.latest_lab_panel(lab_history(spark, sf_dir, n))


def sample_patient(spark, sf_dir, status: str = "Active", category: str = "Feminising HRT",
                   as_of=None, loaded_at=None) -> DataFrame:
    return serving.sample_patient(_p(spark, sf_dir, as_of, loaded_at).patient_context(), status, category)


# -- deliveries ----------------------------------------------------------------------

def _current_table(sf_dir: str, source: str) -> str:
    """Name of the stored current table fed by one source folder."""
    return f"{source}_{hashlib.sha256(sf_dir.encode()).hexdigest()[:16]}"


def merge_lab_deliveries(spark, sf_dir, root=None) -> DataFrame:
    """Merge the lab deliveries into the stored current-lab table (latest received per lab_id)."""
    return upsert.merge_into(read_table(spark, sf_dir, "lab_results"), "current",
                             _current_table(sf_dir, "lab_results"), key="lab_id", version="received_at", root=root)


def merge_visit_deliveries(spark, sf_dir, root=None) -> DataFrame:
    """Merge the visit deliveries into the stored current-visit table (latest received per visit_id)."""
    return upsert.merge_into(read_table(spark, sf_dir, "clinical_visits"), "current",
                             _current_table(sf_dir, "clinical_visits"), key="visit_id", version="received_at",
                             root=root)


def lab_result_versions(spark, sf_dir, root=None) -> DataFrame:
    """Write and return the history table of every value that each lab result has had."""
    return write_table(lab_review.lab_result_versions(read_table(spark, sf_dir, "lab_results")), "history", "lab_result_versions", root)


def answers_to_review(spark, sf_dir, root=None) -> DataFrame:
    """Write and return the questions asked before their patient's latest lab results came in or were corrected."""
    review = lab_review.answers_to_review(read_table(spark, sf_dir, "patient_questions"), read_table(spark, sf_dir, "lab_results"))
    return write_table(review, "serving", "answers_to_review", root)


def titration_worklist(spark, sf_dir, as_of=None, targets=lab_review.TARGETS) -> DataFrame:
    """Patients whose latest hormone result misses the target of their own therapy."""
    latest = upsert.latest_versions(read_table(spark, sf_dir, "lab_results"), "lab_id", "received_at")
    return lab_review.titration_worklist(S.silver_lab_results(latest), _p(spark, sf_dir, as_of).silver_patients(), as_of, targets)


def visits_under_policy(spark, sf_dir) -> DataFrame:
    """Visits and no-shows by quarter, state and the policy in force on the day of the visit."""
    visits = upsert.latest_versions(read_table(spark, sf_dir, "clinical_visits"), "visit_id", "received_at")
    return reports.visits_under_policy(visits, current_policy_lookup(spark, sf_dir), _p(spark, sf_dir).dim_state_policy())


def refresh_patient_context(spark, sf_dir, as_of=None, since="2024-12-01", until="2025-01-01", loaded_at=None, root=None) -> DataFrame:
    """Carry the stored mart on by the deliveries received from ``since`` to ``until``; return the new paragraphs."""
    return refresh.refresh_patient_context(spark, sf_dir, as_date(as_of), since, until, loaded_at, root)


# -- text, redaction and retrieval -------------------------------------------------------

def detect_pii(spark, sf_dir, profile: str = "module", word_lists=None) -> DataFrame:
    return privacy.detect_pii(read_table(spark, sf_dir, "patient_questions"), profile, word_lists)


def detect_pii_model(spark, sf_dir) -> DataFrame:
    """Person, place, group and date spans of every question, by a model learnt from the marked questions."""
    return entity_tagger.detect_entities(read_table(spark, sf_dir, "patient_questions"), read_table(spark, sf_dir, "annotated_questions"),
                                         read_table(spark, sf_dir, "guideline_pages"))


def drop_allowed_spans(spark, sf_dir, profile: str = "module", word_lists=None) -> DataFrame:
    return privacy.drop_allowed_spans(detect_pii(spark, sf_dir, profile, word_lists), profile)


def redact_text(spark, sf_dir, profile: str = "module", word_lists=None) -> DataFrame:
    return privacy.redact_questions(read_table(spark, sf_dir, "patient_questions"), profile, word_lists)


def context_export(spark, sf_dir, as_of=None, loaded_at=None, root=None) -> DataFrame:
    mart = _p(spark, sf_dir, as_of, loaded_at).patient_context()
    return write_table(privacy.context_export(mart), "export", "patient_context_export", root)


def reidentification_risk(spark, sf_dir, as_of=None) -> DataFrame:
    """How many patients of the export could be singled out by each combination of its attributes."""
    return privacy.reidentification_risk(_p(spark, sf_dir, as_of).patient_context())


def chunk_pages(spark, sf_dir, root=None) -> DataFrame:
    chunks = retrieval.chunk_pages(read_table(spark, sf_dir, "guideline_pages"))
    return write_table(chunks, "corpus", "guideline_chunk_text", root)


def embed_chunks(spark, sf_dir, make_encoder=None) -> DataFrame:
    """Chunk every page and attach one vector per chunk (default: hashed word counts)."""
    chunks = retrieval.with_chunk_ids(retrieval.chunk_pages(read_table(spark, sf_dir, "guideline_pages")))
    return retrieval.embed(chunks, make_encoder=make_encoder)


def embed_questions(spark, sf_dir, make_encoder=None) -> DataFrame:
    return retrieval.embed_questions(read_table(spark, sf_dir, "patient_questions"), make_encoder)


def corpus_refresh(spark, sf_dir, make_encoder=None, root=None) -> DataFrame:
    """Chunk and embed every page, replace the stored collection, report its size."""
    stored = write_table(embed_chunks(spark, sf_dir, make_encoder), "corpus", "guideline_chunks", root)
    return stored.agg(
        F.count(F.lit(1)).alias("chunk_count"),
        F.count_distinct("doc_id", "page").alias("pages"),
        F.count_distinct("doc_id").alias("documents"),
    )


def nearest_passages(spark, sf_dir, k: int = 4) -> DataFrame:
    return retrieval.nearest_passages(read_table(spark, sf_dir, "question_embeddings"),
                                      read_table(spark, sf_dir, "guideline_chunks"), k)


def approx_nearest_passages(spark, sf_dir, k: int = 4) -> DataFrame:
    return retrieval.approx_nearest_passages(read_table(spark, sf_dir, "question_embeddings"),
                                             read_table(spark, sf_dir, "guideline_chunks"), k)


def query_audit_trail(spark, sf_dir, k: int = 4, root=None) -> DataFrame:
    """Write and return what each question's prompt was given and what was removed from it."""
    trail = audit.query_audit_trail(read_table(spark, sf_dir, "patient_questions"), _p(spark, sf_dir).silver_patients(), nearest_passages(spark, sf_dir, k))
    return write_table(trail, "audit", "query_audit_trail", root)


def format_passages(spark, sf_dir, k: int = 4) -> DataFrame:
    chunks = read_table(spark, sf_dir, "guideline_chunks")
    return retrieval.format_passages(nearest_passages(spark, sf_dir, k), chunks)


def assemble_prompts(spark, sf_dir, template: str = retrieval.DEFAULT_TEMPLATE, as_of=None, loaded_at=None,
                     profile: str = "module") -> DataFrame:
    mart = _p(spark, sf_dir, as_of, loaded_at).patient_context()
    return retrieval.assemble_prompts(
        read_table(spark, sf_dir, "patient_questions"), read_table(spark, sf_dir, "question_embeddings"),
        read_table(spark, sf_dir, "guideline_chunks"), mart, template, profile=profile,
    )


def prompt_batch(spark, sf_dir, template: str = retrieval.DEFAULT_TEMPLATE, as_of=None, loaded_at=None,
                 root=None) -> DataFrame:
    """Build the mart, then write the prompt table for every question."""
    mart = write_table(_p(spark, sf_dir, as_of, loaded_at).patient_context(), "mart", "patient_context", root)
    prompts = retrieval.assemble_prompts(
        read_table(spark, sf_dir, "patient_questions"), read_table(spark, sf_dir, "question_embeddings"),
        read_table(spark, sf_dir, "guideline_chunks"), mart, template,
    )
    return write_table(prompts, "serving", "prompts", root)


# -- streaming -----------------------------------------------------------------------------

def _stream(job_name):
    def job(spark, sf_dir, root=None, max_files_per_trigger=None, **params) -> DataFrame:
        source = "clinical_visits" if "visit" in job_name else "lab_results"
        run = getattr(deliveries, job_name)
        # One file, a folder of part files, and later deliveries beside them.
        return run(spark, source_path(sf_dir, f"{source}*"), root=root, max_files_per_trigger=max_files_per_trigger, **params)
    job.__name__ = job_name
    job.__doc__ = f"Run the streaming job {job_name} over the delivery files of a source folder until caught up."
    return job


stream_lab_ingest = _stream("stream_lab_ingest")
stream_visit_ingest = _stream("stream_visit_ingest")
stream_latest_labs = _stream("stream_latest_labs")
stream_recent_visit_counts = _stream("stream_recent_visit_counts")
stream_lab_arrivals = _stream("stream_lab_arrivals")


# -- synthetic data ------------------------------------------------------------------------

def _synthetic_patients(spark, sf_dir, scale: float = 1.0, seed: int = 42):
    """Synthetic patients, as many as the source patients table holds (times ``scale``)."""
    source = read_table(spark, sf_dir, "patients")
    return synthetic.generate_patients(source, int(source.count() * scale), seed)


def generate_patients(spark, sf_dir, scale: float = 1.0, seed: int = 42) -> DataFrame:
    """Synthetic patients with the source table's size and frequencies."""
    return _synthetic_patients(spark, sf_dir, scale, seed).select(*synthetic.PATIENT_COLUMNS)


def generate_subscriptions(spark, sf_dir, scale: float = 1.0, seed: int = 42) -> DataFrame:
    """One synthetic subscription per synthetic patient; only cancellations end."""
    return synthetic.generate_subscriptions(_synthetic_patients(spark, sf_dir, scale, seed), read_table(spark, sf_dir, "subscriptions"), seed)


def generate_labs(spark, sf_dir, scale: float = 1.0, seed: int = 42) -> DataFrame:
    """Synthetic lab panels every 91 days for each synthetic patient."""
    return synthetic.generate_labs(_synthetic_patients(spark, sf_dir, scale, seed), read_table(spark, sf_dir, "lab_results"),
                                   read_table(spark, sf_dir, "patients"), seed)


def generate_visits(spark, sf_dir, scale: float = 1.0, seed: int = 42) -> DataFrame:
    """Synthetic clinical visits for each synthetic patient."""
    return synthetic.generate_visits(_synthetic_patients(spark, sf_dir, scale, seed), read_table(spark, sf_dir, "clinical_visits"), seed)
