"""Upkeep of the stored patient mart between full builds.

The mart at a moment is what a full build makes of all deliveries received before it.  Beside it
lie two small tables from which it can be carried on: the newest result of each patient and test,
and each patient's visit counts.  Both can be merged with those of later deliveries alone, because
the newest of two newest results is the newest of all, and counts add up.

So a refresh reads the new deliveries, finds the patients they belong to, and renders only those
patients again.  All other rows are copied as they are.  Rows are told apart by when they were
received, so late deliveries and corrections count whatever their date.

Patients, subscriptions and policies come with the full loads.  A stored mart belongs to the files of
those tables that it was made from; with others, the next refresh begins with a full build.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.config import as_timestamp
from clinlake.plans import mart as M
from clinlake.plans.pipeline import Pipeline
from clinlake.sources.io import read_table, stored_or_none, write_table

LAYER = "refresh"
PATIENT = "patient_id_raw"
STATE = ("latest_labs", "visit_counts", "patient_context")
EVENTS = ("lab_results", "clinical_visits")
LOADED = ("patients", "subscriptions", "state_policy")


def _source_mark(spark: SparkSession, sf_dir: str, as_of) -> str:
    """A digest of the folder, the report date and the files of the tables that come with full loads.

    Reads no column of them, only what Spark knows of the files.
    """
    marks = [f"{sf_dir.rstrip('/')} {as_of}"]
    for table in LOADED:
        files = read_table(spark, sf_dir, table).select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        marks.append(str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]))
    return hashlib.sha256(" ".join(marks).encode()).hexdigest()[:16]


def _name(table: str, mark: str, moment) -> str:
    return f"{table}_{mark}_{as_timestamp(moment):%Y%m%dT%H%M%S%f}"


def _pipeline(spark: SparkSession, sf_dir: str, as_of, loaded_at, received) -> Pipeline:
    """A build over the deliveries whose receipt time passes ``received``, and all of the other tables."""
    events = {name: read_table(spark, sf_dir, name).where(received(F.col("received_at"))) for name in EVENTS}
    return Pipeline(spark, sf_dir, as_of, loaded_at, sources=events)


def _render(p: Pipeline, dim: DataFrame, latest: DataFrame, visits: DataFrame) -> DataFrame:
    return M.patient_context(dim, M.lab_summaries(latest), visits, p.current_policies(), p.loaded_at)


def stored_mart(spark: SparkSession, sf_dir: str, as_of, moment, loaded_at=None, root: str | None = None) -> dict[str, DataFrame]:
    """The stored mart at ``moment`` with its two state tables, built in full if any is missing."""
    mark = _source_mark(spark, sf_dir, as_of)
    names = {table: _name(table, mark, moment) for table in STATE}
    found = {table: stored_or_none(spark, LAYER, name, root) for table, name in names.items()}
    if all(df is not None for df in found.values()):
        return found
    p = _pipeline(spark, sf_dir, as_of, loaded_at, lambda received: received < F.lit(as_timestamp(moment)))
    latest = write_table(p.latest_lab_per_test(), LAYER, names["latest_labs"], root)
    visits = write_table(p.recent_visits(), LAYER, names["visit_counts"], root)
    mart = write_table(_render(p, p.dim_patient(), latest, visits), LAYER, names["patient_context"], root)
    return {"latest_labs": latest, "visit_counts": visits, "patient_context": mart}


def refresh_patient_context(spark: SparkSession, sf_dir: str, as_of, since, until, loaded_at=None,
                            root: str | None = None) -> DataFrame:
    """Carry the stored mart from ``since`` to ``until``; return the paragraphs that are new.

    The result has one row for each distinct token and paragraph that the mart had not at ``since``.
    """
    since, until = as_timestamp(since), as_timestamp(until)
    if until < since:
        raise ValueError(f"the refresh ends ({until}) before it begins ({since})")
    old, mark = stored_mart(spark, sf_dir, as_of, since, loaded_at, root), _source_mark(spark, sf_dir, as_of)
    if since == until:
        return old["patient_context"].select("patient_token", "rag_context_text").limit(0)
    fresh = _pipeline(spark, sf_dir, as_of, loaded_at, lambda received: (received >= F.lit(since)) & (received < F.lit(until)))
    labs, visits = fresh.latest_lab_per_test(), fresh.recent_visits()
    touched = write_table(labs.select(PATIENT).union(visits.select(PATIENT)).distinct(), LAYER,
                          _name("touched_patients", mark, until), root)

    def of_touched(df: DataFrame) -> DataFrame:
        return df.join(touched, PATIENT, "left_semi")

    def carried_on(table: str, renewed: DataFrame) -> DataFrame:
        """Rows of other patients as they were, with the renewed rows of the touched ones."""
        kept = old[table].join(touched, PATIENT, "left_anti")
        return write_table(kept.unionByName(renewed.select(*kept.columns)), LAYER, _name(table, mark, until), root)

    latest = carried_on("latest_labs", M.latest_lab_per_test(of_touched(old["latest_labs"]).unionByName(labs)))
    counts = carried_on("visit_counts", of_touched(old["visit_counts"]).unionByName(visits).groupBy(PATIENT).agg(
        F.sum("completed_90d").alias("completed_90d"), F.sum("no_shows_90d").alias("no_shows_90d")))
    renewed = _render(fresh, of_touched(fresh.dim_patient()), of_touched(latest), of_touched(counts))
    mart = carried_on("patient_context", renewed)
    shown = ("patient_token", "rag_context_text")
    return of_touched(mart).select(*shown).subtract(of_touched(old["patient_context"]).select(*shown))
