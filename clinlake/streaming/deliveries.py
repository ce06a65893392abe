"""Structured Streaming jobs over webhook deliveries of labs and visits.

Deliveries are read with the file stream source.  Each job's sink is a
``foreachBatch`` function that is idempotent per batch id, and progress is
kept in a checkpoint folder beside the stored tables, so a stop at any
point followed by a restart neither loses nor doubles rows:

* append-style sinks write each micro-batch into its own ``batch_id``
  partition with dynamic partition overwrite, so a replayed batch replaces
  exactly what its first attempt wrote;
* state-style sinks merge the batch into a stored keep-latest table, which
  gives the same table however often a batch is merged; only the hash
  buckets the batch touches are read and rewritten, and the job's result is
  an aggregate view over that state table.

No watermark is used: the contracts keep late rows whatever their age.
Exact copies are recognised against earlier batches by an anti join that
reads only the stored partitions of the batch's delivery months.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.config import LOOKBACK_DAYS, as_date
from clinlake.functions import latest_by
from clinlake.functions.scalar import utc_date, utc_midnight_micros
from clinlake.operators.upsert import merge_into, stored_current
from clinlake.plans.silver import usable_lab_value
from clinlake.sources.io import table_path, warehouse_root
from clinlake.sources.schemas import SOURCES


def delivery_stream(spark: SparkSession, folder: str, source: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivery files of ``source`` (declared schema) from ``folder``."""
    reader = spark.readStream.schema(SOURCES[source])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_home(spark: SparkSession, job: str, folder: str, glob: str | None, root: str | None) -> str:
    """Folder of one job's stored tables and checkpoint, keyed by its input."""
    digest = hashlib.sha256(f"{folder}|{glob}".encode()).hexdigest()[:16]
    return table_path(spark, "streams", f"{job}/{digest}", root)


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available now, resuming from the checkpoint, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch_partition(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None before the first batch has written it."""
    try:
        df = spark.read.parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException:
        return None


# -- de-duplicating ingest ------------------------------------------------------------

def dedup_ingest_sink(path: str, columns: list[str]):
    """foreachBatch sink appending only deliveries not already stored.

    A delivery is identified by its whole row (rows equal in id and
    delivery time are identical, and a NULL-id row counts once per distinct
    row).  Stored rows are partitioned by delivery month and batch id; the
    anti join reads only earlier batches' partitions of the batch's months
    (a list bounded by the calendar, not by the data).
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.trunc(utc_date(F.col("received_at")), "month")
        fresh = batch.select(*columns).dropDuplicates().withColumn("arrival_month", month)
        months = [r[0] for r in fresh.select("arrival_month").distinct().collect()]
        stored = _stored(spark, path)
        if stored is not None and months:
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("arrival_month").isin(*months))
            cond = [fresh[c].eqNullSafe(earlier[c]) for c in columns]
            cond.append(fresh["arrival_month"] == earlier["arrival_month"])
            fresh = fresh.join(earlier, on=cond, how="left_anti")
        _write_batch_partition(fresh.withColumn("batch_id", F.lit(batch_id)), path, ["arrival_month", "batch_id"])

    return sink


def _ingest(spark, folder, source, job, glob, root, max_files) -> DataFrame:
    home = stream_home(spark, job, folder, glob, root)
    columns = [f.name for f in SOURCES[source].fields]
    run_until_caught_up(
        delivery_stream(spark, folder, source, glob, max_files),
        dedup_ingest_sink(f"{home}/table", columns),
        f"{home}/checkpoint",
    )
    return spark.read.parquet(f"{home}/table").select(*columns)


def stream_lab_ingest(spark: SparkSession, folder: str, glob: str | None = None, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze lab deliveries: each distinct delivery once, late ones included."""
    return _ingest(spark, folder, "lab_results", "stream_lab_ingest", glob, root, max_files_per_trigger)


def stream_visit_ingest(spark: SparkSession, folder: str, glob: str | None = None, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze visit deliveries: each distinct delivery once, later status changes kept."""
    return _ingest(spark, folder, "clinical_visits", "stream_visit_ingest", glob, root, max_files_per_trigger)


# -- keep-latest state ------------------------------------------------------------------

def _state_job(spark, folder, source, job, key, glob, root, max_files, derive, prefilter=None) -> DataFrame:
    """Merge every batch into the stored keep-latest state table; the result is a view over it.

    Each micro-batch reads and rewrites only the state buckets its keys fall
    in, so its cost follows the batch.  The derived result (an aggregate over
    the current versions, with a map-side partial step) is computed when
    read, instead of being rewritten whole after every batch.
    """
    home = stream_home(spark, job, folder, glob, root)
    layer = f"streams/{job}/{home.rsplit('/', 1)[-1]}"
    base = warehouse_root(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if prefilter is not None:
            batch = batch.where(prefilter)
        merge_into(batch, layer, "current", key=key, version="received_at", root=base)

    run_until_caught_up(delivery_stream(spark, folder, source, glob, max_files), sink, f"{home}/checkpoint")
    return derive(stored_current(spark, layer, "current", SOURCES[source], base))


def latest_valid_labs(current: DataFrame) -> DataFrame:
    """Per (patient_id, test_name): the newest usable current result (date, then lab_id)."""
    usable = current.where(
        F.col("lab_id").isNotNull() & F.col("patient_id").isNotNull() & usable_lab_value(F.col("result_value"))
    )
    picked = latest_by(usable, ["patient_id", "test_name"], ["date", "lab_id"],
                       ["result_value", "unit", "flag", "received_at"])
    return picked.select("patient_id", "test_name", "lab_id", "date", "result_value", "unit", "flag", "received_at")


def stream_latest_labs(spark: SparkSession, folder: str, glob: str | None = None, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest valid result per patient and test, corrections applied, from the lab delivery stream."""
    return _state_job(spark, folder, "lab_results", "stream_latest_labs", "lab_id", glob, root,
                      max_files_per_trigger, latest_valid_labs)


def visit_counts(as_of=None, days: int = LOOKBACK_DAYS):
    cutoff = F.date_sub(F.lit(as_date(as_of)), days)

    def derive(current: DataFrame) -> DataFrame:
        recent = F.col("date") >= cutoff
        return current.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
            F.count_if((F.col("status") == "Completed") & recent).alias("completed_90d"),
            F.count_if((F.col("status") == "No-Show") & recent).alias("no_shows_90d"),
        )

    return derive


def stream_recent_visit_counts(spark: SparkSession, folder: str, glob: str | None = None, root: str | None = None,
                               as_of=None, days: int = LOOKBACK_DAYS,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """90-day completed and no-show counts per patient over the current version of each visit."""
    return _state_job(spark, folder, "clinical_visits", "stream_recent_visit_counts", "visit_id", glob, root,
                      max_files_per_trigger, visit_counts(as_of, days),
                      prefilter=F.col("visit_id").isNotNull() & F.col("patient_id").isNotNull())


# -- arrival counts ---------------------------------------------------------------------

LATE_AFTER_DAYS = 30


def stream_lab_arrivals(spark: SparkSession, folder: str, glob: str | None = None, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries, distinct labs and late deliveries per arrival day and test.

    Each batch stores its partial counts and its distinct (day, test, lab)
    triples in its own batch partition; the result sums the counts and
    counts the distinct triples across batches.
    """
    home = stream_home(spark, "stream_lab_arrivals", folder, glob, root)
    late = (F.unix_micros(F.col("received_at")) - utc_midnight_micros(F.col("date"))) >= F.lit(
        LATE_AFTER_DAYS * 86_400_000_000
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_date(F.col("received_at")).alias("arrival_day"), "test_name", "lab_id", F.coalesce(late, F.lit(False)).alias("late")
        )
        counts = rows.groupBy("arrival_day", "test_name").agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("late")).alias("late")
        )
        labs = rows.where(F.col("lab_id").isNotNull()).select("arrival_day", "test_name", "lab_id").distinct()
        _write_batch_partition(counts.withColumn("batch_id", F.lit(batch_id)), f"{home}/counts", ["batch_id"])
        _write_batch_partition(labs.withColumn("batch_id", F.lit(batch_id)), f"{home}/labs", ["batch_id"])

    run_until_caught_up(delivery_stream(spark, folder, "lab_results", glob, max_files_per_trigger), sink,
                        f"{home}/checkpoint")
    counts = spark.read.parquet(f"{home}/counts").groupBy("arrival_day", "test_name").agg(
        F.sum("deliveries").cast("long").alias("deliveries"), F.sum("late").cast("long").alias("late")
    )
    labs = spark.read.parquet(f"{home}/labs").groupBy("arrival_day", "test_name").agg(
        F.count_distinct("lab_id").alias("distinct_labs")
    )
    joined = counts.join(labs, on=["arrival_day", "test_name"], how="left")
    return joined.select(
        "arrival_day", "test_name", "deliveries",
        F.coalesce(F.col("distinct_labs"), F.lit(0)).cast("long").alias("distinct_labs"), "late",
    )


def batch_lab_arrivals(labs: DataFrame) -> DataFrame:
    """The same counts computed in one batch query (for comparison and backfills)."""
    late = (F.unix_micros(F.col("received_at")) - utc_midnight_micros(F.col("date"))) >= F.lit(
        LATE_AFTER_DAYS * 86_400_000_000
    )
    return labs.groupBy(utc_date(F.col("received_at")).alias("arrival_day"), "test_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("lab_id").alias("distinct_labs"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )
