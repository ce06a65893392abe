"""Keep-latest merges and streaming jobs: batch-split invariance, idempotence and restart."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.operators.upsert import merge_into
from clinlake.sources.io import read_table
from clinlake.streaming import deliveries

from compare import normalise, spark_rows
from conftest import data_dir


def test_merge_ignores_batch_split_and_repeats(spark):
    labs = read_table(spark, data_dir("sf0.01"), "lab_results")
    whole_root = tempfile.mkdtemp(prefix="merge-whole-")
    whole = merge_into(labs, "current", "labs", "lab_id", "received_at", whole_root)
    split_root = tempfile.mkdtemp(prefix="merge-split-")
    late_first = labs.where(F.col("received_at") >= "2025-06-01")
    early = labs.where((F.col("received_at") < "2025-06-01") | F.col("received_at").isNull())
    merge_into(late_first, "current", "labs", "lab_id", "received_at", split_root)
    merge_into(early, "current", "labs", "lab_id", "received_at", split_root)
    again = merge_into(early, "current", "labs", "lab_id", "received_at", split_root)
    assert normalise(spark_rows(again)[1]) == normalise(spark_rows(whole)[1])


def _split_source(spark, name, parts):
    """Copy a source into several delivery files, in reverse received order, for streaming."""
    folder = tempfile.mkdtemp(prefix=f"deliveries-{name}-")
    df = read_table(spark, data_dir("sf0.01"), name)
    bucketed = df.withColumn("_part", F.pmod(F.hash("received_at"), F.lit(parts)))
    for i in range(parts):
        bucketed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{parts - i:02d}"))
    return folder


def test_stream_ingest_restart_equals_batch(spark):
    folder = _split_source(spark, "lab_results", 3)
    root = tempfile.mkdtemp(prefix="stream-root-")
    files = [os.path.join(folder, d) for d in sorted(os.listdir(folder))]
    first = deliveries.stream_lab_ingest(spark, folder + "/*", root=root, max_files_per_trigger=1)
    rerun = deliveries.stream_lab_ingest(spark, folder + "/*", root=root, max_files_per_trigger=2)
    assert len(files) == 3
    expected = duckdb.sql(
        f"SELECT DISTINCT * FROM read_parquet('{data_dir('sf0.01')}/lab_results.parquet')"
    ).fetchall()
    assert normalise(spark_rows(first)[1]) == normalise(expected)
    assert normalise(spark_rows(rerun)[1]) == normalise(expected)


def test_stream_latest_labs_equals_batch(spark):
    folder = _split_source(spark, "lab_results", 4)
    root = tempfile.mkdtemp(prefix="stream-root-")
    got = deliveries.stream_latest_labs(spark, folder + "/*", root=root, max_files_per_trigger=1)
    batch = deliveries.latest_valid_labs(
        read_table(spark, data_dir("sf0.01"), "lab_results").transform(
            lambda df: df.join(
                df.groupBy("lab_id").agg(F.max("received_at").alias("received_at")),
                on=["lab_id", "received_at"], how="inner",
            ).dropDuplicates()
        )
    )
    assert normalise(spark_rows(got)[1]) == normalise(spark_rows(batch.select(*got.columns))[1])


def test_stream_arrivals_equal_batch(spark):
    folder = _split_source(spark, "lab_results", 3)
    root = tempfile.mkdtemp(prefix="stream-root-")
    got = deliveries.stream_lab_arrivals(spark, folder + "/*", root=root, max_files_per_trigger=1)
    batch = deliveries.batch_lab_arrivals(read_table(spark, data_dir("sf0.01"), "lab_results"))
    assert normalise(spark_rows(got)[1]) == normalise(spark_rows(batch.select(*got.columns))[1])


def _bucket_files(path):
    out = {}
    for name in os.listdir(path):
        if name.startswith("_bucket_of_"):
            folder = os.path.join(path, name)
            out[name] = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)
                         if f.endswith(".parquet")}
    return out


def test_merge_rewrites_only_touched_buckets(spark):
    labs = read_table(spark, data_dir("sf0.01"), "lab_results")
    root = tempfile.mkdtemp(prefix="merge-buckets-")
    merge_into(labs, "current", "labs", "lab_id", "received_at", root)
    path = os.path.join(root, "current", "labs")
    before = _bucket_files(path)
    one_key = labs.where(F.col("lab_id").isNotNull()).orderBy("lab_id").limit(1)
    merge_into(one_key, "current", "labs", "lab_id", "received_at", root)
    after = _bucket_files(path)
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(before) > 1 and len(changed) == 1


def test_merge_upgrades_a_table_stored_without_buckets(spark):
    labs = read_table(spark, data_dir("sf0.01"), "lab_results")
    root = tempfile.mkdtemp(prefix="merge-upgrade-")
    # A current table written in the plain layout by an earlier version of the job.
    labs.where(F.col("received_at") < "2025-06-01").dropDuplicates(["lab_id"]).write.parquet(
        os.path.join(root, "current", "labs"))
    merged = merge_into(labs, "current", "labs", "lab_id", "received_at", root)
    expected = merge_into(labs, "current", "labs", "lab_id", "received_at", tempfile.mkdtemp(prefix="merge-fresh-"))
    assert normalise(spark_rows(merged)[1]) == normalise(spark_rows(expected)[1])
    assert any(n.startswith("_bucket_of_") for n in os.listdir(os.path.join(root, "current", "labs")))


def test_another_bucket_count_keeps_one_row_per_key(spark):
    labs = read_table(spark, data_dir("sf0.001"), "lab_results")
    root = tempfile.mkdtemp(prefix="merge-counts-")
    first = merge_into(labs, "current", "labs", "lab_id", "received_at", root).count()
    for buckets in (128, 32):
        merged = merge_into(labs.limit(30), "current", "labs", "lab_id", "received_at", root, buckets=buckets)
        assert merged.count() == merged.select("lab_id").distinct().count() == first


def test_stream_job_reads_every_file_of_a_source_folder(spark):
    labs = read_table(spark, data_dir("sf0.001"), "lab_results")
    folder, root = tempfile.mkdtemp(prefix="deliveries-"), tempfile.mkdtemp(prefix="deliveries-root-")
    parts = labs.randomSplit([0.5, 0.5], seed=4)
    parts[0].repartition(3).write.parquet(os.path.join(folder, "lab_results.parquet"))
    jobs.stream_lab_ingest(spark, folder, root=root)
    parts[1].write.mode("append").parquet(os.path.join(folder, "lab_results.parquet"))
    got = jobs.stream_lab_ingest(spark, folder, root=root)
    assert normalise(spark_rows(got)[1]) == normalise(spark_rows(labs.dropDuplicates())[1])
