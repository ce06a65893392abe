"""Keep-latest merge of delivery batches into a stored table.

Webhook deliveries can repeat, arrive late or correct earlier values.  The
current table keeps, per key, the row with the greatest version column
(the delivery time).  Merging is ``latest_by`` over the stored rows plus the
batch: an aggregate with a map-side partial step, so the result does not
depend on how deliveries are split into batches or in what order they come,
and merging the same batch again changes nothing.

The stored table is hash-bucketed by key (a partition column
named for the number of buckets; with another number the table is rewritten).
A merge reads only the buckets its batch touches (partition pruning) and
replaces only those (dynamic partition overwrite), so the cost of a batch
follows the batch, not the table.  The touched rows are staged in a
separate folder first, so the overwrite never reads the files it replaces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions import latest_by
from clinlake.sources.io import is_missing_path, table_path

DEFAULT_BUCKETS = 64


def latest_versions(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``version``, source column order kept."""
    others = [c for c in rows.columns if c not in (key, version)]
    picked = latest_by(rows.where(F.col(key).isNotNull()), [key], [version], others)
    return picked.select(*rows.columns)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _read_stored(spark, path: str) -> DataFrame | None:
    try:
        stored = spark.read.parquet(path)
        stored.limit(1).collect()
        return stored
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _stage(merged: DataFrame, staging: str, bucket: str) -> None:
    """Write merged rows to the staging folder, one task per bucket (few files per bucket)."""
    merged.repartition(bucket).write.mode("overwrite").partitionBy(bucket).parquet(staging)


def merge_into(batch: DataFrame, layer: str, name: str, key: str, version: str, root: str | None = None,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``batch`` into stored table ``layer/name``; return the whole current table.

    Only the buckets holding the batch's keys are read and rewritten.  The
    list of touched buckets is at most ``buckets`` integers.
    """
    spark = batch.sparkSession
    bucket = f"_bucket_of_{buckets}"
    path = table_path(spark, layer, name, root)
    staging = table_path(spark, layer, f"{name}__staging", root)
    columns = batch.columns
    incoming = latest_versions(batch, key, version).withColumn(bucket, bucket_of(F.col(key), buckets))
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    stored = _read_stored(spark, path)
    if stored is not None and bucket not in stored.columns:
        # A table stored without buckets, or with another number of them, is merged whole once and rewritten bucketed.
        merged = latest_versions(stored.select(*columns).unionByName(batch.select(*columns)), key, version)
        _stage(merged.withColumn(bucket, bucket_of(F.col(key), buckets)), staging, bucket)
        spark.read.parquet(staging).select(*columns, bucket).write.mode("overwrite").partitionBy(bucket).parquet(path)
    elif touched:
        combined = incoming
        if stored is not None:
            combined = stored.where(F.col(bucket).isin(*touched)).select(*columns, bucket).unionByName(incoming)
        merged = latest_versions(combined.drop(bucket), key, version).withColumn(
            bucket, bucket_of(F.col(key), buckets))
        _stage(merged, staging, bucket)
        (
            spark.read.parquet(staging).select(*columns, bucket)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(bucket).parquet(path)
        )
    elif stored is None:
        batch.limit(0).withColumn(bucket, F.lit(0)).write.mode("overwrite").partitionBy(bucket).parquet(path)
    return spark.read.schema(T.StructType([*batch.schema.fields, T.StructField(bucket, T.IntegerType())])) \
        .parquet(path).select(*columns)


def stored_current(spark, layer: str, name: str, schema, root: str | None = None) -> DataFrame:
    """The stored current table (without its bucket column), empty before the first merge."""
    stored = _read_stored(spark, table_path(spark, layer, name, root))
    columns = [f.name for f in schema.fields]
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.select(*columns)
