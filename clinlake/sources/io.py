"""Reading sources and writing layered tables.

Tables are written under a warehouse root: the shared folder named by the
session's ``spark.checkpoint.dir`` unless the caller passes one.  Every write
makes a new version of the whole table and then names it the current one, so
a stopped run leaves the last complete version, and results read earlier stay
readable.  Old versions are left to the storage's retention rules.  Reading a written table back
also cuts the lineage of long plans.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.schemas import SOURCES

WAREHOUSE_SUBDIR = "clinlake_warehouse"


def source_path(sf_dir: str, name: str) -> str:
    """Path of one source table inside a source folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


class SourceSchemaError(ValueError):
    """A source file lacks a declared column or stores it as another type."""


def check_source_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the file's stored schema (footer metadata only) with the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in SOURCES[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"{path} cannot be read as {name}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one source file or folder with its declared schema.

    With ``check`` the stored schema is compared with the declared one first,
    so a file with a missing or differently typed column fails the job
    instead of loading partly.
    """
    if check:
        check_source_schema(spark, path, name)
    return spark.read.schema(SOURCES[name]).parquet(path)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read source ``name`` from a folder holding ``<name>.parquet`` files."""
    return read_source(spark, source_path(sf_dir, name), name)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir or None


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder of the written layers.

    An explicit ``root`` wins; otherwise a sub-folder of the session's
    checkpoint folder, which on a cluster is shared storage; failing that,
    Spark's own SQL warehouse folder.
    """
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise ValueError(
            "no warehouse root: pass root= or set spark.checkpoint.dir to a shared folder"
        )
    return f"{base.rstrip('/')}/{WAREHOUSE_SUBDIR}"


def table_path(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    return f"{warehouse_root(spark, root)}/{layer}/{name}"


def write_table(df: DataFrame, layer: str, name: str, root: str | None = None, folders: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current version of table ``layer/name`` and return the stored rows.

    The version is entered in the table's list only when all its files are written.  With ``folders``,
    each value of those columns has its own folder, and readers open only those they ask for.
    """
    spark = df.sparkSession
    path = table_path(spark, layer, name, root)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders).parquet(f"{path}/{version}")
    spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{path}__versions")
    # An empty table with folders has no file that could tell its columns.
    reader = spark.read.schema(df.schema) if folders else spark.read
    return reader.parquet(f"{path}/{version}")


def current_path(spark: SparkSession, layer: str, name: str, root: str | None = None) -> str:
    """Where the current version of a stored table lies."""
    path = table_path(spark, layer, name, root)
    return f"{path}/{spark.read.parquet(f'{path}__versions').agg(F.max('version')).first()[0]}"


def read_written(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """The current version of a stored table."""
    return spark.read.parquet(current_path(spark, layer, name, root))


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there yet: no folder, or one without files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stored_or_none(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame | None:
    """The current version of a stored table, or None before its first write."""
    try:
        return read_written(spark, layer, name, root)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a reporting view of the session."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Make ``df`` the lasting table ``name`` of the catalogue's current database; return the stored table.

    The rows are written first, and the name then moves to them, so readers see the old table or the new.
    """
    spark = df.sparkSession
    write_table(df, "reports", name, root)
    table = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=current_path(spark, "reports", name, root), source="parquet")
    return spark.table(table)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the hand-kept policy seed from CSV with a header, typed by the declared schema."""
    return spark.read.schema(SOURCES["state_policy"]).option("header", True).csv(path)


def read_page_files(spark: SparkSession, path: str, doc_id_pattern: str = r"(\d+)") -> DataFrame:
    """Extracted page text from plain-text files, one file per page.

    Rows are ``(doc_id, page, text)``: the file's text whole, ``doc_id`` the
    first number in the parent folder name and ``page`` the first number in
    the file name (NULL when absent).  Files are read in parallel, one row
    each, with no shuffle.
    """
    from pyspark.sql import functions as F

    files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    parts = F.split(F.col("_file"), "/")
    parent = F.element_at(parts, -2)
    name = F.element_at(parts, -1)
    return files.select(
        F.regexp_extract(parent, doc_id_pattern, 1).cast("long").alias("doc_id"),
        F.when(F.regexp_extract(name, r"(\d+)", 1) != "", F.regexp_extract(name, r"(\d+)", 1).cast("int"))
        .alias("page"),
        F.col("value").alias("text"),
    )
