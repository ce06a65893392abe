"""A corpus pipeline: from raw documents to token ids of a clean, mixed training set.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of ``docs``.  ``run`` stores
every stage's result as Parquet and reads it back, so a stopped executor never costs more than
the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import bpe, jobs, mixing, near_text, quality, secrets
from clinlake.llm.tables import checkpoint_folder, read_corpus

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model, learnt from the folder's labels, rejects."""
    model = jobs.quality_model(spark, docs, folder)
    return docs.select(*COLUMNS).where(quality.score(model, F.col("text")) >= jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that shares four fifths of its runs of five words."""
    groups = near_text.near_duplicates(docs, words=5, percent=80)
    return docs.select(*COLUMNS).join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and random-looking keys inside the texts; every document stays."""
    found = secrets.find_secrets(docs.select(*COLUMNS))
    text = secrets.redacted(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources to their target weights, shuffled over output shards; repeats are rows."""
    return mixing.dealt_documents(docs.select(*COLUMNS))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every drawn document."""
    ids = bpe.encode(spark, jobs.tokenizer_path("word_bpe_49k.json"), F.col("text"))
    return docs.select("doc_id", "source", ids.alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the stored tables lie in the shared checkpoint folder."""
    place = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_corpus(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
