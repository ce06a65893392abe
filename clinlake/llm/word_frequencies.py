"""A baseline for language models: texts scored by smoothed word frequencies.

Words are parted by ASCII white space, with A-Z in lower case; every text has one end besides,
which counts as a word.  A word seen c times among N training words, V of them different, has
the probability (c + 1) / (N + V + 1).  Null and empty texts are the end alone.

The most frequent words, a fixed number, are sent to all tasks; only rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import checkpointed
from clinlake.llm.word_arrays import slices, words_of

END = 0
FREQUENT_WORDS = 50_000
# Bytes of text worked on at a time; bounds the memory of a worker.
SLICE_BYTES = 2_000_000
FOUND = "struct<words:bigint,known:bigint,logs:double,rare:array<struct<word:bigint,n:bigint>>>"


def partition_counts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Word counts of a partition, some texts at a time."""
    for part in (part for batch in batches for part in slices(batch, SLICE_BYTES, text)):
        words, counts = np.unique(words_of(part.column(0), lower=True).hashes.view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": np.append(END, words), "n": np.append(part.num_rows, counts)})


def look_up(texts: pa.Array, frequent: np.ndarray, logs: np.ndarray) -> pa.StructArray:
    """Per text: its words, those that are ``frequent`` with the sum of their ``logs``, and counts of all others.

    ``frequent`` is sorted and ends with a value above all words.
    """
    words = words_of(texts, lower=True)
    text, hashes = words.text_of(), words.hashes.view(np.int64)
    at = np.searchsorted(frequent, hashes)
    known = frequent[at] == hashes
    rare, rare_text = hashes[~known], text[~known]
    order = np.lexsort((rare, rare_text))
    rare, rare_text = rare[order], rare_text[order]
    first = np.ones(len(rare), bool)
    first[1:] = (rare[1:] != rare[:-1]) | (rare_text[1:] != rare_text[:-1])
    starts = np.flatnonzero(first)
    counted = pa.StructArray.from_arrays([pa.array(rare[starts]), pa.array(np.diff(np.append(starts, len(rare))))], ["word", "n"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare_text[starts], np.arange(len(texts) + 1)).astype(np.int32)), counted)
    sums = [np.diff(words.first), np.bincount(text[known], minlength=len(texts)), np.bincount(text[known], logs[at[known]], len(texts)).astype(float)]
    return pa.StructArray.from_arrays([*map(pa.array, sums), lists], ["words", "known", "logs", "rare"])


def word_scores(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score)`` for every document."""
    counts = checkpointed(training.select(text).mapInArrow(partial(partition_counts, text=text), "word long, n long").groupBy("word").agg(F.sum("n").alias("c")))
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("words"), F.count(F.lit(1)).alias("different")).first()
    frequent = counts.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    ends = counts.where(F.col("word") == END).select("c").first()
    ends = ends.c if ends else 0
    above = np.iinfo(np.int64).max
    sent = docs.sparkSession.sparkContext.broadcast((np.append(frequent.word.to_numpy(np.int64), above), np.append(np.log10(frequent.c.to_numpy(float) + 1), 0)))

    @F.arrow_udf(FOUND)
    def looked_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(pa.RecordBatch.from_arrays([batch], ["text"]), SLICE_BYTES):
                yield look_up(part.column(0), *sent.value)

    found = checkpointed(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), looked_up(text).alias("f")).select("key", "row", "f.*"))
    rare = found.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word") \
        .groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_logs"))
    tokens = F.col("words") + 1
    logs_ = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return found.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), tokens.alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(total.words)).cast("long").alias("train_tokens"),
        (logs_ - tokens * float(np.log10(total.words + total.different + 1))).alias("base_score"))
