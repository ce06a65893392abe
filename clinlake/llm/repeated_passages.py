"""Removing passages that an earlier document already holds.

A passage is a run of at least ``window`` words.  Every word covered by a run of ``window`` words
that also stands in a document with a smaller key goes; documents are compared as they came, not
as they are left.  Words are parted by ASCII white space and compared exactly.

How repeats are found: a run of ``window`` words holds a whole block of half as many words, wherever
blocks are cut.  So each document's non-overlapping blocks are the index, and blocks beginning at
every word are looked up in it.  Only where one is found are hits extended: the full runs around
it are compared, and neighbouring runs join to the longest exact repeat.

Documents are dealt into chunks of bounded size.  A chunk names each block and each run once,
however many of its documents hold it, so a passage in every document adds one entry a chunk, and
tasks work on one chunk or one bucket of the index.  No pairs of documents are made.

Null and empty texts have no words.  Documents without a key come after all others; documents with
equal keys don't take from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.word_arrays import Words, mixed, words_of

CHUNK_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max
# Bits of a block's hash that are sent besides its bucket.  Buckets keep their size as data grow, and
# so does the share of chance hits, which only cost a second look.
BLOCK_BITS = np.uint64(30)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words."""
    n = max(0, len(hashes) - length + 1)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mixed(found)


def within_text(words: Words, length: int) -> np.ndarray:
    """Which runs of ``length`` words end in the text where they begin."""
    n = max(0, len(words.hashes) - length + 1)
    return np.arange(n) + length <= np.repeat(words.first[1:], np.diff(words.first))[:n]


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``values``, where each distinct value begins in it, and each value's number."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), numbers


class Chunk:
    """The blocks and runs of a chunk's documents, the same however often it is read."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.table = table.combine_chunks()
        texts = self.table.column("text")
        self.words = words_of(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()))
        self.keys = self.table.column("key").fill_null(LAST).to_numpy()
        self.window, self.block, self.buckets = window, (window + 1) // 2, np.uint64(buckets)
        self.blocks = runs(self.words.hashes, self.block)
        self.whole = within_text(self.words, self.block)
        self.text = self.words.text_of()

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct blocks as bucket and bits, ordered, which are indexed or in several documents, and the number of each place's block."""
        at = np.flatnonzero(self.whole)
        names = self.blocks[at]
        names = ((names >> BLOCK_BITS) % self.buckets << BLOCK_BITS) | (names & ((np.uint64(1) << BLOCK_BITS) - np.uint64(1)))
        order, begin, numbers = grouped(names)
        indexed = (at - self.words.first[self.text[at]]) % self.block == 0
        text = self.text[at]
        if not len(at):
            return names, np.zeros((0, 2), bool), numbers
        several = np.minimum.reduceat(text[order], begin) != np.maximum.reduceat(text[order], begin)
        return names[order][begin], np.column_stack([np.logical_or.reduceat(indexed[order], begin), several]), numbers

    def window_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``window`` words begin, and their hashes."""
        begin = np.flatnonzero(within_text(self.words, self.window))
        return begin, mixed(self.blocks[begin] * np.uint64(3) + self.blocks[begin + self.window - self.block])

    def bucket_of_run(self, begin: np.ndarray) -> np.ndarray:
        """A bucket from a second hash, so that it adds to the bits that tell runs apart."""
        return mixed(self.blocks[begin] + np.uint64(5) * self.blocks[begin + self.window - self.block]) % self.buckets


def _parts(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket with its place in a sorted array of buckets."""
    bounds = [0, *np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(buckets)]
    for low, high in pairwise(bounds):
        if high > low:
            yield int(buckets[low]), slice(low, high)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13,
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(key, text, n_words, n_removed)``: every document with what is left of its text.

    Kept words are joined by one space.  ``key`` is a whole number; ``window`` is 2 or more.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = size // chunk_bytes + 1
    chunked = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")) \
        .withColumn("chunk", F.pmod(F.xxhash64("key", "text"), F.lit(count))).repartition("chunk")

    def look_up(table: pa.Table) -> pa.Table:
        chunk = Chunk(table, window, count)
        names, marks, _ = chunk.entries()
        # Two low bits tell whether the block is indexed here and whether several documents hold it.
        sent = ((names & ((np.uint64(1) << BLOCK_BITS) - np.uint64(1))) << np.uint64(2) | marks @ np.array([2, 1], np.uint64)).astype(np.uint32)
        rows = [(bucket, sent[place].tobytes()) for bucket, place in _parts(names >> BLOCK_BITS)]
        return _table([{"bucket": b, "chunk": table["chunk"][0].as_py(), "blocks": s} for b, s in rows], look_up_schema)

    def find(table: pa.Table) -> pa.Table:
        """Blocks that are indexed somewhere and stand in more than one document, as one bit for each block asked for."""
        asked = [np.frombuffer(b, np.uint32) for b in table["blocks"].to_pylist()]
        blocks = np.concatenate(asked)
        _, _, numbers = grouped(blocks >> np.uint32(2))
        indexed, held = np.zeros(len(blocks), bool), np.bincount(numbers) + np.bincount(numbers, blocks & np.uint32(1))
        indexed[numbers[(blocks & np.uint32(2)) > 0]] = True
        found = (indexed[:len(held)] & (held > 1))[numbers]
        ends = np.cumsum([len(a) for a in asked])
        return _table([{"chunk": c, "bucket": b, "bits": np.packbits(part).tobytes()} for c, b, part in
                       zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), np.split(found, ends[:-1]), strict=True)], found_schema)

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        """The runs around each hit, with the first document of the chunk that holds them."""
        if not table.num_rows or not found.num_rows:
            return _table([], runs_schema)
        chunk = Chunk(table, window, count)
        names, _, numbers = chunk.entries()
        bits = dict(zip(found["bucket"].to_pylist(), found["bits"].to_pylist(), strict=True))
        hits = np.concatenate([np.unpackbits(np.frombuffer(bits[b], np.uint8), count=p.stop - p.start) for b, p in _parts(names >> BLOCK_BITS)])
        before = np.zeros(len(chunk.blocks) + 1, np.int64)
        before[1 + np.flatnonzero(chunk.whole)] = hits[numbers]
        before = np.cumsum(before)
        begin, named = chunk.window_runs()
        near = before[begin + window - chunk.block + 1] > before[begin]
        begin, named = begin[near], named[near]
        if not len(begin):
            return _table([], runs_schema)
        order, new, _ = grouped(named)
        first = np.minimum.reduceat(chunk.keys[chunk.text[begin[order]]], new)
        named, bucket = named[order][new], chunk.bucket_of_run(begin[order][new])
        order = np.argsort(bucket, kind="stable")
        rows = [(b, named[order[p]].tobytes(), first[order[p]].tobytes()) for b, p in _parts(bucket[order])]
        return _table([{"bucket": b, "chunk": table["chunk"][0].as_py(), "runs": r, "firsts": f} for b, r, f in rows], runs_schema)

    def judge(table: pa.Table) -> pa.Table:
        """For each chunk, its runs that a document of another chunk with a smaller key holds."""
        asked = [np.frombuffer(r, np.uint64) for r in table["runs"].to_pylist()]
        named, firsts = np.concatenate(asked), np.concatenate([np.frombuffer(f, np.int64) for f in table["firsts"].to_pylist()])
        order, new, numbers = grouped(named)
        earlier = np.minimum.reduceat(firsts[order], new)[numbers] < firsts
        ends = np.cumsum([len(a) for a in asked])
        return _table([{"chunk": c, "repeated": own[part].tobytes()} for c, own, part in
                       zip(table["chunk"].to_pylist(), asked, np.split(earlier, ends[:-1]), strict=True) if part.any()], judged_schema)

    def remove(table: pa.Table, judged: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], kept_schema)
        chunk = Chunk(table, window, count)
        begin, named = chunk.window_runs()
        gone = np.zeros(len(chunk.words.hashes) + 1, np.int64)
        if len(begin):
            order, new, numbers = grouped(named)
            own = chunk.keys[chunk.text[begin]]
            repeated = own > np.minimum.reduceat(own[order], new)[numbers]
            elsewhere = np.sort(np.concatenate([np.frombuffer(r, np.uint64) for r in judged["repeated"].to_pylist()] or [np.zeros(0, np.uint64)]))
            if len(elsewhere):
                distinct = named[order][new]
                repeated |= (elsewhere[np.minimum(np.searchsorted(elsewhere, distinct), len(elsewhere) - 1)] == distinct)[numbers]
            np.add.at(gone, begin[repeated], 1)
            np.add.at(gone, begin[repeated] + window, -1)
        kept = np.cumsum(gone)[:-1] == 0
        texts, left = chunk.table.column("text").cast(pa.large_binary()).to_pylist(), []
        for row, (low, high) in enumerate(zip(chunk.words.first[:-1], chunk.words.first[1:], strict=True)):
            own = (texts[row] or b"").split()
            texts[row] = None
            left.append(b" ".join(own if kept[low:high].all() else compress(own, kept[low:high])).decode())
        total = np.diff(chunk.words.first)
        before = np.r_[0, np.cumsum(~kept)]
        return pa.table([chunk.table.column("key"), pa.array(left, pa.string()), pa.array(total, pa.int64()),
                         pa.array(before[chunk.words.first[1:]] - before[chunk.words.first[:-1]], pa.int64())], kept_schema)

    found = chunked.groupBy("chunk").applyInArrow(look_up, "bucket long, chunk long, blocks binary") \
        .groupBy("bucket").applyInArrow(find, "chunk long, bucket long, bits binary")
    judged = chunked.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(extend, "bucket long, chunk long, runs binary, firsts binary") \
        .groupBy("bucket").applyInArrow(judge, "chunk long, repeated binary")
    left = chunked.groupBy("chunk").cogroup(judged.groupBy("chunk")).applyInArrow(remove, "key long, text string, n_words long, n_removed long")
    return left.select(F.col("key").cast(docs.schema[key].dataType).alias(key), F.col("text").alias(text), "n_words", "n_removed")


look_up_schema = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("blocks", pa.binary())])
found_schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("bits", pa.binary())])
runs_schema = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("runs", pa.binary()), ("firsts", pa.binary())])
judged_schema = pa.schema([("chunk", pa.int64()), ("repeated", pa.binary())])
kept_schema = pa.schema([("key", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)
