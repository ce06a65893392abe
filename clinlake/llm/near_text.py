"""Near-duplicate documents by the similarity of their word shingles.

A document's set holds its distinct runs of ``words`` neighbouring words, with A-Z in lower
case and words parted by ASCII white space.  A text with fewer words has its whole word
sequence as the one shingle; a text without words, or null, has the empty set and is near
nothing.  Two documents are linked when the Jaccard similarity of their sets reaches
``percent`` hundredths, and groups are the connected components of the links.

How links are found: a set is sampled by MinHash, the samples are hashed in bands, and sets
that share a band are candidates.  The samples are also folded into an odd sketch, a bitmap
where each sample flips one bit.  The bits in which two sketches differ tell how many samples
differ, so unlike candidates are dropped by a population count.  A second bitmap holds the parity
of the whole set: two sets differ in at least as many shingles as their bitmaps differ in bits, so
pairs just below the threshold are ruled out without error.  What remains is decided on the full
sets.

Large groups: documents with equal sets are one node.  Each band bucket has a pivot, and every
node first meets the pivot that shares most of its bands, so a pass has at most one pair for each
node.  A bucket whose nodes are then all in one group needs no further pair.  After some passes,
nodes of different groups in one bucket are compared with each other, by sketch, inside the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.graph import components
from clinlake.llm.tables import checkpointed, stored

# 42 bands of 6 samples: of pairs at similarity 0.8, all but three in a million share a band.
BANDS, ROWS = 42, 6
SKETCH_BITS = 1024
SET_BITS = 2048
# Sketches must look this much less similar than the threshold before a pair is dropped;
# more than four standard deviations of the estimate.
SKETCH_MARGIN = 0.12
# Passes with other pivots before the remaining nodes of a bucket are compared with each other.
PIVOT_PASSES = 5
SLICE = 4096
STORED_WORDS = 1_000_000

MARKS = "struct<size:bigint,digest:binary,bands:array<bigint>,sketch:array<bigint>,parity:array<bigint>>"


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that neighbouring inputs look independent."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles of ``text``."""
    own = text.encode(errors="replace").lower().split()
    codes = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
    if len(hashes) > STORED_WORDS:
        hashes.clear()
    run = min(words, len(codes))
    if not run:
        return codes
    joined = np.full(len(codes) - run + 1, run, np.uint64)
    for i in range(run):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - run + 1 + i])
    return np.unique(joined)


def samples(shingles: np.ndarray) -> np.ndarray:
    """One MinHash sample of the set for each row of each band."""
    seeds = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
    factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), SLICE):
        least = np.minimum(least, (factors[:, None] * shingles[i:i + SLICE] + shifts[:, None]).min(1))
    return least


def parities(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes folded into a bitmap: bit i tells whether an odd number of them fell on it."""
    places = (hashes % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """The bitmap of the samples, each hashed with its position."""
    return parities(mixed(sample + np.arange(len(sample), dtype=np.uint64)), SKETCH_BITS)


def band_hashes(sample: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in sample.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def marks(text: Column, words: int) -> Column:
    """Set size, set digest, band hashes and odd sketch of a text; nulls without words."""

    @F.arrow_udf(MARKS)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch:
                shingles = shingle_set(text.as_py() or "", words, hashes)
                if not len(shingles):
                    rows.append({"size": 0})
                    continue
                sample = samples(shingles)
                rows.append({"size": len(shingles), "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
                             "bands": band_hashes(sample), "sketch": odd_sketch(sample),
                             "parity": parities(shingles, SET_BITS)})
            yield pa.array(rows, pa.struct([("size", pa.int64()), ("digest", pa.binary()),
                                            ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
                                            ("parity", pa.list_(pa.int64()))]))

    return describe(text)


def shingle_sets(text: Column, words: int) -> Column:
    """The full set of a text as an array of shingle hashes."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            yield pa.array([shingle_set(t.as_py() or "", words, hashes).view(np.int64) for t in batch], pa.list_(pa.int64()))

    return sets(text)


def most_differing_bits(similarity: float) -> int:
    """Bits in which two sketches may differ while the sets may still reach ``similarity``."""
    differing = 2 * BANDS * ROWS * (1 - max(0.0, similarity - SKETCH_MARGIN))
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def differing_bits(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, x: a + x)


def may_be_near(left: Column, right: Column, percent: int) -> Column:
    """Whether the sketches of two nodes, structs of size, sketch and parity, leave a link possible."""
    differing = differing_bits(left["parity"], right["parity"])
    return ((100 + percent) * differing <= (100 - percent) * (left["size"] + right["size"])) \
        & (differing_bits(left["sketch"], right["sketch"]) <= most_differing_bits(percent / 100))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    pairs = stored(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(ends, "node", "left_semi")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.withColumn("shared", shared) \
        .where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 2, percent: int = 80) -> DataFrame:
    """Per document its set size and the smallest key of its group.

    Returns ``(key, n_shingles, component_id)``, one row per input row.  Keys must not be null
    and tell documents apart; other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    described = checkpointed(docs.select("node", marks(F.col("text"), words).alias("m")).select("node", "m.*"))
    nodes = described.where("size > 0").groupBy("digest").agg(
        F.min("node").alias("node"), F.first("bands").alias("bands"), F.first(F.struct("size", "sketch", "parity")).alias("marks"))
    nodes = checkpointed(nodes)
    rows = nodes.select(F.explode("bands").alias("bucket"), "node")
    shared = rows.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    rows = rows.join(shared.select("bucket"), "bucket")
    rows = stored(rows.withColumn("component", F.col("node")))
    met = rows.select("node").distinct()
    sketches = nodes.select("node", "marks")
    sets = checkpointed(docs.join(met, "node", "left_semi").select("node", shingle_sets(F.col("text"), words).alias("shingles")))

    links, groups = None, None
    for turn in range(PIVOT_PASSES + 1):
        if turn < PIVOT_PASSES:
            order = F.xxhash64("node", F.lit(turn)).alias("order")
            pivots = rows.groupBy("bucket").agg(F.min(F.struct(order, "node", "component")).alias("pivot"))
            pairs = rows.join(pivots, "bucket").where("component != pivot.component") \
                .groupBy("node", F.col("pivot.node").alias("other")).agg(F.count(F.lit(1)).alias("bands")) \
                .groupBy("node").agg(F.max(F.struct("bands", "other")).alias("nearest")).select("node", F.col("nearest.other").alias("other")) \
                .join(sketches, "node").join(sketches.select(F.col("node").alias("other"), F.col("marks").alias("other_marks")), "other") \
                .where(may_be_near(F.col("marks"), F.col("other_marks"), percent))
        else:
            left = rows.join(sketches, "node")
            right = left.select("bucket", F.struct("node", "component", "marks").alias("right"))
            pairs = left.join(right, (left.bucket == right.bucket) & (F.col("node") < F.col("right.node"))
                              & (F.col("component") != F.col("right.component"))
                              & may_be_near(F.col("marks"), F.col("right.marks"), percent)).select("node", F.col("right.node").alias("other"))
        new = confirmed(pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), sets, percent)
        links = stored(new if links is None else links.union(new))
        groups = components(links, "a", "b")
        if turn == PIVOT_PASSES:
            break
        rows = rows.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_ = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        rows = stored(rows.join(open_.select("bucket"), "bucket"))
        if rows.isEmpty():
            break

    classes = nodes.select("digest", "node").join(groups, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component"))
    return described.join(classes, "digest", "left").select(
        F.col("node").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
