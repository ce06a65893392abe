"""Mining of set phrases: runs of words that stand together far more often than their parts alone.

Counts live in stripes: for each prefix, the words that follow it and how often.  Stripes of all
tasks are merged element by element.  One merged table gives the count of every phrase (an entry),
of its parts (entries of shorter prefixes), and the most frequent phrase one word longer, which
decides whether a phrase is only a piece of it.

Phrases grow a word at a time.  A phrase can only be frequent if it is without its first and
without its last word, so each pass counts only what continues frequent phrases.  Those are known
to the tasks as one bitmap of fixed size; a bit set by chance costs a useless count and nothing
else, as all counts are exact.  Prefixes with a large share of all words, of which there can only
be a fixed number, have their stripes cut by the next word.

Texts are cut into pieces at punctuation and line ends, and no phrase crosses a cut.  Languages are
counted apart; null counts as ``und``.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.llm.tables import stored
from clinlake.llm.word_arrays import Words, mixed, slices, words_of

CUTS = b".,;:!?\n\x0b\x0c\r"
BITS = 1 << 26
# Entries that a task holds before it hands them on.
HELD = 500_000
SLICE_BYTES = 1 << 20
# A prefix with more than this share of all words has its stripe cut in so many parts.
HOT_SHARE, HOT_PARTS = 1000, 64
# Parts in which the phrases of a language are ranked before they are ranked together.
SHARES = 64


def turned(key: Column) -> Column:
    return F.shiftleft(key, 17).bitwiseOR(F.shiftrightunsigned(key, 47))


def joined(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The key of a prefix and its next word; ``phrase_key`` is the same for a column of words."""
    return (prefix << np.uint64(17) | prefix >> np.uint64(47)) ^ following


def phrase_key(words: Column) -> Column:
    return F.aggregate(words, F.lit(0).cast("long"), lambda key, word: turned(key).bitwiseXOR(word))


def language_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a batch, their ids (a word has one in each language), and whether the next word is in the same piece."""
    words = words_of(batch.column("text"), b" \t" + CUTS, lower=True)
    names = batch.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh3_64_intdigest(n.encode()) for n in names.dictionary.to_pylist()], np.uint64)
    text = words.text_of()
    ids = mixed(words.hashes ^ seeds[names.indices.to_numpy()[text]]) if len(text) else words.hashes
    cut = np.zeros(256, bool)
    cut[np.frombuffer(CUTS, np.uint8)] = True
    piece = np.cumsum(cut[words.data], dtype=np.int32)[words.start] if len(text) else text
    return words, ids, (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])


def texts_of(words: Words, which: np.ndarray) -> pa.Array:
    """The words at the places ``which`` as strings."""
    start, sizes = words.start[which], words.end[which] - words.start[which]
    offsets = np.r_[0, np.cumsum(sizes)]
    data = words.data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.large_string())


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of the partition with its language and count."""
    # Ids in order with their counts; strings in the order in which their words were first met.
    ids, counts, met = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def rows() -> list[pa.RecordBatch]:
        table = pa.concat_tables(met).combine_chunks()
        order = np.argsort(table["id"].to_numpy())
        table = table.take(pa.array(order))
        return pa.table({"id": ids.view(np.int64), "lang": table["lang"], "word": table["word"], "n": counts}).to_batches(max_chunksize=50_000)

    for batch in batches:
        for part in slices(batch, SLICE_BYTES):
            words, own, _ = language_words(part)
            if not len(own):
                continue
            found, place, times = np.unique(own, return_index=True, return_counts=True)
            at = np.searchsorted(ids, found)
            old = np.append(ids, 0)[at] == found if len(ids) else np.zeros(len(found), bool)
            old &= at < len(ids)
            counts[at[old]] += times[old]
            new = ~old
            ids, counts = np.insert(ids, at[new], found[new]), np.insert(counts, at[new], times[new])
            langs = part.column("lang").take(pa.array(words.text_of()[place[new]]))
            met.append(pa.table({"id": found[new], "lang": langs.cast(pa.string()), "word": texts_of(words, place[new])}))
            if len(ids) > HELD:
                yield from rows()
                ids, counts, met = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
    if len(ids):
        yield from rows()


def stripes(length: int, frequent: np.ndarray, hot: np.ndarray):
    """Counts of ``length``-word phrases of a partition, as one row for each prefix."""

    def known(keys: np.ndarray) -> np.ndarray:
        bits = (keys & np.uint64(BITS - 1)).astype(np.int64)
        return (frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)

    def rows(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = np.where(np.isin(prefix, hot), following % np.uint64(HOT_PARTS), 0).astype(np.int32)
        order = np.lexsort((part, prefix))
        prefix, following, counts, part = prefix[order], following[order], counts[order], part[order]
        new = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])])
        for low in range(0, len(new), 50_000):
            own = new[low:low + 50_000]
            end = new[low + 50_000] if low + 50_000 < len(new) else len(prefix)
            offsets = pa.array(np.r_[own, end] - own[0], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(prefix[own].view(np.int64)), pa.array(part[own]), pa.ListArray.from_arrays(offsets, pa.array(following[own[0]:end].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(counts[own[0]:end]))], ["prefix", "part", "following", "counts"])

    def summed(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefix, following, counts = (np.concatenate(c) for c in zip(*held, strict=True))
        keys = joined(prefix, following)
        order = np.argsort(keys)
        new = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        return prefix[order][new], following[order][new], np.add.reduceat(counts[order], new)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                _, ids, together = language_words(part)
                keys, sound = ids, np.ones(len(ids), bool)
                for i in range(1, length - 1):
                    sound = sound[:-1] & together[i - 1:]
                    keys = joined(keys[:-1], ids[i:])
                good = sound & known(keys)
                at = np.flatnonzero(good[:-1] & good[1:] & together[length - 2:])
                if len(at):
                    held.append(summed([(keys[at], ids[at + length - 1], np.ones(len(at), np.int64))]))
                if sum(len(h[0]) for h in held) > HELD:
                    held = [summed(held)]
                    if len(held[0][0]) > HELD / 2:
                        yield from rows(*held[0])
                        held = []
        if held:
            yield from rows(*summed(held))

    return count


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for the key of each phrase, in a bitmap of ``BITS`` bits."""
    bit = F.pmod("key", F.lit(BITS)) + 1  # these functions count from 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():  # a few megabytes, whatever the number of phrases
        own = np.frombuffer(row.bits, np.uint8)
        found[(row.part - 1) * 4096:(row.part - 1) * 4096 + len(own)] = own
    return found


def frequent_phrases(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases up to ``longest`` words that occur ``least`` times, and the number of words of each language."""
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    words = stored(texts.mapInArrow(count_words, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    found = [words.select(F.col("id").alias("key"), F.array("id").alias("words"), F.col("word").alias("phrase"), "lang", "n")]
    everything = totals.agg(F.sum("total")).first()[0] or 0
    sends = docs.sparkSession.sparkContext.broadcast
    for length in range(2, longest + 1):
        last = found[-1]
        hot = last.where(F.col("n") * HOT_SHARE > everything).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
        count = _with_bitmap(length, sends(bitmap(last)), hot)
        merged = texts.mapInArrow(count, "prefix long, part int, following array<long>, counts array<long>").repartition("prefix", "part") \
            .select("prefix", "part", F.explode(F.arrays_zip("following", "counts")).alias("entry")) \
            .groupBy("prefix", "part", F.col("entry.following").alias("id")).agg(F.sum("entry.counts").alias("n")).where(F.col("n") >= least)
        longer = merged.join(last.select(F.col("key").alias("prefix"), "words", "phrase", "lang"), "prefix").join(words.select("id", "word"), "id")
        found.append(stored(longer.select(turned(F.col("prefix")).bitwiseXOR(F.col("id")).alias("key"), F.concat("words", F.array("id")).alias("words"),
                                          F.concat_ws(" ", "phrase", "word").alias("phrase"), "lang", "n")))
    phrases = found[0]
    for longer in found[1:]:
        phrases = phrases.unionByName(longer)
    return phrases.withColumn("length", F.size("words")), totals


def _with_bitmap(length: int, frequent, hot: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from stripes(length, frequent.value, hot)(batches)

    return count


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 covered: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase occurs ``a`` times.  Cut in two, its parts occur ``l`` and ``r`` times, and the cut scores
    ``2000000 * a / (l + r)``, rounded down; the worst cut counts, the earliest of equal ones.  A phrase
    is dropped if a longer one that holds it occurs at least ``covered`` hundredths as often.  ``n`` is
    the number of words of the language.  Ties go by ``a``, then by the phrase.
    """
    phrases, totals = frequent_phrases(docs, text, lang, longest, least)
    exact = "decimal(38,0)"
    # A longer phrase that covers this one by more than one word covers it through one that is a single word longer.
    longer = phrases.where("length > 2").select(F.explode(F.array(F.slice("words", F.lit(1), F.col("length") - 1), F.slice("words", F.lit(2), F.col("length") - 1))).alias("inner"), "n")
    most = longer.groupBy(phrase_key(F.col("inner")).alias("key"), F.size("inner").alias("length")).agg(F.max("n").alias("most"))
    kept = phrases.where("length > 1").join(most, ["key", "length"], "left") \
        .where(F.col("most").isNull() | (F.col("most").cast(exact) * 100 < F.col("n").cast(exact) * covered))
    cuts = kept.select("key", "length", F.col("n").alias("a"), "lang", "phrase", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    first, rest = F.slice("words", F.lit(1), F.col("cut")), F.slice("words", F.col("cut") + 1, F.col("length") - F.col("cut"))
    cuts = cuts.select("key", "a", "lang", "phrase", "cut", phrase_key(first).alias("first"), phrase_key(rest).alias("rest"), (F.col("length") - F.col("cut")).alias("left"))
    left = phrases.select(F.col("key").alias("first"), F.col("length").alias("cut"), F.col("n").alias("l"))
    right = phrases.select(F.col("key").alias("rest"), F.col("length").alias("left"), F.col("n").alias("r"))
    scored = cuts.join(left, ["first", "cut"]).join(right, ["rest", "left"]) \
        .withColumn("score", F.expr(f"(cast(a as {exact}) * 2000000) div (cast(l as {exact}) + r)"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    ranked = worst.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    # The best of each share first, so that no task sorts all phrases of a language.
    for group in (("lang", "share"), ("lang",)):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
