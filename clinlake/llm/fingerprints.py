"""Order-free document fingerprints that texts can be added to and taken from.

A text is cut into paragraphs at line ends.  Each paragraph is hashed to a wide vector, and the
fingerprint is the sum of the vectors, each part modulo a power of two.  So the fingerprint doesn't
depend on the order of the paragraphs, and one is added or removed by adding or subtracting its vector.

Four strict parts of 32 bits hash whole paragraphs, blank ones too, and tell texts apart.  For the
likeness of texts that differ inside a paragraph, each paragraph also counts as its pieces of six
words: 120 small parts count the pieces whose hash has a certain bit set, and their products
estimate how many pieces two texts share.
A text of over a million pieces spills from one small part into the next, which blurs its likeness only.

Null and empty texts have the fingerprint of no paragraphs, and are like each other only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRICT_MASK = 2 ** 32 - 1
PIECE = r"(?:[^\n\x20]++\x20*+){1,6}+"
# Small parts are summed three at a time, in fields of 20 bits of one integer.
FIELD_BITS = 20
LOW_BITS = sum(1 << (FIELD_BITS * i) for i in range(3))


def fingerprint(text: Column) -> Column:
    """``struct<strict, small, n>``: summed vectors of the paragraphs and of their pieces, and the number of pieces."""
    whole = F.coalesce(text, F.lit(""))
    paragraphs = F.when(whole != "", F.split(whole, "\n", -1)).otherwise(F.array().cast("array<string>"))
    hashed = lambda parts, first: F.transform(parts, lambda s: F.struct(F.xxhash64(s, F.lit(first)).alias("a"), F.xxhash64(s, F.lit(first + 1)).alias("b")))
    hashes = F.struct(hashed(paragraphs, 0).alias("paragraphs"), hashed(F.regexp_extract_all(whole, F.lit(PIECE), F.lit(0)), 2).alias("pieces"))

    def total(all_: Column, name: str, shift: int, mask: int) -> Column:
        part = lambda h: F.shiftrightunsigned(h[name], shift).bitwiseAND(F.lit(mask))
        return F.aggregate(all_, F.lit(0).cast("long"), lambda a, h: a + part(h))

    def summed(all_: Column) -> Column:
        strict = [total(all_["paragraphs"], n, shift, STRICT_MASK).bitwiseAND(F.lit(STRICT_MASK)) for n in "ab" for shift in (0, 32)]
        small = [total(all_["pieces"], n, shift, LOW_BITS) for n in "ab" for shift in range(FIELD_BITS)]
        return F.struct(F.array(*strict).alias("strict"), F.array(*small).alias("small"), F.size(all_["pieces"]).cast("long").alias("n"))

    # The hashes are bound to an array step's argument, so that each is computed once.
    return F.transform(F.array(hashes), summed)[0]


def written(print_: Column) -> Column:
    """A fingerprint as text: the strict parts, the number of pieces and the small parts in hexadecimal."""
    parts = F.concat(print_["strict"], F.array(print_["n"]), print_["small"])
    return F.array_join(F.transform(parts, lambda x: F.lower(F.hex(x))), "-")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common, 0 to 1; 1 for equal ones."""
    counts = lambda p: F.flatten(F.transform(p["small"], lambda x: F.array(*[
        2 * F.shiftright(x, FIELD_BITS * i).bitwiseAND(F.lit((1 << FIELD_BITS) - 1)) - p["n"] for i in range(3)])))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)
    both = F.array(F.struct(counts(left).alias("a"), counts(right).alias("b")))
    cosine = F.transform(both, lambda v: F.try_divide(dot(v["a"], v["b"]), F.sqrt(dot(v["a"], v["a"])) * F.sqrt(dot(v["b"], v["b"]))))[0]
    same = (left["strict"] == right["strict"]) & (left["n"] == right["n"])
    return F.when(same, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def with_next(rows: DataFrame, key: str, payload: list[str], buckets: int = 0) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that follows by descending key; the last is followed by the first.

    Rows are dealt to ranges of the key, and each range also gets the first row of the range below it,
    so no task holds more than a range.  Only the range bounds reach the driver.  Rows with equal keys
    follow each other in the order of their payload; a null key comes last.
    """
    spark = rows.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = rows.select(F.percentile_approx(key, shares or [0.5], 10 * buckets)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    place = F.size(F.filter(bounds, lambda b: b < F.coalesce(F.col(key), F.lit(-2 ** 63))))
    heads = {r.place: r.top for r in rows.groupBy(place.alias("place")).agg(F.max(key).alias("top")).collect()}
    order = sorted(heads, reverse=True)
    # The first row of each range is also sent to the range above, and the first of all to the lowest.
    also = {heads[low]: high for high, low in zip(order, order[1:], strict=False)}
    first = heads[order[0]] if order else None
    own = F.struct(F.col("_place").alias("place"), F.lit(0).alias("turn"))
    extra = F.create_map(*[F.lit(x) for pair in also.items() if pair[0] is not None for x in pair]) if len(also) - (None in also) else None
    copies = [own]
    if extra is not None:
        copies.append(F.when(extra[F.col(key)].isNotNull(), F.struct(extra[F.col(key)].alias("place"), F.lit(1).alias("turn"))))
    if order:
        copies.append(F.when(F.col(key).eqNullSafe(F.lit(first)), F.struct(F.lit(order[-1]).alias("place"), F.lit(2).alias("turn"))))
    dealt = rows.withColumn("_place", place).withColumn("_at", F.explode(F.filter(F.array(*copies), lambda c: c.isNotNull()))).drop("_place")
    by_key = Window.partitionBy("_at.place").orderBy("_at.turn", F.desc_nulls_last(key), *payload)
    following = dealt.select("*", *[F.lead(c).over(by_key).alias(f"next_{c}") for c in payload])
    return following.where("_at.turn = 0").drop("_at")
