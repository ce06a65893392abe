"""Mixing document sources to target weights, dealt to output shards.

Sources share the total size by their weights.  A source gives at most ``most`` times its own
size; what it can't give goes to the others by weight.

The documents of a source with n documents lie in about sqrt(n) hashed blocks.  The mix draws
whole blocks in permuted order: every block as often as the target holds the whole source, then
one draw more until the rest is reached.  Where a document is too long for what is still open, the
blocks are gone through again for documents that fit, until none is left that does.
All draws are dealt to the shards by a splitting tree: at each node a random half of the
draws goes left, so that the number of each source's blocks on either side follows the
multivariate hypergeometric law and all quotas stay exact.  Draws of one block are disjoint, and
each shard is shuffled by itself.

Null or empty texts have size 0, cost nothing and fill nothing; a null source is a source of its own, after
all others.  Every draw is a hash, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.tables import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Target size of each source: one row per source, whose number is small.

    Sources stop at ``most * source_size``.  In order of the share at which each would stop, the
    first that doesn't stop fixes the size of one unit of weight for all that follow.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    parts = F.array(*map(F.lit, weights))
    rows = sizes.withColumn("source_no", F.row_number().over(by_name)) \
        .withColumn("weight", F.element_at(parts, F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)) \
        .withColumn("stops_at", most * F.col("source_size") / F.col("weight"))
    whole = Window.partitionBy()
    by_stop = Window.orderBy("stops_at", "source_no")
    before, after = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    given = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    rows = rows.withColumn("unit", (F.sum("source_size").over(whole) - given) / F.sum("weight").over(after))
    unit = F.max(F.when(F.col("unit") <= F.col("stops_at"), F.struct(-F.col("stops_at"), -F.col("source_no"), "unit"))).over(whole)["unit"]
    return rows.withColumn("target", F.least((most * F.col("source_size")).cast("double"), F.col("weight") * unit))


def tree_shard(draws: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal block draws to ``2 ** depth`` shards, a random half to each side of every node."""
    order = F.xxhash64("source_no", "block", "copy", F.lit(seed))
    # One row per block draw, about the square root of the number of documents.
    draws = draws.withColumn("place", F.row_number().over(Window.orderBy(order, "source_no", "block", "copy")) - 1) \
        .withColumn("held", F.count(F.lit(1)).over(Window.partitionBy())).withColumn("shard", F.lit(0))
    for _ in range(depth):
        left = F.ceil(F.col("held") / 2)
        right = F.col("place") >= left
        draws = draws.select(
            "source_no", "block", "copy", (2 * F.col("shard") + right.cast("int")).alias("shard"),
            F.when(right, F.col("place") - left).otherwise(F.col("place")).alias("place"),
            F.when(right, F.col("held") - left).otherwise(left).alias("held"))
    return draws.select("source_no", "block", "copy", "shard")


def filled(placed: DataFrame, rests: DataFrame, seed: int) -> DataFrame:
    """``placed`` with ``extra``: whether a document is drawn once more, to fill the ``rest`` of its source.

    Each pass takes documents in permuted order up to the first that is too long.  The next pass has
    only shorter ones, so passes grow in number with the logarithm of the longest document.
    """
    columns = placed.columns
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", F.lit(seed + 1)), "block")
    in_order = Window.partitionBy("source_no", "block").orderBy(F.xxhash64("key", F.lit(seed + 3)), "key").rowsBetween(Window.unboundedPreceding, 0)
    open_ = placed.join(F.broadcast(rests), "source_no")
    parts = []
    while True:
        blocks = open_.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
        blocks = blocks.select("source_no", "block", (F.sum("words").over(permuted) - F.col("words")).alias("before"))
        passed = F.col("before") + F.sum("size").over(in_order)
        tried = checkpointed(open_.join(blocks, ["source_no", "block"]).withColumn("extra", (F.col("rest") > 0) & (passed <= F.col("rest"))).drop("before"))
        rests = checkpointed(tried.groupBy("source_no").agg((F.first("rest") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("left")))
        tried = tried.join(F.broadcast(rests), "source_no")
        fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("left"))
        parts.append(tried.where(~fits).select(*columns, "extra"))
        open_ = tried.where(fits).select(*columns, F.col("left").alias("rest"))
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, parts)


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (1, 2, 3),
        most: int = 3, depth: int = 4, seed: int = 11) -> DataFrame:
    """How often and to which shards each document goes.

    Returns ``(key, source, size, source_size, target, shards)``, one row per input row; ``shards``
    has an entry for each copy and is empty for documents left out.
    """
    rows = checkpointed(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    sources = checkpointed(source_targets(totals, weights, most).withColumn("blocks", F.ceil(F.sqrt("docs")))
                           .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                           .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    named = sources.select(F.col("source").alias("name"), "source_no", "source_size", "target", "blocks")
    placed = rows.join(named, F.col("source").eqNullSafe(F.col("name"))) \
        .withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks"))).drop("name", "blocks")

    taken = filled(placed, sources.select("source_no", "rest"), seed)
    blocks = checkpointed(taken.groupBy("source_no", "block").agg(F.max("extra").cast("int").alias("more")).join(F.broadcast(sources.select("source_no", "whole")), "source_no")
                          .select("source_no", "block", F.col("whole").cast("int").alias("whole"), (F.col("whole") + F.col("more")).cast("int").alias("copies")))
    draws = blocks.where("copies > 0").select("source_no", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    dealt = tree_shard(draws, depth, seed + 2).groupBy("source_no", "block") \
        .agg(F.array_sort(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    taken = taken.join(blocks.select("source_no", "block", "whole").join(dealt, ["source_no", "block"], "left"), ["source_no", "block"])
    shards = F.when(F.col("extra"), F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.col("whole")))
    none = F.array().cast("array<int>")
    return taken.select(F.col("key").alias(key), "source", "size", "source_size", "target", F.coalesce(shards, none).alias("shards"))


def dealt_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed documents themselves: a row for each copy, by shard, shuffled inside each shard."""
    copies = mix(docs, key=key, **options).select(F.col(key).alias("_key"), F.explode("shards").alias("_shard"))
    rows = docs.join(copies, docs[key] == copies["_key"])
    return rows.repartition("_shard", F.pmod(F.xxhash64("_key"), F.lit(16))) \
        .sortWithinPartitions("_shard", F.xxhash64("_key", "_shard")).drop("_key", "_shard")
