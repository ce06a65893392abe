"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every end of a link; the component is its smallest node.

    Each pass hangs every node below its smallest neighbour, follows two steps up, and joins the
    nodes that met, so a group loses at least half of its nodes a pass.  The smallest node of a
    group never moves.  Only grouped and joined tables are used, nothing reaches the driver but
    whether links are left.
    """
    edges = stored(links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct())
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        up = edges.groupBy(F.col("b").alias("low")).agg(F.min("a").alias("top"))
        above = up.select(F.col("low").alias("top"), F.col("top").alias("higher"))
        up = stored(up.join(above, "top", "left").select("low", F.coalesce("higher", "top").alias("top")))
        found = found.join(up, found.component == up.low, "left").select(
            "node", F.coalesce("top", "component").alias("component"))
        found = stored(found)
        for end in ("a", "b"):
            moved = up.select(F.col("low").alias(end), F.col("top").alias("to"))
            edges = edges.join(moved, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return found
