"""Near-duplicate vectors by cosine, compared tile by tile in 8-bit integers.

Vectors are compared when their labels are equal and not null.  Each is scaled to unit length and
rounded to 8-bit integers; the length of what rounding lost is kept.  A tile is the product of two
blocks of rounded vectors, which is exact, and by the triangle inequality the true cosine lies
within the lost lengths of it.  Only pairs whose interval holds the threshold are computed
again, in double precision.

Equal vectors of a label are one node with a count, so copies add no pairs.  A task holds two
blocks, never a whole label, and returns link counts and a spanning forest of its links, never the
links themselves.

Null vectors, zero vectors and vectors with null or non-finite parts, and rows without a label,
link with nothing and are their own component.  Vectors of different lengths don't link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.graph import components
from clinlake.llm.tables import checkpointed

BLOCK = 2048
LEVELS = 127


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale that restores them, and the length lost, for each row."""
    scale = np.abs(unit).max(1) / LEVELS
    steps = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.sqrt(((unit - steps * scale[:, None]) ** 2).sum(1))
    return steps, scale, lost


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows reach the cosine ``threshold``."""
    units = [v / np.sqrt((v * v).sum(1))[:, None] for v in (left, right)]
    (a, scale_a, lost_a), (b, scale_b, lost_b) = map(rounded, units)
    # Products of 8-bit integers are exact in single precision up to 1,040 parts, beyond in double.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    cosines = (a.astype(exact) @ b.astype(exact).T) * scale_a[:, None] * scale_b
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|.
    error = lost_a[:, None] + (1 + lost_a[:, None]) * lost_b + 1e-6
    near = cosines - error >= threshold
    rows, cols = np.nonzero(~near & (cosines + error >= threshold))
    for i in range(0, len(rows), 100_000):
        r, c = rows[i:i + 100_000], cols[i:i + 100_000]
        lengths = np.sqrt((left[r] ** 2).sum(1)) * np.sqrt((right[c] ** 2).sum(1))
        near[r, c] = (left[r] * right[c]).sum(1) / lengths >= threshold
    return near


def forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links of ``near`` that connect what all its links connect; columns count on after the rows."""
    n, m = near.shape
    links, open_rows = [], np.ones(n, bool)
    open_cols = np.ones(m, bool)
    for start in range(n):
        if not open_rows[start] or not near[start].any():
            continue
        open_rows[start], rows = False, [start]
        while rows:
            row = rows.pop()
            for col in np.flatnonzero(near[row] & open_cols):
                open_cols[col] = False
                links.append((row, n + col))
                for other in np.flatnonzero(near[:, col] & open_rows):
                    open_rows[other] = False
                    links.append((other, n + col))
                    rows.append(other)
    return links


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.93, block: int = BLOCK) -> DataFrame:
    """``(key, n_links, component_id)`` for every vector.

    ``n_links`` counts the other vectors within ``threshold``; ``component_id`` is the smallest key
    that links lead to.  Keys must be unique.
    """
    values = F.col("vector").cast("array<double>")
    sound = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("sound", sound & F.col("label").isNotNull()) \
        .withColumn("digest", F.when(F.col("sound"), F.xxhash64("vector"))).withColumn("parts", F.size("vector"))
    nodes = checkpointed(rows.where("sound").groupBy("label", "parts", "digest", "vector").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies")))
    sizes = nodes.groupBy("label", "parts").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = nodes.join(sizes, ["label", "parts"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = placed.select("label", "parts", "node", "copies", "vector", "block", others) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        own = tile.sort_values("node")
        low, high = own[own.block == own.low], own[own.block == own.high]
        x, y = (np.array(part.vector.tolist(), float).reshape(len(part), -1) for part in (low, high))
        same = low.low.iloc[0] == low.high.iloc[0] if len(low) else False
        if not len(low) or not len(high):
            return pd.DataFrame({"node": [], "n": [], "to": []}).astype("int64")
        near = linked(x, y, threshold)
        if same:
            np.fill_diagonal(near, False)
        names = np.concatenate([low.node, high.node])
        counts = [(low.node, near @ high.copies.to_numpy(float))] + ([] if same else [(high.node, near.T @ low.copies.to_numpy(float))])
        links = np.array(forest(near), np.int64).reshape(-1, 2)
        found = pd.DataFrame({"node": np.concatenate([c[0] for c in counts]), "n": np.concatenate([c[1] for c in counts]).astype("int64"), "to": -1})
        found["to"] = found.node
        joined = pd.DataFrame({"node": names[links[:, 0]], "n": 0, "to": names[links[:, 1]]})
        return pd.concat([found[found.n > 0], joined])

    found = checkpointed(tiles.groupBy("label", "parts", "low", "high").applyInPandas(compare, "node long, n long, to long"))
    groups = components(found.where("node != to"), "node", "to")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "digest", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return rows.join(nodes, ["label", "digest", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component_id"))
