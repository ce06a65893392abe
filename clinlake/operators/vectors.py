"""Nearest-neighbour search of query vectors against a vector collection.

Exact search is a blocked nested-loop join: queries and collection rows are
hash-assigned to blocks of bounded size, each (query block, collection block)
pair is one cogroup task that computes its distance matrix with NumPy and
emits only the ``k`` best rows per query, and a final per-query top-``k``
merges the blocks.  Blocks are as large as a worker's memory allows, because each
side is copied once for every block of the other.  No (query, row) pair is ever materialised as a Spark
row, no side is broadcast, and no task holds more than one block of each.

Approximate search uses an inverted-file layout: the collection is stored by
cell, the nearest of a bounded set of centroids (k-means centres fitted with
MLlib on a bounded sample).  Each query probes its nearest cells, as many as a
sample of queries needs to find its true neighbours, and the same blocked
kernel runs per cell, so a query only meets the rows of the cells it probes.  Hot cells are split into several blocks.  Queries
left with fewer than ``k`` candidates fall back to exact search, so counts
never fall short while comparable rows exist.

Vectors are comparable only when their lengths match; distance is the sum of
squared element differences with elements widened to double.  Ties go to
the smaller row id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.sources.io import write_table

BLOCK_ROWS = 2048
# Vector elements in a block of exact search: 64 MB in double precision.
BLOCK_VALUES = 1 << 23
HITS_SCHEMA = "qid long, rid long, distance double"
HITS = pa.schema([("qid", pa.int64()), ("rid", pa.int64()), ("distance", pa.float64())])


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if len(vectors) == 0:
        return np.zeros((0, 0))
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return values.astype(np.float64).reshape(len(vectors), len(values) // len(vectors))


def block_top_k(qids: np.ndarray, q: np.ndarray, rids: np.ndarray, c: np.ndarray, k: int) -> pd.DataFrame:
    """Exact ``k`` nearest rows for each query of a block (ties to smaller row id).

    Candidates are screened with the fast ``|q|^2 + |c|^2 - 2 q.c`` form, then
    the survivors' distances are recomputed as plain sums of squared
    differences, which is the reported value.
    """
    if len(qids) == 0 or len(rids) == 0:
        return pd.DataFrame({"qid": [], "rid": [], "distance": []})
    kk = min(k, len(rids))
    qn = (q * q).sum(axis=1)
    cn = (c * c).sum(axis=1)
    out_q, out_r, out_d = [], [], []
    step = max(1, 4_000_000 // max(len(rids), 1))
    for s in range(0, len(qids), step):
        qs = q[s:s + step]
        approx = qn[s:s + step, None] + cn[None, :] - 2.0 * (qs @ c.T)
        kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
        slack = 1e-9 * np.maximum(1.0, np.abs(kth))
        for i in range(len(qs)):
            cand = np.nonzero(approx[i] <= kth[i] + slack[i])[0]
            diff = c[cand] - qs[i]
            exact = (diff * diff).sum(axis=1)
            order = np.lexsort((rids[cand], exact))[:kk]
            out_q.append(np.full(len(order), qids[s + i], dtype=np.int64))
            out_r.append(rids[cand][order])
            out_d.append(exact[order])
    return pd.DataFrame({
        "qid": np.concatenate(out_q),
        "rid": np.concatenate(out_r).astype(np.int64),
        "distance": np.concatenate(out_d),
    })


def _kernel(k: int):
    def run(_key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        hits = block_top_k(queries["qid"].to_numpy(), _matrix(queries["vec"]), rows["rid"].to_numpy(), _matrix(rows["vec"]), k)
        return pa.Table.from_pandas(hits, HITS, preserve_index=False)
    return run


def _prepare(df: DataFrame, id_col: str, vec_col: str, alias: str) -> DataFrame:
    return df.where(F.col(vec_col).isNotNull()).select(
        F.col(id_col).cast("long").alias(alias),
        F.col(vec_col).alias("vec"),
        F.size(vec_col).alias("dim"),
    )


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def search_blocks(n_queries: int, n_rows: int, block_rows: int, parallel: int) -> tuple[int, int]:
    """How many blocks to cut queries and rows into: as few as keep blocks in bounds and all tasks busy."""
    busy = min(2 * parallel, _blocks(n_queries, 64))
    return max(_blocks(n_queries, block_rows), busy), _blocks(n_rows, block_rows)


def blocked_search(
    queries: DataFrame, rows: DataFrame, k: int, keys: list[str], q_blocks, r_blocks
) -> DataFrame:
    """Top-``k`` per query within matching ``keys`` groups, blocked on both sides.

    ``q_blocks`` / ``r_blocks`` are Columns giving the number of blocks of the
    query and row side of each group; each query is copied to every row block
    of its group and each row to every query block, and the kernel runs once
    per (group, query block, row block).
    """
    q = queries.withColumn("_qb", F.pmod(F.xxhash64("qid"), q_blocks.cast("long")))
    q = q.withColumn("_rb", F.explode(F.sequence(F.lit(0).cast("long"), r_blocks.cast("long") - 1)))
    r = rows.withColumn("_rb", F.pmod(F.xxhash64("rid"), r_blocks.cast("long")))
    r = r.withColumn("_qb", F.explode(F.sequence(F.lit(0).cast("long"), q_blocks.cast("long") - 1)))
    group = [*keys, "_qb", "_rb"]
    hits = (
        q.select(*group, "qid", "vec").groupBy(*group)
        .cogroup(r.select(*group, "rid", "vec").groupBy(*group))
        .applyInArrow(_kernel(k), HITS_SCHEMA)
    )
    return hits


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("distance").asc(), F.col("rid").asc())
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def exact_nearest(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 4,
    query_id: str = "request_id",
    row_id: str = "chunk_id",
    vector: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """``(query_id, rank, row_id, distance)``: the exact ``k`` nearest rows per query.

    Blocks hold ``block_rows`` vectors, by default as many as make ``BLOCK_VALUES`` elements.
    """
    spark = queries.sparkSession
    q = _prepare(queries, query_id, vector, "qid")
    r = _prepare(rows, row_id, vector, "rid")
    (n_q, q_dim), (n_r, r_dim) = (side.agg(F.count(F.lit(1)), F.max("dim")).first() for side in (q, r))
    widest = max(q_dim or 1, r_dim or 1)
    q_blocks, r_blocks = search_blocks(n_q, n_r, block_rows or max(1, BLOCK_VALUES // widest), spark.sparkContext.defaultParallelism)
    hits = blocked_search(q, r, k, ["dim"], F.lit(q_blocks), F.lit(r_blocks))
    return _finish(rank_hits(hits, k), query_id, row_id)


def _finish(ranked: DataFrame, query_id: str, row_id: str) -> DataFrame:
    return ranked.select(
        F.col("qid").alias(query_id),
        F.col("rank").cast("int").alias("rank"),
        F.col("rid").alias(row_id),
        "distance",
    )


# -- approximate search --------------------------------------------------------

def _nearest_cells(vectors: pd.Series, dims: pd.Series, centroids: dict, nprobe: int) -> pd.Series:
    out = []
    for v, d in zip(vectors, dims):
        cents = centroids.get(int(d))
        if cents is None:
            out.append([])
            continue
        x = np.asarray(v, dtype=np.float64)
        dist = ((cents - x) ** 2).sum(axis=1)
        n = min(nprobe, len(dist))
        out.append(np.argsort(dist, kind="stable")[:n].astype(np.int32).tolist())
    return pd.Series(out)


# Training rows per centroid when fitting the inverted-file cells; larger collections are sampled.
TRAIN_ROWS_PER_LIST = 256


def train_centroids(rows: DataFrame, n_lists: int, seed: int = 7) -> dict[int, np.ndarray]:
    """k-means cell centres per vector length, fitted with MLlib on a bounded sample.

    Only the centres (at most ``n_lists`` per length) reach the driver.
    """
    centroids: dict[int, np.ndarray] = {}
    for row in rows.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect():
        d, n = int(row["dim"]), int(row["n"])
        k = max(1, min(n_lists, n))
        subset = rows.where(F.col("dim") == d)
        fraction = min(1.0, TRAIN_ROWS_PER_LIST * k / n)
        if fraction < 1.0:
            subset = subset.sample(fraction=fraction, seed=seed)
        features = subset.select(array_to_vector(F.col("vec").cast("array<double>")).alias("features"))
        if k == 1:
            centroids[d] = np.stack([np.asarray(features.first()["features"].toArray(), dtype=np.float64)])
            continue
        model = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features").fit(features)
        centroids[d] = np.stack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    return centroids


# Share of true neighbours that the probed cells shall hold, and the queries on which it is measured.
RECALL = 0.97
TUNING_QUERIES = 256


class VectorIndex:
    """A stored collection in which similar vectors lie together, one folder for each cell.

    Cells are the k-means centres of the vectors of one length, about the square root of their number
    and at most ``max_lists``, so what tasks know of them has a fixed size.
    """

    def __init__(self, rows: DataFrame, name: str, root: str | None = None, row_id: str = "chunk_id",
                 vector: str = "embedding", lists: int | None = None, max_lists: int = 4096):
        prepared = _prepare(rows, row_id, vector, "rid")
        n_lists = lists or max(1, min(max_lists, math.isqrt(prepared.count())))
        self.centroids = prepared.sparkSession.sparkContext.broadcast(train_centroids(prepared, n_lists))
        placed = prepared.withColumn("cell", self.cells(1)(F.col("vec"), F.col("dim"))[0])
        self.rows = write_table(placed.repartition("dim", "cell"), "index", name, root, folders=("dim", "cell"))

    def cells(self, n_probe: int):
        """A function of a vector and its length: the ``n_probe`` nearest cells, nearest first."""
        centroids = self.centroids

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def nearest(vectors: pd.Series, dims: pd.Series) -> pd.Series:
            return _nearest_cells(vectors, dims, centroids.value, n_probe)
        return nearest

    def probes_for(self, queries: DataFrame, k: int, recall: float = RECALL) -> int:
        """How many cells a query must look into to meet its ``k`` nearest rows with probability ``recall``.

        Measured by exact search for a bounded sample of the queries: the rank of the cell in which
        each true neighbour lies.
        """
        sample = queries.orderBy(F.xxhash64("qid")).limit(TUNING_QUERIES)
        rows = self.rows.select("rid", "vec", "dim")
        hits = rank_hits(blocked_search(sample, rows, k, ["dim"], F.lit(1), F.lit(_blocks(self.rows.count(), BLOCK_ROWS))), k)
        order = sample.select("qid", self.cells(max(map(len, self.centroids.value.values()), default=1))(F.col("vec"), F.col("dim")).alias("order"))
        places = hits.join(self.rows.select("rid", "cell"), "rid").join(order, "qid").select(F.array_position("order", F.col("cell")).alias("place"))
        return int(places.agg(F.percentile("place", F.lit(recall)).alias("p")).select(F.ceil("p")).first()[0] or 1)


def approx_nearest(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 4,
    query_id: str = "request_id",
    row_id: str = "chunk_id",
    vector: str = "embedding",
    lists: int | None = None,
    nprobe: int | None = None,
    max_lists: int = 4096,
    block_rows: int = BLOCK_ROWS,
    root: str | None = None,
) -> DataFrame:
    """Approximate ``k`` nearest rows per query with a stored index of cells.

    A query meets only the rows of its nearest cells, as many as the index finds it needs.  That
    number grows far slower than the number of cells, so the share of the collection that a query
    reads falls as the collection grows.  Distances are exact for the rows returned.
    """
    q = _prepare(queries, query_id, vector, "qid")
    index = VectorIndex(rows, f"{row_id}_cells", root, row_id, vector, lists, max_lists)
    r_cells = index.rows
    r = r_cells.select("rid", "vec", "dim")
    q_cells = q.withColumn("cell", F.explode(index.cells(nprobe or index.probes_for(q, k))(F.col("vec"), F.col("dim"))))
    sizes = r_cells.groupBy("dim", "cell").agg(F.count(F.lit(1)).alias("_rows"))
    q_sizes = q_cells.groupBy("dim", "cell").agg(F.count(F.lit(1)).alias("_queries"))
    plan = sizes.join(q_sizes, on=["dim", "cell"], how="inner").select(
        "dim", "cell",
        F.ceil(F.col("_rows") / F.lit(block_rows)).alias("_rblocks"),
        F.ceil(F.col("_queries") / F.lit(block_rows)).alias("_qblocks"),
    )
    plan = F.broadcast(plan)  # one row per cell: at most max_lists per vector length
    qp = q_cells.join(plan, on=["dim", "cell"], how="inner")
    rp = r_cells.join(plan, on=["dim", "cell"], how="inner")
    ranked = write_table(rank_hits(_blocked_by_plan(qp, rp, k), k), "index", f"{row_id}_hits", root)

    # Queries with fewer than k candidates while more comparable rows exist: exact search.
    per_dim = r_cells.groupBy("dim").agg(F.count(F.lit(1)).alias("_avail"))
    got = ranked.groupBy("qid").agg(F.count(F.lit(1)).alias("_got"))
    short = (
        q.join(per_dim, on="dim", how="inner")
        .join(got, on="qid", how="left")
        .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_avail"), F.lit(k)))
        .select("qid", "vec", "dim")
    )
    n_short = short.count()
    if not n_short:
        return _finish(ranked, query_id, row_id)
    exact_hits = blocked_search(short, r, k, ["dim"], F.lit(_blocks(n_short, block_rows)), F.lit(_blocks(r.count(), block_rows)))
    redo = rank_hits(exact_hits, k)
    kept = ranked.join(short.select("qid"), on="qid", how="left_anti")
    return _finish(kept.unionByName(redo), query_id, row_id)


def _blocked_by_plan(qp: DataFrame, rp: DataFrame, k: int) -> DataFrame:
    q = qp.withColumn("_qb", F.pmod(F.xxhash64("qid"), F.col("_qblocks")))
    q = q.withColumn("_rb", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rblocks") - 1)))
    r = rp.withColumn("_rb", F.pmod(F.xxhash64("rid"), F.col("_rblocks")))
    r = r.withColumn("_qb", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_qblocks") - 1)))
    group = ["dim", "cell", "_qb", "_rb"]
    return (
        q.select(*group, "qid", "vec").groupBy(*group)
        .cogroup(r.select(*group, "rid", "vec").groupBy(*group))
        .applyInArrow(_kernel(k), HITS_SCHEMA)
    )
