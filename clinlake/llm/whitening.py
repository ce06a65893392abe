"""Whitening of embeddings: centred, turned to their principal axes, scaled to unit variance.

Entries are read on a fixed grid: ``x = floor(256 * entry)``, a whole number, so that means and
distances are exact.  The covariance is that of the distinct ``x`` vectors, so copies have no weight.

The factor R of the centred rows comes from Cholesky factors of their Gram matrices.  The rows are
divided by R, the Gram matrix of the result gives the next factor, and after a few passes the rows
are orthogonal to double precision.  The first passes add a small shift to the Gram matrix, so the
factor exists however close to dependent the columns are.  The singular values of R are those of
all rows.  A pass reads each row once and sends one small matrix a partition to be added up.

Rows whose vector is null or empty, or holds null or non-finite entries, are left out.  Shorter
vectors count as ending in zeros.  Axes without variance can't be scaled and are not returned; an
empty table, or one with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import stored

STEPS = 256
PASSES = 8
# Axes with less than this share of the largest singular value have no variance but rounding.
NO_VARIANCE = 1e-12


def on_grid(vector: Column) -> Column:
    """The vector in whole steps of 1/256, null where an entry is null or not finite or none exists."""
    values = vector.cast("array<double>")
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(values) > 0)
    return F.when(sound, F.transform(values, lambda v: F.floor(v * F.lit(float(STEPS)))))


@dataclass
class Whitening:
    """Mean, principal axes (columns, by falling variance), their variances, and the trace."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.axes / np.sqrt(self.variances)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter ones filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


def gram(grid: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``change(x)' change(x)``."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = change(matrix(batch.column(0), width))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "cells": pa.array(total.tolist(), pa.list_(pa.float64()))})

    cells = grid.select("x").mapInArrow(partition, "line int, cells array<double>").select("line", F.posexplode("cells").alias("cell", "value"))
    added = cells.groupBy("line", "cell").agg(F.sum("value")).toPandas().to_numpy()
    side = int(added[:, 0].max()) + 1
    found = np.zeros((side, side))
    found[added[:, 0].astype(int), added[:, 1].astype(int)] = added[:, 2]
    return (found + found.T) / 2


def triangular(grid: DataFrame, rows: int, mean: np.ndarray) -> np.ndarray:
    """R of the centred rows, by repeated Cholesky factors of what earlier factors left."""
    width, factor = len(mean), np.eye(len(mean))
    for _ in range(PASSES):
        inverse = np.linalg.inv(factor)
        found = gram(grid, width, lambda x, inverse=inverse: (x - mean) @ inverse)
        try:
            own, shifted = np.linalg.cholesky(found).T, False
        except np.linalg.LinAlgError:
            shift = 11 * width * (width + 1 + min(rows, 10**6)) * np.finfo(float).eps * np.linalg.norm(found, 2)
            own, shifted = np.linalg.cholesky(found + max(shift, np.finfo(float).tiny) * np.eye(width)).T, True
        factor = own @ factor
        if not shifted and np.abs(found - np.eye(width)).max() < 1e-10:
            break
    return factor


def fit(grid: DataFrame, components: int) -> Whitening | None:
    """Learn from distinct vectors ``x``; None where they have no variance."""
    width = grid.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return None
    sums = {r.at: r.total for r in grid.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("total")).collect()}
    sums, rows = np.array([sums[i] for i in range(width)], np.int64), grid.count()
    if rows < 2:
        return None
    _, lengths, axes = np.linalg.svd(triangular(grid, rows, sums / rows))
    sound = int((lengths[:components] > NO_VARIANCE * max(lengths[0], 1)).sum())
    axes = axes[:sound].T * np.sign(axes[np.arange(sound), np.abs(axes[:sound]).argmax(1)])
    return Whitening(rows, sums, axes, lengths[:sound] ** 2 / rows, float((lengths ** 2).sum() / rows)) if sound else None


def deviations(x: np.ndarray, rows: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(rows * x - sums) ** 2`` for each row; null beyond 64 bits."""
    widest = max(rows * int(np.abs(x).max(initial=0)), 0) + int(np.abs(sums).max())
    if widest ** 2 * len(sums) < 2 ** 63:
        return ((rows * x - sums) ** 2).sum(1).tolist()
    exact = ((rows * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(v) if v < 2 ** 63 else None for v in exact]


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    ``whitened`` is the coordinate, ``explained`` the component's share of all variance, ``n`` the
    number of distinct vectors learnt from, ``deviation`` the squared distance to their mean times
    ``n`` squared, and ``identity_error`` how far the covariance of the coordinates is from identity.
    """
    schema = f"key {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct())
    model = fit(distinct, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    width, found = len(model.sums), len(model.variances)
    error = float(np.abs(gram(distinct, width, model.apply) / model.rows - np.eye(found)).max())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            many = len(x) * found
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(np.repeat(np.arange(len(x)), found))), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(many, model.rows)), pa.array(np.repeat(np.array(deviations(x, model.rows, model.sums), object), found), pa.int64()),
                pa.array(model.apply(x).ravel()), pa.array(np.tile(model.variances / model.trace, len(x))), pa.array(np.full(many, error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(score, schema).withColumnRenamed("key", key)
