"""Whitening of embeddings: their leading components, decorrelated and scaled.

Sums and covariances over all distinct vectors are added up by Spark; only
tables as large as the dimension and its square reach the driver, which finds
the components (``spectral``) and sends them to all tasks.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.llm.columns import stored
from parlour.llm.spectral import EPS, eigenvectors
from parlour.llm.subwords import ship_package

SCALE = 256
LONG = 2**63


def _steps(vector: Column) -> Column:
    """Entries in whole steps of 1/256, or null if one is null or not finite."""
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~wrong, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; Python's own, which don't overflow, if some are large."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    large = rows.size and max(rows.max(), -int(rows.min())) > 2**24
    return rows.astype(object) if large else rows


def _summed(fit: DataFrame, width: int, parts, size: int, kind: str) -> list:
    """Sum over all vectors of the ``size`` numbers that ``parts`` gives for a
    matrix of them, as ``kind``."""
    whole = kind.startswith("decimal")

    def add(batches):
        total = sum(parts(_matrix(b["x"], width)) for b in batches if len(b))
        if np.ndim(total):
            values = [Decimal(int(v)) for v in total] if whole else total.astype("f8")
            yield pa.RecordBatch.from_pydict({
                "at": pa.array(np.arange(size)),
                "v": pa.array(values, pa.decimal128(38, 0) if whole else pa.float64())})

    found = fit.select("x").mapInArrow(add, f"at bigint, v {kind}") \
        .groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()
    return [r["v"] for r in found]


def whitened_components(table: DataFrame, vector: str = "embedding", vector_id: str = "vec_id",
                        components: int = 4) -> DataFrame:
    """The leading ``components`` of every vector, one row each.

    Entries count in whole steps of 1/256, rounded down. Every distinct vector
    counts once for the mean and the covariance. Returns ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times n squared, exact; null
    where a long can't hold it), ``whitened`` (unit variance, uncorrelated),
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity at most).

    Null vectors and those with a null or infinite entry are left out, as are
    those whose length isn't the most frequent one. Components without variance
    have no rows, so equal vectors alone give none. Repeated rows repeat their
    result. An empty table gives an empty result; other columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    id_type = table.schema[vector_id].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    rows = table.select(F.col(vector_id).alias("vec_id"), _steps(F.col(vector)).alias("x")) \
        .filter("size(x) > 0")
    every = stored(rows.select("x").distinct(), "distinct-vectors")
    widths = every.groupBy(F.size("x").alias("width")).count() \
        .orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width, n = widths
    fit = every.filter(F.size("x") == width)

    sums = [int(v) for v in _summed(fit, width, lambda x: x.sum(axis=0), width, "decimal(38,0)")]
    centre = [(2 * s + n) // (2 * n) for s in sums]  # nearest whole steps to the mean
    rest = np.array([(s - c * n) / n for s, c in zip(sums, centre)])

    def products(x):
        near = (x - np.array(centre, x.dtype)).astype("f8")
        return (near.T @ near).ravel()

    spread = np.array(_summed(fit, width, products, width * width, "double")).reshape(width, width)
    covariance = spread / n - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    count = int((values[:components] > width * EPS * trace).sum())
    if not count:
        return spark.createDataFrame([], schema)
    scaled = vectors[:, :count] / np.sqrt(values[:count])

    def white(x):
        return ((x - np.array(centre, x.dtype)).astype("f8") - rest) @ scaled

    def moments(x):
        w = white(x)
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0)])

    found = np.array(_summed(fit, width, moments, count * (count + 1), "double")) / n
    mean = found[count * count:]
    identity = found[:count * count].reshape(count, count) - np.outer(mean, mean)
    error = float(np.abs(identity - np.eye(count)).max())
    explained = values[:count] / trace
    squares = sum(s * s for s in sums)

    def project(batches):
        for batch in batches:
            x = _matrix(batch["x"], width)
            reach = int(np.abs(x).max(initial=0)) * width
            wide = max(reach, *map(abs, sums)) * reach >= LONG
            own = x.astype(object) if wide else x  # which may overflow
            dots = zip((own * own).sum(axis=1).tolist(), (own @ np.array(sums, own.dtype)).tolist())
            far = [n * n * a - 2 * n * b + squares for a, b in dots]
            far = pa.array([d if d < LONG else None for d in far], pa.int64())
            again = pa.array(np.repeat(np.arange(len(x)), count))
            size = len(again)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(again), pa.array(np.tile(np.arange(1, count + 1, dtype="i4"), len(x))),
                 pa.array(np.full(size, n, "i8")), far.take(again), pa.array(white(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                       "identity_error"])

    return rows.filter(F.size("x") == width).mapInArrow(project, schema)
