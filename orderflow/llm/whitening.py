"""Whiten embedding vectors with covariances that come from squares alone.

The covariance of two dimensions is half of what the variance of their sum exceeds
their own variances by. So every task adds up one kind of number, exact squares of
centred integers, for each dimension and each sum of two dimensions. The sums merge in
any order without rounding, and equal inputs give equal components on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.workspace import Workspace

#: Steps per unit to which entries are rounded down.
STEPS = 256
COMPONENTS = 4

_BLOCK = 512
_LOW_BITS = 26
#: Sums over a block of squares of numbers below this fit 64 bits in every part.
_EXACT = 1 << 51


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries of each usable vector as counts of steps.

    Vectors that are null, or hold null or non-finite entries, are left out.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries")).filter(usable)
    return rows.select("vec_id", F.transform("entries", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrices(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The vectors of a batch as rows, in blocks; shorter ones end in zeros."""
    for first in range(0, len(column), _BLOCK):
        part = column.slice(first, _BLOCK)
        lengths = np.diff(part.offsets.to_numpy())
        rows = np.zeros((len(part), width), np.int64)
        rows[np.arange(width) < lengths[:, None]] = part.flatten().to_numpy()
        yield rows


def _square_sums(numbers: np.ndarray) -> np.ndarray:
    """Exact sums of squares per column, as Python integers."""
    high, low = numbers >> _LOW_BITS, numbers & ((1 << _LOW_BITS) - 1)
    sums = [(a * b).sum(0).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return (sums[0] << 2 * _LOW_BITS) + (sums[1] << _LOW_BITS + 1) + sums[2]


def _sums(x: np.ndarray) -> np.ndarray:
    """Exact sums per column, as Python integers."""
    return ((x >> 32).sum(0).astype(object) << 32) + (x & ((1 << 32) - 1)).sum(0)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``: centred values times ``n``, whole and exact."""
    peak = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    return n * x - sums.astype(np.int64) if peak < _EXACT else n * x.astype(object) - sums


def _totals(fit: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over all vectors of the whole numbers that ``measure`` gives for a block."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(x) for batch in batches for x in _matrices(batch["x"], width))
        if not np.isscalar(total):
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], names=["place", "total"])

    rows = fit.select("x").mapInArrow(per_task, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([int(r.total) for r in sorted(rows.collect())], object)


def covariance(fit: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums per dimension and covariance matrix of distinct vectors ``x``.

    One row per pair of dimensions reaches Spark's driver, whatever the number of vectors.
    """
    n, *sums = _totals(fit, width, lambda x: np.array([len(x), *_sums(x)], object))
    sums = np.array(sums, object)

    def squares(x: np.ndarray) -> np.ndarray:
        d = _centred(x, n, sums)
        return np.concatenate([_square_sums(d), *[_square_sums(d[:, i : i + 1] + d[:, i + 1 :]) for i in range(width - 1)]])

    own, pairs = np.split(_totals(fit, width, squares), [width])
    found = np.zeros((width, width))
    found[np.diag_indices(width)] = [v / n**3 for v in own]
    i, j = np.triu_indices(width, 1)
    found[i, j] = found[j, i] = [(both - a - b) / (2 * n**3) for both, a, b in zip(pairs, own[i], own[j])]
    return n, sums, found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Vectors on their principal components, each scaled to variance 1.

    Count, means and covariances are over the distinct vectors, so copies weigh
    nothing; all usable rows of ``vectors`` (``vec_id``, ``embedding``) are returned,
    repeated ones and null ids too. Shorter vectors count as ending in zeros. A
    component without variance has null as ``whitened``.

    Returns a row per vector and component: ``vec_id``, ``component`` from 1,
    ``n``, ``deviation`` (exact squared distance from the mean, times ``n`` squared),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, how far the covariances of ``whitened`` are from the identity.
    """
    space = Workspace(vectors.sparkSession, "whitening")
    rows = whole_vectors(vectors)
    fit = space.store(rows.select("x").distinct(), "distinct")
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    if width == 0:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    n, sums, matrix = covariance(fit, width)
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    flat = variances <= 1e-12 * np.trace(matrix)
    scaled = np.divide(axes, n * np.sqrt(np.where(flat, 1, variances)))
    explained = np.where(flat, 0, variances / (np.trace(matrix) or 1))
    count = len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for x in _matrices(batch["x"], width):
                centred = _centred(x, n, sums)
                deviation = [Decimal(int(v)) for v in _square_sums(centred.T)]
                whitened = centred.astype(np.float64) @ scaled
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].slice(first, len(x)).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(whitened.ravel(), mask=np.tile(flat, len(x))),
                    pa.array(np.tile(explained, len(x))),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained"])
                first += len(x)

    return rows.mapInArrow(project, schema).withColumn("identity_error", F.lit(_identity_error(fit, width, n, sums, scaled, flat)))


def _identity_error(fit: DataFrame, width: int, n: int, sums: np.ndarray, scaled: np.ndarray, flat: np.ndarray) -> float:
    """Largest difference between the covariances of the whitened distinct vectors and the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((scaled.shape[1],) * 2)
        for batch in batches:
            for x in _matrices(batch["x"], width):
                whitened = _centred(x, n, sums).astype(np.float64) @ scaled
                total += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    rows = fit.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.array([r.total for r in sorted(rows.collect())]).reshape(len(flat), -1) / n
    return float(np.abs(found - np.eye(len(flat)))[~flat][:, ~flat].max(initial=0))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings on their first four whitened components."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
