"""Whitening of embeddings with exact second moments, counted on bit planes.

Entries are rounded down to integers on a fixed grid. For a batch of vectors, every dimension is shifted to
start at zero and cut into bit planes, each packed over the rows into 64-bit words. The number of ones that
two planes share, weighted by both planes' values, adds up to the exact sum of products of two dimensions.
A constant dimension of ones gives sums and row count the same way. Only these sums, whose number depends
on the dimensions alone, are added up by Spark and reach the driver, where they are centred as integers
before the eigenvectors are taken: neither a large common offset nor the order of rows costs a digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import stored

SCALE = 64
# Entries of more than this are held there; their products then fit the 38 digits of the sums.
LARGEST = 2**50
WIDTHS = (1, 2, 4, 8)
EXACT = 1 << 62
ROWS = 1 << 13


@dataclass
class Whitening:
    """``rows`` distinct vectors with integer ``sums``; ``components`` (one per row) by falling ``eigenvalues``."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def quantised(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``dimensions`` and ``code`` of every usable vector: ``floor(scale * entry)`` in the narrowest
    integers that hold the vector, so equal codes mean equal vectors. Null vectors and those with null or
    non-finite entries are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = batch.column(0), []
            for row in batch.column(1):
                entries = None if not row.is_valid else row.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if entries is None or not np.isfinite(entries).all():
                    codes.append(None)
                    continue
                whole = np.clip(np.floor(scale * entries), -LARGEST, LARGEST).astype(np.int64)
                width = next(w for w in WIDTHS if not len(whole) or max(whole.max(), ~whole.min()) < 1 << (8 * w - 1))
                codes.append(bytes([width]) + whole.astype(f"<i{width}").tobytes())
            yield pa.record_batch([ids, batch.column(1).value_lengths(), pa.array(codes, pa.binary())], names=["vec_id", "dimensions", "code"])

    entries = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).cast("array<double>"))
    return entries.mapInArrow(run, "vec_id long, dimensions int, code binary").where(F.col("code").isNotNull())


def unpacked(codes: pa.Array, dimensions: int) -> np.ndarray:
    """The integers of many codes, one row each."""
    raw = codes.to_pylist()
    width = np.array([c[0] for c in raw], np.int64)
    out = np.zeros((len(raw), dimensions), np.int64)
    for w in WIDTHS:
        at = np.flatnonzero(width == w)
        out[at] = np.frombuffer(b"".join(raw[k][1:] for k in at), f"<i{w}").reshape(len(at), dimensions)
    return out


def products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of each product of two columns, by counting shared ones of bit planes."""
    low = vectors.min(axis=0)
    shifted = (vectors - low).astype(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    padded = np.zeros((bits, vectors.shape[1], -(-len(vectors) // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((shifted >> np.uint64(b)).astype(np.uint8).T & 1, axis=1)
        padded[b, :, : packed.shape[1]] = packed
    planes = padded.view(np.uint64)
    total = np.zeros((vectors.shape[1],) * 2, object)
    for a in range(bits):
        for b in range(a, bits):
            shared = np.stack([np.bitwise_count(planes[b] & plane).sum(axis=1, dtype=np.int64) for plane in planes[a]])
            weighted = shared.astype(object) << (a + b)
            total += weighted if a == b else weighted + weighted.T
    low, sums = low.astype(object), shifted.astype(object).sum(axis=0) if bits > 40 else shifted.sum(axis=0).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(vectors) * np.outer(low, low)


def moments(distinct: DataFrame, dimensions: int) -> tuple[int, list[int], list[list[int]]]:
    """Row count, sums and sums of products over all vectors, exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                x = unpacked(batch.column(0)[at : at + ROWS], dimensions)
                total += products(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        i, j = np.triu_indices(dimensions + 1)
        sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "value"])

    total = [[0] * (dimensions + 1) for _ in range(dimensions + 1)]
    parts = distinct.select("code").mapInArrow(run, "i int, j int, value decimal(38,0)")
    for row in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[row["i"]][row["j"]] = total[row["j"]][row["i"]] = int(row["value"])
    return total[-1][-1], total[-1][:-1], [row[:-1] for row in total[:-1]]


def fit(distinct: DataFrame, dimensions: int, components: int) -> Whitening:
    """Eigenvectors of the covariance of all vectors; those without variance are no components."""
    n, sums, squares = moments(distinct, dimensions)
    covariance = np.array([[(n * v - sums[i] * sums[j]) / max(n * n, 1) for j, v in enumerate(row)] for i, row in enumerate(squares)])
    values, vectors = np.linalg.eigh(covariance.reshape(dimensions, dimensions))
    values, vectors = values[::-1], vectors.T[::-1]
    kept = int(np.sum(values[:components] > max(values.max(initial=0), 0) * dimensions * np.finfo(float).eps))
    return Whitening(n, sums, vectors[:kept], values[:kept], values[:kept] / max(np.trace(covariance), np.finfo(float).tiny))


def _centred(vectors: np.ndarray, model: Whitening) -> np.ndarray:
    """``rows * vector - sums``, as 64-bit integers where they hold it and as Python's otherwise."""
    middle = [s // model.rows for s in model.sums]
    left = np.array([s - model.rows * m for s, m in zip(model.sums, middle, strict=True)], np.int64)
    near = vectors - np.array(middle, np.int64)
    if (int(np.abs(near).max(initial=0)) + 1) * model.rows >= EXACT:
        near, left = near.astype(object), left.astype(object)
    return model.rows * near - left


def _whitened(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return (centred.astype(np.float64) / model.rows) @ (model.components.T / np.sqrt(model.eigenvalues))


def _deviations(centred: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row; null beyond 38 digits."""
    if centred.dtype == object or int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= EXACT:
        squares = (centred.astype(object) ** 2).sum(axis=1)
        return pa.array([Decimal(v) if v < 10**38 else None for v in squares], pa.decimal128(38, 0))
    return pa.array((centred**2).sum(axis=1)).cast(pa.decimal128(38, 0))


def identity_error(distinct: DataFrame, dimensions: int, model: Whitening) -> float:
    """The largest entry, disregarding its sign, of the whitened vectors' covariance minus the identity."""
    width = len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            w = _whitened(_centred(unpacked(batch.column(0), dimensions), model), model)
            w = np.hstack([w, np.ones((len(w), 1))])
            total += w.T @ w
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["i", "j", "value"])

    total = np.zeros((width + 1, width + 1))
    for row in distinct.select("code").mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[row["i"], row["j"]] = row["value"] / model.rows
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(width)).max(initial=0))


def whiten(vectors: DataFrame, components: int = 16, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Every usable vector in the basis of the strongest ``components``, each scaled to variance one.

    The basis is fitted on distinct vectors, so copies don't weigh. Returns ``vec_id``, ``whitened`` (doubles,
    strongest component first), ``deviation`` (the exact squared distance from the mean, times the square of
    the number of distinct vectors, on the integer grid), and the fit's ``n``, ``explained`` shares and
    ``identity_error``.

    Left out are null vectors, those with null or non-finite entries, and those whose length isn't the
    commonest (of equally common ones, the greatest). Repeated rows and ids stay. There are fewer components
    where the vectors vary in fewer directions; if there is none, or the table is empty, so is the result.
    Other columns are dropped.
    """
    spark = vectors.sparkSession
    codes = stored(quantised(vectors, id_column, column), "vector-codes")
    common = codes.groupBy("dimensions").count().orderBy(F.desc("count"), F.desc("dimensions")).first()
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>, n long, explained array<double>, identity_error double"
    dimensions = common["dimensions"] if common else 0
    if not dimensions:
        return spark.createDataFrame([], schema)
    codes = codes.where(F.col("dimensions") == dimensions)
    distinct = stored(codes.select("code").distinct(), "distinct-vectors")
    model = fit(distinct, dimensions, components)
    if not len(model.eigenvalues):
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(unpacked(batch.column("code"), dimensions), model)
            whitened = _whitened(centred, model)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.record_batch([batch.column("vec_id"), _deviations(centred), lists], names=["vec_id", "deviation", "whitened"])

    return codes.select("vec_id", "code").mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>").select(
        "*",
        F.lit(model.rows).cast("long").alias("n"),
        F.array(*[F.lit(float(e)) for e in model.explained]).alias("explained"),
        F.lit(identity_error(distinct, dimensions, model)).alias("identity_error"),
    )
