"""Whitening of vectors with exact covariances.

Entries become whole numbers, so every sum is exact whatever the order of the tasks.  For
every dimension, and for the sum of every two dimensions, the squares of the centred values
are added up.  By polarisation, 2ab = (a + b)^2 - a^2 - b^2, the differences of these
variances are the covariances, whose eigenvectors then make the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.sources.tables import fresh_dir

#: Steps to which the unit is divided.
STEPS = 256
#: Rows whose squares are added up at a time.
ROWS = 1024


def square_sums(z: np.ndarray) -> np.ndarray:
    """The exact sum of squares of every column of 64-bit integers, as Python integers."""
    if not len(z) or len(z) > ROWS or max(-int(z.min()), int(z.max())) >= 1 << 52:
        return (z.astype(object) ** 2).sum(axis=0) if len(z) else np.zeros(z.shape[1], dtype=object)
    high, low = z >> 26, z & ((1 << 26) - 1)
    squares = [np.einsum("ij,ij->j", a, b).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return (squares[0] << 52) + (squares[1] << 27) + squares[2]


def by_length(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, vectors) for up to ``ROWS`` vectors of one length at a time."""
    lists = batch.column(column)
    values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    lengths = np.diff(ends, prepend=0)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for a in range(0, len(places), ROWS):
            part = places[a : a + ROWS]
            yield int(length), part, values[(ends[part] - length)[:, None] + np.arange(length)]


def _covariances(distinct: DataFrame, centres: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """The covariance matrix of the vectors of every length."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for length, _, x in by_length(batch):
                n, total = centres[length]
                centred = n * x - total
                sums = [square_sums(centred)]
                sums += [square_sums(centred[:, i, None] + centred[:, i + 1 :]) for i in range(length - 1)]
                found[length] = found.get(length, 0) + np.concatenate(sums)
        for length, sums in found.items():
            # Two halves, since sums over very many vectors outgrow a decimal of 38 digits.
            halves = [pa.array([Decimal(int(v)) for v in half], pa.decimal128(38, 0)) for half in (sums >> 64, sums & (2**64 - 1))]
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(sums)), pa.array(range(len(sums))), *halves],
                                             ["length", "at", "high", "low"])

    parts = distinct.mapInArrow(squares, "length long, at long, high decimal(38,0), low decimal(38,0)")
    # As many rows as the matrices have entries, however many vectors there are.
    rows = parts.groupBy("length", "at").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    matrices = {}
    for length, (n, _) in centres.items():
        sums = {r["at"]: (int(r["high"]) << 64) + int(r["low"]) for r in rows if r["length"] == length}
        matrix = np.diag([sums[i] / n**3 for i in range(length)])
        pairs = ((i, j) for i in range(length) for j in range(i + 1, length))
        for at, (i, j) in enumerate(pairs, start=length):
            matrix[i, j] = matrix[j, i] = (sums[at] - sums[i] - sums[j]) / (2 * n**3)
        matrices[length] = matrix
    return matrices


def _components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` unit eigenvectors over the roots of their eigenvalues, and the shares of the variance.

    Directions in which the vectors don't differ are left out.
    """
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    real = values > len(matrix) * np.finfo(float).eps * max(values[0], 0.0)
    return vectors[:, real] / np.sqrt(values[real]), values[real] / np.trace(matrix)


def whiten(vectors: DataFrame, k: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's first ``k`` principal components, scaled to unit variance.

    An entry c counts as the whole number x = floor(256 c), and equal vectors count once
    when the model is fitted.  Columns: ``vec_id``, ``component`` (from 1), ``n`` (fitted
    vectors), ``deviation`` (the exact sum of (n x - S)^2, S being the sums of the
    dimensions), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest difference between the covariance of the whitened fitted
    vectors and the identity matrix).

    Vectors that are null, empty or hold a null or a number that isn't finite are left out.
    Vectors of each length are fitted by themselves.  Where fewer than ``k`` directions have
    any variance, there are fewer components; a single vector has none.
    """
    usable = vectors.filter(F.size(vector) > 0).filter(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    points = usable.select(F.col(vec_id).alias("vec_id"), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    path = fresh_dir(vectors.sparkSession, "whitening")
    points.select("x").distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)

    entries = distinct.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "x"))
    sums = entries.groupBy("length", "at").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("length", "at").collect()
    centres = {r.length: (r.n, np.array([s.total for s in sums if s.length == r.length])) for r in sums if r["at"] == 0}
    models = {length: _components(m, k) for length, m in _covariances(distinct, centres).items()}

    def project(length: int, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, total = centres[length]
        centred = n * x - total
        return centred, (centred / n) @ models[length][0]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, x in by_length(batch):
                _, white = project(length, x)
                product = (white.T @ white / centres[length][0]).ravel()
                columns = [np.full(len(product), length), np.arange(len(product)), product]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "at", "value"])

    added = distinct.mapInArrow(products, "length long, at long, value double").groupBy("length", "at").agg(F.sum("value").alias("value"))
    errors = dict.fromkeys(models, 0.0)
    for r in added.collect():
        size = models[r.length][0].shape[1]
        errors[r.length] = max(errors[r.length], abs(r.value - (r["at"] % (size + 1) == 0)))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, places, x in by_length(batch):
                centred, white = project(length, x)
                rows, size = white.shape
                ids = batch.column("vec_id").take(pa.array(np.repeat(places, size)))
                deviation = [Decimal(int(v)) for v in square_sums(centred.T)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * size, centres[length][0])),
                        pa.array([d for d in deviation for _ in range(size)], pa.decimal128(38, 0)),
                        pa.array(white.ravel()),
                        pa.array(np.tile(models[length][1], rows)),
                        pa.array(np.full(rows * size, errors[length])),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    id_type = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(
        whitened,
        f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    )
