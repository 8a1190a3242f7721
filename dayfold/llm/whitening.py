"""Whitening of vectors by a covariance that is summed exactly.

Entries become whole numbers. Only squares are summed: those of every centred
dimension, and those of the sum of every two dimensions. As (a + b)^2 =
a^2 + 2ab + b^2, differences of these sums give every covariance, free of
rounding and of the order in which rows were read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Steps per unit when entries are rounded down to whole numbers.
STEPS = 256
COMPONENTS = 4

# Entries of vectors take part up to this size, so that they fit a long after scaling.
LARGEST_ENTRY = 2.0 ** 53

# Rows whose pair sums are squared together.
_ROWS = 256


@dataclass(frozen=True)
class Whitening:
    """Means and principal components of n whole-number vectors."""
    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_entries(vector: Column, steps: int = STEPS) -> Column:
    """The entries times ``steps`` as whole numbers, rounded down; null for vectors without use.

    That is a null or empty vector, or one with a null, non-finite or immense entry.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY / steps, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact_squares(values: np.ndarray) -> list[int]:
    """Sum of squares of each column, as Python integers where 64 bits might not hold it."""
    largest = int(np.abs(values).max(initial=0))
    if largest * largest * len(values) < 1 << 63:
        return (values * values).sum(axis=0).tolist()
    return (values.astype(object) ** 2).sum(axis=0).tolist()


def pair_squares(vectors: DataFrame, centre: list[int]) -> DataFrame:
    """Exact sums over ``vectors.x`` for every two dimensions ``i <= j``.

    ``squares`` sums the squared centred value of dimension ``i`` where both are
    equal, and otherwise that of the sum of both; ``total`` sums the centred
    values of dimension ``i``. Tasks send one row per pair.
    """
    middle, dims = np.array(centre), len(centre)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = [[0] * (dims - i) for i in range(dims)]
        totals, n = [0] * dims, 0
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                x = _matrix(batch["x"].slice(start, _ROWS)) - middle
                n += len(x)
                totals = [a + b for a, b in zip(totals, x.sum(axis=0).tolist(), strict=True)]
                for i in range(dims):
                    pairs = x[:, i:] + x[:, i:i + 1]
                    pairs[:, 0] = x[:, i]
                    squares[i] = [a + b for a, b in zip(squares[i], _exact_squares(pairs), strict=True)]
        if n:
            i, j = np.triu_indices(dims)
            whole = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([n] * len(i), pa.int64()),
                 pa.array([Decimal(totals[k]) for k in i.tolist()], whole),
                 pa.array([Decimal(s) for row in squares for s in row], whole)],
                names=["i", "j", "n", "total", "squares"])

    parts = vectors.select("x").mapInArrow(sums, "i int, j int, n long, total decimal(38,0), squares decimal(38,0)")
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the distinct whole-number vectors ``vectors.x``; None without vectors.

    The driver receives one row per two dimensions. Vectors of another length
    than the longest are an error.
    """
    middle = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"))
    centre = [round(r["mean"]) for r in middle.orderBy("i").collect()]
    if not centre:
        return None
    found = pair_squares(vectors.select("x").distinct(), centre).collect()
    dims = len(centre)
    squares = {(r["i"], r["j"]): int(r["squares"]) for r in found}
    total = {r["i"]: int(r["total"]) for r in found}
    n = found[0]["n"]
    covariance = np.empty((dims, dims))
    for (i, j), square in squares.items():
        product = square if i == j else (square - squares[i, i] - squares[j, j]) // 2
        covariance[i, j] = covariance[j, i] = (n * product - total[i] * total[j]) / (n * n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = values > trace * dims * np.finfo(float).eps
    values = np.where(varied, values, 0.0)
    white = directions[:, varied] / np.sqrt(values[varied])
    error = np.abs(white.T @ covariance @ white - np.eye(varied.sum())).max(initial=0.0)
    return Whitening(n, tuple(n * c + total[i] for i, c in enumerate(centre)), directions, values,
                     values / trace if trace else values, float(error))


def whiten_vectors(rows: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Decorrelate ``rows.embedding`` and give its leading components unit variance.

    ``rows`` needs ``vec_id`` and ``embedding``; other columns are ignored. Entries
    are rounded down to multiples of 1 / ``steps``. The fit takes every distinct
    rounded vector once, so copies do not weigh more. Returns per usable row
    ``vec_id``, ``whitened`` (one value per component, strongest first; null
    where the vectors do not vary), ``deviation`` (exact squared distance
    from the mean times n^2, in steps), ``n``, ``explained`` (share of the variance
    per component) and ``identity_error`` (how far the covariance of the whitened
    fit is from the identity).

    Rows whose vector is null, empty or has a null, non-finite or immense entry are
    left out; repeated rows stay. Ties between eigenvalues are broken arbitrarily,
    but alike for all rows. All vectors must have the same length.
    """
    vectors = rows.select(F.col("vec_id").cast("long"), whole_entries(F.col("embedding"), steps).alias("x")).where("x IS NOT NULL")
    fit = fit_whitening(vectors, components)
    schema = ("vec_id long, whitened array<double>, deviation decimal(38,0), n long, explained array<double>, "
              "identity_error double")
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    sums, varied = np.array(fit.sums, dtype=object), fit.variances > 0
    mean, largest_sum = np.array([s / fit.n for s in fit.sums]), max(map(abs, fit.sums))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            furthest = int(np.abs(x).max(initial=0)) * fit.n + largest_sum
            fits = furthest * furthest * x.shape[1] < 1 << 63
            away = x * fit.n - sums.astype(np.int64) if fits else x.astype(object) * fit.n - sums
            values = (x - mean) @ fit.directions
            values = np.divide(values, np.sqrt(fit.variances), out=np.full_like(values, np.nan), where=varied)
            width = values.shape[1]
            offsets = np.arange(0, values.size + 1, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True)),
                 pa.array([Decimal(d) for d in (away * away).sum(axis=1).tolist()], pa.decimal128(38, 0)),
                 pa.array(np.full(len(x), fit.n)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.tile(fit.explained, len(x)))),
                 pa.array(np.full(len(x), fit.identity_error))],
                names=["vec_id", "whitened", "deviation", "n", "explained", "identity_error"])

    return vectors.mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component, with the whitened value and the figures of the fit."""
    white = whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    parts = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
                        "part.whitened", "part.explained", "identity_error")
