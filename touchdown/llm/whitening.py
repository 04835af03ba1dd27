"""Whitening of embedding vectors: uncorrelated components of variance one.

Entries become whole numbers ``floor(scale * entry)``, so that equal vectors are found exactly.
Equal vectors are grouped first, and the covariance is a matrix product over the distinct ones,
centred and weighted by their number. Each distinct vector is whitened once and joined back to its
rows; a vector that a large share of the rows holds is therefore one row of work, and the join may
split it. Only sums by dimension and the covariance reach Spark's driver.

Null or empty vectors and those with a null or non-finite entry are dropped; repeated rows and
null ids stay. Entries of more than a billion in size (``LARGEST / SCALE``) count as a billion. Directions in which the vectors do not differ cannot be scaled to variance one and
have no component; a table whose vectors are all equal, or without vectors, gives no components.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from touchdown.llm import vectors
from touchdown.session import materialize

# Vectors are stored as floor(SCALE * entry).
SCALE = 64
LARGEST = 1 << 36
COMPONENTS = 32
# Variances below this share of the largest are rounding noise of the decomposition.
NOISE = 1e-12


@dataclass
class Whitening:
    """A fitted transform: ``(x - sums / n) @ axes`` for whole-number vectors x."""

    n: int                   # weight of all vectors
    sums: np.ndarray         # exact, by dimension
    axes: np.ndarray         # dimensions x components, each axis divided by its deviation
    explained: np.ndarray    # share of the total variance, by component
    identity_error: float    # greatest distance of an entry of the result's covariance from the identity

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.axes


def distinct_vectors(points: DataFrame, count_copies: bool = True) -> DataFrame:
    """``x, weight``: each distinct vector with its number of rows, or with one."""
    return points.groupBy("x").agg((F.count(F.lit(1)) if count_copies else F.first(F.lit(1))).cast("bigint").alias("weight"))


def fit_whitening(distinct: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Principal axes of weighted distinct vectors, the strongest first.

    An axis' largest entry is positive, so that reruns agree in sign.
    """
    def rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return vectors.unpack(batch.column(0), dims), batch.column(1).to_numpy()

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = rows(batch)
        return np.append(weight @ x, weight.sum())

    totals = vectors.add_up(distinct, sums, "bigint")
    n, total = int(totals[-1]), totals[:-1]
    mean = total / n

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = rows(batch)
        centred = x - mean
        return (centred * weight[:, None]).T @ centred

    covariance = vectors.add_up(distinct, spread, "double").reshape(dims, dims) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [k for k in range(dims - 1, -1, -1) if variances[k] > NOISE * variances[-1]][:components]
    variances, axes = variances[kept], axes[:, kept]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(kept))]) / np.sqrt(variances)
    model = Whitening(n, total, axes, variances / np.trace(covariance) if kept else variances, 0.0)
    if kept:
        def result(batch: pa.RecordBatch) -> np.ndarray:
            x, weight = rows(batch)
            white = model.apply(x)
            return np.vstack([(white * weight[:, None]).T @ white, weight @ white])

        products = vectors.add_up(distinct, result, "double").reshape(len(kept) + 1, len(kept)) / n
        model.identity_error = float(np.abs(products[:-1] - np.outer(products[-1], products[-1]) - np.eye(len(kept))).max())
    return model


def whiten(table: DataFrame, id: str = "vec_id", vector: str = "embedding", count_copies: bool = True,
           components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """One row for each usable vector, and the fitted transform (None without vectors).

    Columns: ``id``, ``whitened`` (array<double>, by component) and ``deviation``, the squared
    distance between n times the vector and the sum of all vectors, exact at any size. With
    ``count_copies`` off, each distinct vector counts once in the fit.
    """
    rows, dims = vectors.usable(table.select(F.col(id).alias("id"), F.col(vector).alias("vector")), "vector")
    if not dims:
        return rows.select("id", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation")), None

    def whole(batches):
        for batch in batches:
            x = vectors.pack(vectors.floored(batch.column(1), dims, SCALE, LARGEST))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.binary())], ["id", "x"])

    points = rows.mapInArrow(whole, StructType([rows.schema["id"], StructField("x", BinaryType())]))
    distinct = materialize(distinct_vectors(points, count_copies))
    model = fit_whitening(distinct, dims, components)
    n, sums = model.n, model.sums

    def transformed(batches):
        for batch in batches:
            x = vectors.unpack(batch.column(0), dims)
            largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
            exact = np.int64 if dims * largest ** 2 < 1 << 63 else object       # Python's integers do not run over
            apart = ((x.astype(exact) * n - sums.astype(exact)) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(model.apply(x)), pa.list_(pa.float64())), pa.array([Decimal(int(v)) for v in apart], pa.decimal128(38, 0))],
                ["x", "whitened", "deviation"])

    white = distinct.select("x").mapInArrow(transformed, "x binary, whitened array<double>, deviation decimal(38,0)")
    return points.join(white, "x").select("id", "whitened", "deviation"), model
