"""Helpers for tables of embedding vectors: usable rows, whole-number form, sums over all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector can be computed with, and its length (0 without such rows).

    Null and empty vectors and those with a null or non-finite entry are left out. Where lengths
    differ, the commonest counts (the greater one on ties), as the others come from another model.
    """
    finite = F.forall(F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & finite)
    length = F.size(vector)
    common = rows.where(length > 0).groupBy(length.alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(length == (common.d if common else -1)), common.d if common else 0


def floored(column: pa.Array, dims: int, scale: int, largest: int) -> np.ndarray:
    """``floor(scale * entry)`` for a column of lists, one row per vector.

    Results beyond ``largest`` in size are set to it, so that later products do not run over.
    """
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.floor(np.clip(entries * scale, -largest, largest)).astype(np.int64)


def pack(rows: np.ndarray) -> list[bytes]:
    """Each row of whole numbers as bytes, in the narrowest width that holds it: equal rows, equal bytes."""
    out = np.empty(len(rows), object)
    highest = np.maximum(rows.max(1), -1 - rows.min(1)) if len(rows) else np.zeros(0)
    least = -1
    for width in (1, 2, 4, 8):
        top = (1 << (8 * width - 1)) - 1
        own = np.flatnonzero((highest > least) & (highest <= top))
        data, size = rows[own].astype(f"<i{width}").tobytes(), width * rows.shape[1]
        out[own] = [data[k:k + size] for k in range(0, len(data), size)]
        least = top
    return out.tolist()


def unpack(column: pa.Array, dims: int) -> np.ndarray:
    """The rows that :func:`pack` wrote."""
    packed = column.to_pylist()
    widths = np.array([len(p) // dims for p in packed], int)
    out = np.empty((len(packed), dims), np.int64)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        out[own] = np.frombuffer(b"".join(packed[k] for k in own), f"<i{width}").reshape(-1, dims)
    return out


def add_up(table: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the arrays that ``measure`` returns for batches of them, flattened.

    ``kind`` is ``bigint`` or ``double``. Each task adds up its own batches; only cells, whose number
    does not depend on the rows, are shuffled and reach the driver.
    """
    def task(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.asarray(measure(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array(total, pa.int64() if kind == "bigint" else pa.float64())], ["cell", "total"])

    cells = table.mapInArrow(task, f"cell bigint, total {kind}").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    return cells.sort_values("cell")["total"].to_numpy()
