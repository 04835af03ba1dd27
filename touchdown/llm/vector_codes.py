"""Short codes for embedding vectors: product quantisation with codebooks from ball k-means.

Entries become whole numbers ``floor(SCALE * entry)`` and each vector is cut into equal parts. Every
part position has a codebook, and a part is replaced by the index of its nearest entry. All distances are
exact integers, so results do not depend on the order or number of tasks.

In the first pass each part meets every entry. From then on the parts of an entry form a ball around it.
An entry can only take parts from a ball if it is no further from the centre than twice the ball's radius;
those entries are the ball's neighbours. A part at distance r from its centre can only move to neighbours
within 2 r of the centre: parts in the stable core have none and are left alone, the others lie in rings and
are compared with the neighbours of their ring. Balls are formed within each Arrow batch, which keeps
them exact without gathering a whole ball in one place.

Null or empty vectors and those with a null or non-finite entry are dropped, and entries
of more than 16,384 in size (``LARGEST / SCALE``) count as 16,384. Repeated rows and
null ids stay; null ids come last when the first entries are chosen. Fewer rows than entries
give shorter codebooks, and a table without vectors gives no codes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from touchdown.llm import vectors
from touchdown.session import materialize

# Vectors are stored as floor(SCALE * entry).
SCALE = 256
LARGEST = 1 << 22
PARTS = 16
# Entries of each codebook; an index takes one byte, so there can be 256 at most.
ENTRIES = 64
ROUNDS = 2


def nearest_of_all(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each point (the lowest on ties) and its squared distance."""
    apart = sum((points[:, None, k] - entries[None, :, k]) ** 2 for k in range(points.shape[1]))
    best = apart.argmin(1)
    return best, apart[np.arange(len(points)), best]


def nearest_by_balls(points: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`nearest_of_all`, given the entry ``own`` that each point belonged to before."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(-1)
    best, apart = own.copy(), ((points - entries[own]) ** 2).sum(1)
    by_ball = np.argsort(own, kind="stable")
    for members in np.split(by_ball, np.flatnonzero(np.diff(own[by_ball])) + 1):
        centre, away = own[members[0]], apart[members]
        order = np.argsort(between[centre], kind="stable")
        gaps = between[centre][order]
        neighbours = order[:np.searchsorted(gaps, 4 * away.max(), "right")]
        reach = np.searchsorted(gaps[:len(neighbours)], 4 * away, "right")      # the ring: how many neighbours are close enough
        unsettled = reach > 1                                                   # all others lie in the stable core
        if unsettled.any():
            ringed, reach = members[unsettled], reach[unsettled]
            first = np.cumsum(reach) - reach
            candidate = neighbours[np.arange(reach.sum()) - np.repeat(first, reach)]
            far = ((points[np.repeat(ringed, reach)] - entries[candidate]) ** 2).sum(1)
            lowest = np.minimum.reduceat(far * len(entries) + candidate, first)  # by distance, then by index
            best[ringed], apart[ringed] = lowest % len(entries), lowest // len(entries)
    return best, apart


def _assigned(table: DataFrame, books: np.ndarray, dims: int) -> DataFrame:
    """``table`` with new ``code`` and ``error``; its columns are id, label, x, and code after the first pass."""
    parts, _, width = books.shape

    def task(batches):
        for batch in batches:
            x = vectors.unpack(batch.column(2), dims).reshape(-1, parts, width)
            code, error = np.empty((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
            before = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, parts).astype(int) if batch.num_columns > 3 else None
            for p in range(parts if len(x) else 0):
                code[:, p], apart = nearest_of_all(x[:, p], books[p]) if before is None else nearest_by_balls(x[:, p], books[p], before[:, p])
                error += apart
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)], ["id", "label", "x", "code", "error"])

    kinds = [table.schema[k] for k in ("id", "label", "x")] + [StructField("code", BinaryType()), StructField("error", LongType())]
    return table.drop("error").mapInArrow(task, StructType(kinds))


def _moved(table: DataFrame, books: np.ndarray, dims: int) -> np.ndarray:
    """Each entry moved to the floored mean of its parts; unused entries stay."""
    parts, entries, width = books.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x = vectors.unpack(batch.column(0), dims)
        cell = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts) + entries * np.arange(parts)
        out = np.zeros((width + 1, parts * entries), np.int64)
        out[width] = np.bincount(cell.ravel(), minlength=parts * entries)
        for k in range(width):
            out[k] = np.bincount(cell.ravel(), x[:, k::width].ravel(), parts * entries)     # exact: far below 2^53 in one batch
        return out

    total = vectors.add_up(table.select("x", "code"), sums, "bigint").reshape(width + 1, parts, entries)
    count = total[width][..., None]
    return np.where(count > 0, total[:width].transpose(1, 2, 0) // np.maximum(count, 1), books)


def compress(table: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks by part, entry and position within the part.

    Columns: ``id``, ``label``, ``code`` (binary, one byte for each part) and ``error`` (squared
    distance of the whole-number vector from its code). The first entries are the parts of the rows
    with the smallest ids. The vectors' length must be a multiple of ``parts``.
    """
    rows, dims = vectors.usable(table.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")), "vector")
    if dims % parts:
        raise ValueError(f"vectors of {dims} entries cannot be cut into {parts} equal parts")
    if not dims:
        return rows.select("id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("bigint").alias("error")), np.zeros((parts, 0, 0), int)

    def whole(batches):
        for batch in batches:
            x = vectors.pack(vectors.floored(batch.column(2), dims, SCALE, LARGEST))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(x, pa.binary())], ["id", "label", "x"])

    first = pa.array([r.vector for r in rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()])
    books = vectors.floored(first, dims, SCALE, LARGEST).reshape(-1, parts, dims // parts).transpose(1, 0, 2)
    coded = rows.mapInArrow(whole, StructType([rows.schema["id"], rows.schema["label"], StructField("x", BinaryType())]))
    for _ in range(rounds):
        coded = materialize(_assigned(coded, books, dims))
        books = _moved(coded, books, dims)
    return materialize(_assigned(coded, books, dims).drop("x")), books


def error_by_label(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error of all rows with the same label; nulls count as one label."""
    sums = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "_label")
    return coded.join(sums, coded["label"].eqNullSafe(sums["_label"])).drop("_label")
