"""Exact k-nearest-neighbour search that compares near points only.

Space is divided into blocks of about ``BLOCK_ROWS`` reference points, each with the box that its points
fill. A query first meets the block it lies in, which tells how far its neighbours can be at most. It then
meets every block whose box is that near, and no other. Within a task the points of a block are divided in
the same way into small parts. Rounding cannot lose a neighbour: distances to boxes are added up in the same
order as those to points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from touchdown.session import materialize

# The search travels with the task; workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Reference points of a block, and queries that meet it in one task.
BLOCK_ROWS = 4096
#: Reference points of a part of a block.
PART_ROWS = 128
#: Queries of a task that are answered together.
SLICE = 1024
#: Points of each block in the sample that decides where space is divided. All points are searched.
SAMPLED = 64


def _length(gaps: Iterable[np.ndarray], p: int) -> np.ndarray:
    """Distances from the gaps in each dimension."""
    total = sum(np.abs(g) if p == 1 else g * g for g in gaps)
    return total if p == 1 else np.sqrt(total)


def _division(x: np.ndarray, least: int) -> tuple[int, float] | None:
    """Where to divide points: the widest dimension that has ``least`` of them on both sides of its mean or median."""
    cuts = np.stack([x.mean(0), np.median(x, 0)])
    above = np.stack([(x > c).sum(0) for c in cuts])
    worth = np.where(np.minimum(above, len(x) - above) >= least, x.var(0), 0.0)
    best = np.unravel_index(worth.argmax(), worth.shape)
    return (int(best[1]), float(cuts[best])) if worth[best] > 0 else None


@dataclass
class Boxes:
    """Space divided step by step: node 0 is all of it, and the children of a node follow it."""

    feature: np.ndarray         # the dimension in which a node is divided, -1 for a part
    cut: np.ndarray             # points up to here are in the left child
    left: np.ndarray            # the right child follows the left one
    low: np.ndarray             # least and greatest value of a node's points in each dimension
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, size: int) -> Boxes:
        """Parts of about ``size`` points."""
        nodes, waiting = [[-1, 0.0, 0]], [(0, x)]
        while waiting:
            node, own = waiting.pop()
            if len(own) > size and (found := _division(own, max(1, size // 16))):
                nodes[node] = [*found, len(nodes)]
                is_left = own[:, found[0]] <= found[1]
                waiting += [(len(nodes), own[is_left]), (len(nodes) + 1, own[~is_left])]
                nodes += [[-1, 0.0, 0], [-1, 0.0, 0]]
        feature, cut, left = zip(*nodes)
        empty = np.full((len(nodes), x.shape[1]), np.inf)
        return cls(np.array(feature), np.array(cut), np.array(left), empty, -empty)

    def fill(self, part: int, low: np.ndarray, high: np.ndarray) -> None:
        self.low[part], self.high[part] = low, high

    def close(self) -> None:
        """Boxes of divided nodes from those of their parts."""
        for node in np.flatnonzero(self.feature >= 0)[::-1]:
            both = slice(self.left[node], self.left[node] + 2)
            self.fill(node, self.low[both].min(0), self.high[both].max(0))

    def home(self, x: np.ndarray) -> np.ndarray:
        """The part in which each point lies."""
        node = np.zeros(len(x), int)
        while len(row := np.flatnonzero(self.feature[node] >= 0)):
            at = node[row]
            node[row] = self.left[at] + (x[row, self.feature[at]] > self.cut[at])
        return node

    def reached(self, x: np.ndarray, radius: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row with every part whose box is within the row's radius."""
        row, node, found = np.arange(len(x)), np.zeros(len(x), int), []
        while len(row):
            gaps = (np.maximum(np.maximum(self.low[node, k] - x[row, k], x[row, k] - self.high[node, k]), 0) for k in range(x.shape[1]))
            near = _length(gaps, p) <= radius[row]
            row, node = row[near], node[near]
            is_part = self.feature[node] < 0
            found.append((row[is_part], node[is_part]))
            row, node = row[~is_part].repeat(2), self.left[node[~is_part]].repeat(2)
            node[1::2] += 1
        rows, parts = zip(*found) if found else ([row], [node])
        return np.concatenate(rows), np.concatenate(parts)


@dataclass
class Points:
    """One side of a comparison: coordinates, ids and groups."""

    x: np.ndarray
    id: np.ndarray
    group: np.ndarray


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.flatten() if isinstance(column, pa.Array) else column.combine_chunks().flatten()).reshape(len(column), -1)


def _groups(key: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands."""
    order = np.argsort(key, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        if len(places):
            yield int(key[places[0]]), places


def search(a: Points, b: Points, k: int, p: int, apart: bool, radius: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest of ``b`` for each of ``a`` within its radius: places in ``a`` and in ``b``, and distances.

    With ``apart`` only points of other groups count. Results come slice by slice, each in order of row, distance and id.
    """
    boxes = Boxes.of(b.x, PART_ROWS)
    members = dict(_groups(boxes.home(b.x)))
    for part, own in members.items():
        boxes.fill(part, b.x[own].min(0), b.x[own].max(0))
    boxes.close()

    def distances(rows: np.ndarray, own: np.ndarray) -> np.ndarray:
        dist = _length((a.x[rows, d, None] - b.x[own, d] for d in range(a.x.shape[1])), p)
        return np.where(a.group[rows, None] == b.group[own], np.inf, dist) if apart else dist

    def limit(rows: np.ndarray, own: np.ndarray) -> None:
        """Lower the radius to the distance of the k-th nearest of some points."""
        if len(own) >= k:
            radius[rows] = np.minimum(radius[rows], np.partition(distances(rows, own), k - 1, axis=1)[:, k - 1])

    home, radius = boxes.home(a.x), radius.copy()
    order = np.argsort(home, kind="stable")
    for start in range(0, len(order), SLICE):
        rows = order[start:start + SLICE]
        for part, own in _groups(home[rows]):
            limit(rows[own], members.get(part, own[:0]))
        far = rows[np.isinf(radius[rows])]          # too few points at home
        for first in range(0, len(far), 64):
            limit(far[first:first + 64], np.arange(len(b.x)))
        row, part = boxes.reached(a.x[rows], radius[rows], p)
        hits = []
        for at, own in _groups(part):
            if at in members:
                near, refs = rows[row[own]], members[at]
                dist = distances(near, refs)
                i, j = np.nonzero((dist <= radius[near, None]) & np.isfinite(dist))
                hits.append((near[i], refs[j], dist[i, j]))
        if hits:
            row, ref, dist = (np.concatenate(h) for h in zip(*hits))
            best = np.lexsort((b.id[ref], dist, row))
            row = row[best]
            best = best[np.arange(len(row)) - np.searchsorted(row, row) < k]
            yield tuple(np.concatenate(h)[best] for h in zip(*hits))


def _meet(queries: DataFrame, refs: DataFrame, answer, schema) -> DataFrame:
    """``answer`` for the queries and refs of each block. Many queries of one block are dealt to several tasks."""
    tasks = materialize(queries.groupBy("_block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_tasks")))
    number, pair = tasks.agg(F.sum("_tasks")).first()[0] or 1, ["_block", "_task"]
    dealt = queries.join(tasks, "_block").withColumn("_task", F.pmod(F.xxhash64("_id"), "_tasks")).drop("_tasks")
    copied = refs.join(tasks, "_block").withColumn("_task", F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1))).drop("_tasks")
    # One partition for each task: the work is in comparing, not in reading, so small ones are not joined.
    return dealt.repartition(number, *pair).groupBy(*pair).cogroup(copied.repartition(number, *pair).groupBy(*pair)).applyInArrow(answer, schema)


def k_nearest(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    p: int = 2,
    qid: str = "qid",
    rid: str = "rid",
    vec: str = "x",
    label: str = "label",
    group: str | None = None,
) -> DataFrame:
    """The ``k`` nearest refs of every query: ``qid, rank, rid, label, dist``.

    ``queries`` has ``qid`` and ``vec``; ``refs`` has ``rid``, ``vec`` and
    ``label``. ``p`` is 1 or 2 (Manhattan or Euclidean distance). Ties in distance
    go to the smaller ``rid``. With ``group`` set (a column on both sides), a query
    only matches refs of another group (out-of-fold neighbours). A query with fewer
    than ``k`` eligible refs gets all of them. Points with a missing or infinite coordinate
    are near nothing. One box per block reaches Spark's driver.
    """
    def side(rows: DataFrame, key: str, *more: Column) -> DataFrame:
        known = F.forall("_x", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
        return rows.select(F.col(key).alias("_id"), F.col(vec).cast("array<double>").alias("_x"), (F.col(group) if group else F.lit(0)).alias("_g"), *more).where(known)

    # Of equal points in one group only the k with the smallest ids can be among the nearest, so copies never fill a block.
    copy = F.row_number().over(Window.partitionBy("_x", "_g").orderBy("_id"))
    r = materialize(side(refs, rid, F.col(label).alias("_lab")).withColumn("_copy", copy).where(F.col("_copy") <= k).drop("_copy"))
    share = SAMPLED / BLOCK_ROWS
    sample = r.select("_x") if (rows := r.count()) * share < SAMPLED else r.select("_x").sample(min(1.0, share), seed=1)
    x = np.array([s[0] for s in sample.collect()]) if rows else np.zeros((0, 1))
    boxes = Boxes.of(x, max(1, round(len(x) * BLOCK_ROWS / max(rows, 1))))

    def dealt(rows: DataFrame, find) -> DataFrame:
        """Rows with their blocks, as ``find`` tells from a batch and its points."""
        def located(batches):
            for batch in batches:
                if len(batch):
                    row, block = find(batch, _matrix(batch.column("_x")))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(block, pa.int32())], [*batch.schema.names, "_block"])

        return materialize(rows.mapInArrow(located, rows.select("*").schema.add("_block", IntegerType())))

    def at_home(batch, x):
        return np.arange(len(x)), boxes.home(x)

    q, r = dealt(side(queries, qid), at_home), dealt(r, at_home)
    edges = [f(F.col("_x")[d]) for f in (F.min, F.max) for d in range(x.shape[1])]
    for block, *box in r.groupBy("_block").agg(*edges).collect():
        boxes.fill(block, *np.array(box).reshape(2, -1))
    boxes.close()

    def points(table: pa.Table) -> Points:
        return Points(_matrix(table["_x"]), table["_id"].to_numpy(), table["_g"].to_numpy())

    def limited(a: pa.Table, b: pa.Table) -> pa.Table:
        """Queries with the distance of the k-th nearest ref of their own block."""
        radius = np.full(len(a), np.inf)
        if len(a) and len(b):
            for row, _, dist in search(points(a), points(b), k, p, group is not None, radius):
                last = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == k - 1)
                radius[row[last]] = dist[last]
        return a.select(["_id", "_x", "_g"]).append_column("_radius", pa.array(radius))

    def nearest(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [(a["_id"].take(pa.array(row)), b["_id"].take(pa.array(ref)), b["_lab"].take(pa.array(ref)), pa.array(dist))
                 for row, ref, dist in (search(points(a), points(b), k, p, group is not None, a["_radius"].to_numpy()) if len(a) and len(b) else ())]
        return pa.concat_tables([pa.table(dict(zip(("_qid", "_rid", "_lab", "_d"), f))) for f in found]) if found else pa.table(
            {"_qid": a["_id"][:0], "_rid": b["_id"][:0], "_lab": b["_lab"][:0], "_d": pa.array([], pa.float64())})

    reach = dealt(_meet(q, r, limited, q.drop("_block").schema.add("_radius", DoubleType())),
                  lambda batch, x: boxes.reached(x, batch.column("_radius").to_numpy(), p))
    kinds = dict(q.dtypes)["_id"], dict(r.dtypes)["_id"], dict(r.dtypes)["_lab"]
    lists = _meet(reach, r, nearest, "_qid {}, _rid {}, _lab {}, _d double".format(*kinds))
    rank = F.row_number().over(Window.partitionBy("_qid").orderBy("_d", "_rid"))
    return materialize(lists.withColumn("_rank", rank).where(F.col("_rank") <= k)).select(
        F.col("_qid").alias(qid), F.col("_rank").cast("int").alias("rank"), F.col("_rid").alias(rid),
        F.col("_lab").alias(label), F.col("_d").alias("dist"))


def majority_vote(neighbours: DataFrame, ks: Sequence[int], qid: str = "qid", label: str = "label") -> DataFrame:
    """Binary majority vote of the first k neighbours for each k: ``qid, k, prediction``.

    A tied vote goes to class 0. Each query's neighbour list is at most
    max(ks) long, so gathering it per query is bounded.
    """
    kmax = max(ks)
    lists = neighbours.filter(F.col("rank") <= kmax).groupBy(qid).agg(
        F.array_sort(F.collect_list(F.struct("rank", label))).alias("_nb")
    )
    kk = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    votes = lists.select(qid, "_nb", kk)
    ones = F.aggregate(
        F.slice(F.col("_nb"), 1, F.col("k")), F.lit(0), lambda acc, e: acc + F.when(e[label] == 1, 1).otherwise(0)
    )
    taken = F.least(F.col("k"), F.array_size("_nb"))
    return votes.select(
        qid, F.col("k").cast("int").alias("k"),
        F.when(ones * 2 > taken, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )
