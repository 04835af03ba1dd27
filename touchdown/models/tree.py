"""Classification trees for many settings and folds, grown together level by level.

Features are cut into at most ``BINS`` bins at quantiles of the training rows, so a row is a few
bytes and a split is a feature and a bin. While nodes are large, every task walks its rows through all trees in
each pass and counts classes by open node, tried feature and bin; the counts are added up on the executors,
which choose the splits there. Once a node has few enough rows, they are sent to one task, which grows all that
is below it. A few passes thus serve trees of any depth, and only splits, never rows, reach the driver.

A tree grown to depth 18 contains the trees of all smaller depths: cut off at depth d, its nodes there
vote with their own class counts. Depths therefore need no trees of their own.

At each node a random few features are tried (``best``: every bin boundary; ``random``: one random
boundary for each). If none of them can divide the node, all others are tried. Random choices depend only on
the seed, the tree and the node, so reruns agree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from touchdown.session import materialize

# The functions that grow trees travel with the task; workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
# Nodes of all trees that are grown at once; each takes about ten bytes in every task.
NODES = 1 << 24
# Nodes with at most this many rows are finished by one task.
SMALL = 1 << 17
# Rows, counted once for each tree, that a task finishes at once; a node more may come on top.
TASK_ROWS = 1 << 19
# Large nodes that are divided in one pass.
LARGE_NODES = 1 << 12
# Pairs of a row and a tree that are walked together.
PAIRS = 1 << 19
# Nodes whose counts are looked at together.
SLICE = 256
LEAF = -1


@dataclass(frozen=True)
class TreeSpec:
    """How one tree is grown, and the fold left out (-1 trains on every row)."""

    criterion: str = "gini"         # or "entropy"
    splitter: str = "best"          # or "random"
    max_features: int = 4
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    held_out_fold: int = -1


@dataclass
class Forest:
    """Nodes of several trees in one set of arrays. The first ``n_trees`` nodes are the roots."""

    edges: list[np.ndarray]         # inner bin boundaries of each feature
    n_trees: int
    feature: np.ndarray = field(default=None)       # LEAF where a node is not divided
    cut: np.ndarray = field(default=None)           # bins up to this one go left
    left: np.ndarray = field(default=None)          # the right child follows the left one
    counts: np.ndarray = field(default=None)        # rows of class 0 and 1

    def binned(self, x: np.ndarray) -> np.ndarray:
        """Bin of every feature value; missing values count as the highest."""
        return np.column_stack([np.searchsorted(e, x[:, k], "left") for k, e in enumerate(self.edges)]).astype(np.uint8)

    def step(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The node below ``node`` for each row and tree; leaves stay."""
        feature = self.feature[node]
        value = bins.ravel().take(np.arange(0, bins.size, bins.shape[1])[:, None] + np.maximum(feature, 0))
        return np.where(feature == LEAF, node, self.left[node] + (value > self.cut[node]))

    def votes(self, node: np.ndarray) -> np.ndarray:
        """Majority class of each node, 0 on ties."""
        return (self.counts[node, 1] > self.counts[node, 0]).astype(np.int64)

    def depth(self) -> int:
        """Greatest number of splits between a root and a leaf."""
        depth, level = 0, np.arange(self.n_trees)
        while len(level := self.left[level[self.feature[level] != LEAF]]):
            depth, level = depth + 1, np.concatenate([level, level + 1])
        return depth


def noise(*keys: np.ndarray | int) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend on the keys alone."""
    h = np.zeros(np.broadcast_shapes(*(np.shape(k) for k in keys)), np.uint64)
    with np.errstate(over="ignore"):
        for key in keys:
            h = (h ^ np.asarray(key).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(31)
    return (h >> np.uint64(11)) / float(1 << 53)


def impurity(zeros: np.ndarray, ones: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity of nodes with these class counts, times their number of rows."""
    n = np.maximum(zeros + ones, 1)
    if criterion == "gini":
        return n - (zeros ** 2 + ones ** 2) / n
    return -sum(c * np.log2(np.maximum(c, 1) / n) for c in (zeros, ones))


def best_splits(histogram: np.ndarray, spec: TreeSpec, draw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best split of each node from ``histogram[node, feature, bin, class]``.

    Returns feature (LEAF if the node cannot be divided), cut and the left side's class counts. ``draw``
    has a random number for each node and feature. The first feature and lowest bin win ties.
    """
    zeros, ones = histogram[..., 0].cumsum(2), histogram[..., 1].cumsum(2)
    n, least = zeros + ones, max(1, spec.min_samples_leaf)
    total = n[:, :, -1:]
    allowed = (n >= least) & (n <= total - least)
    if spec.splitter == "random":
        low, high = (n == 0).sum(2), (n < total).sum(2)         # lowest bin in use, and the highest
        chosen = low + (draw * (high - low)).astype(int)
        allowed &= np.arange(histogram.shape[2]) == chosen[..., None]
    else:
        allowed[:, :, 1:] &= n[:, :, 1:] > n[:, :, :-1]       # an empty bin changes nothing
    cell = np.flatnonzero(allowed)
    sides = [(c.ravel()[cell], c[:, :, -1].ravel()[cell // histogram.shape[2]]) for c in (zeros, ones)]
    worth = np.full(n.shape, np.inf)
    worth.ravel()[cell] = impurity(*(left for left, _ in sides), spec.criterion) + impurity(*(both - left for left, both in sides), spec.criterion)
    flat = worth.reshape(len(worth), -1)
    best = flat.argmin(1)
    found, at = np.isfinite(flat.min(1)), np.arange(len(flat))
    feature, cut = best // histogram.shape[2], best % histogram.shape[2]
    return np.where(found, feature, LEAF), cut, np.column_stack([zeros[at, feature, cut], ones[at, feature, cut]])


@dataclass
class Rules:
    """What decides how the nodes of a group of trees are divided."""

    specs: list[TreeSpec]
    numbers: np.ndarray             # of each tree, for its random choices
    n_features: int
    max_depth: int
    seed: int

    def tried(self, tree: np.ndarray, path: np.ndarray, again: np.ndarray) -> np.ndarray:
        """Features that each node tries, in order: a random few, or with ``again`` all others. Shorter rows end in ``n_features``."""
        order = noise(self.seed, self.numbers[tree][:, None], path[:, None], np.arange(self.n_features)).argsort(1)
        few = np.arange(self.n_features) < np.array([s.max_features for s in self.specs])[tree][:, None]
        kept = few ^ again[:, None]
        return np.sort(np.where(kept, order, self.n_features), 1)[:, :max(1, kept.sum(1).max(initial=0))]

    def divide(self, histogram: np.ndarray, tried: np.ndarray, tree: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature, cut and class counts by side of each node's split, from counts by node, tried feature, bin and class."""
        draw = noise(self.seed + 1, self.numbers[tree][:, None], path[:, None], tried)
        feature, cut, left = np.full(len(tree), LEAF), np.zeros(len(tree), int), np.zeros((len(tree), 2), int)
        alike: dict[tuple, list[int]] = {}
        for t in np.unique(tree):
            alike.setdefault((self.specs[t].criterion, self.specs[t].splitter, self.specs[t].min_samples_leaf), []).append(t)
        for trees in alike.values():
            own = np.flatnonzero(np.isin(tree, trees))
            place, cut[own], left[own] = best_splits(histogram[own], self.specs[trees[0]], draw[own])
            feature[own] = np.where(place == LEAF, LEAF, tried[own, place])
        return feature, cut, np.stack([left, histogram[:, 0].sum(1) - left], 1)

    def open(self, counts: np.ndarray, tree: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Whether nodes are impure, large and shallow enough to be divided."""
        small = np.array([max(s.min_samples_split, 2 * s.min_samples_leaf) for s in self.specs])[tree]
        return (counts.min(1) > 0) & (counts.sum(1) >= small) & (depth < self.max_depth)


def with_class(bins: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Each bin doubled plus the row's class; a last column, for no feature, has the class alone."""
    return np.hstack([2 * bins, np.zeros((len(bins), 1), np.uint8)]) + classes.astype(np.uint8)[:, None]


def histogram(values: np.ndarray, row: np.ndarray, node: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Rows by node, tried feature, bin and class. ``values`` are those of :func:`with_class`."""
    n, few = tried.shape
    cell = values.ravel().take((row * values.shape[1])[:, None] + tried[node]) + (np.arange(n * few) * (2 * BINS)).reshape(n, few)[node]
    return np.bincount(cell.ravel(), minlength=n * few * BINS * 2).reshape(n, few, BINS, 2)


def _divided(rules: Rules, values, row, node, tree, path) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits of nodes all of whose rows are here, ordered by node."""
    feature, cut, sides = np.full(len(tree), LEAF), np.zeros(len(tree), int), np.zeros((len(tree), 2, 2), int)
    firsts = np.arange(0, len(tree), SLICE)
    for first, a, b in zip(firsts, np.searchsorted(node, firsts), np.searchsorted(node, firsts + SLICE)):
        own, at, rest = row[a:b], node[a:b] - first, np.arange(first, min(first + SLICE, len(tree)))
        for again in (False, True):
            tried = rules.tried(tree[rest], path[rest], np.full(len(rest), again))
            feature[rest], cut[rest], sides[rest] = rules.divide(histogram(values, own, at, tried), tried, tree[rest], path[rest])
            failed = feature[rest] == LEAF
            if not failed.any():
                break
            kept = failed[at]
            own, at, rest = own[kept], (np.cumsum(failed) - 1)[at[kept]], rest[failed]
    return feature, cut, sides


def subtrees(rules: Rules, values: np.ndarray, row: np.ndarray, node: np.ndarray, tree: np.ndarray,
             path: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, ...]:
    """All nodes below some nodes, these first: feature, cut, left child and class counts.

    ``row`` and ``node`` pair rows of ``values`` (see :func:`with_class`) with the nodes that they are in.
    """
    order = np.argsort(node, kind="stable")
    row, node = row[order], node[order]
    counts = np.bincount(2 * node + values[row, -1], minlength=2 * len(tree)).reshape(-1, 2)
    levels, is_open, end = [], np.arange(len(tree)), len(tree)
    while len(counts):
        feature, cut, left = np.full(len(counts), LEAF, np.int8), np.zeros(len(counts), np.uint8), np.zeros(len(counts), np.int32)
        levels.append((feature, cut, left, counts.astype(np.int32)))
        at, where, sides = _divided(rules, values, row, node, tree, path)
        done = at != LEAF
        feature[is_open], cut[is_open] = at, where
        left[is_open[done]] = end + 2 * np.arange(done.sum())
        counts = sides[done].reshape(-1, 2)
        end += len(counts)
        # Rows go on to the children that are open, ordered by these.
        tree, path, depth = tree[done].repeat(2), 2 * path[done].repeat(2) + np.tile([0, 1], done.sum()), depth[done].repeat(2) + 1
        child = 2 * (np.cumsum(done) - 1)[node] + (values.ravel().take(row * values.shape[1] + at[node]) // 2 > where[node])
        go = rules.open(counts, tree, depth)
        kept = done[node]
        kept[kept] = go[child[kept]]
        row, node = row[kept], (np.cumsum(go) - 1)[child[kept]]
        is_open, tree, path, depth = np.flatnonzero(go), tree[go], path[go], depth[go]
        order = np.argsort(node.astype(np.min_scalar_type(len(tree))), kind="stable")
        row, node = row[order], node[order]
    return tuple(np.concatenate(part) for part in zip(*levels))


def _slices(batches, width: int, trees: int):
    """Bins, classes and folds of some rows at a time."""
    many = max(1, PAIRS // trees)
    for batch in batches:
        bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, width)
        classes, folds = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for k in range(0, len(bins), many):
            yield bins[k:k + many], classes[k:k + many], folds[k:k + many]


def _grow(rows: DataFrame, n_rows: int, rules: Rules, edges: list[np.ndarray]) -> Forest:
    """Trees of one group. ``rows`` holds bins, class and fold."""
    specs, trees, width = rules.specs, len(rules.specs), len(edges)
    forest = Forest(edges, trees, np.full(trees, LEAF, np.int8), np.zeros(trees, np.uint8), np.zeros(trees, np.int32), np.zeros((trees, 2), np.int32))
    if not n_rows:
        return forest
    held = np.array([s.held_out_fold for s in specs])
    # Open nodes: node, tree, path from the root, depth, whether the first few features failed, and (at most) the number of rows.
    todo = np.column_stack([np.arange(trees), np.arange(trees), np.ones(trees, int), np.zeros((trees, 2), int), np.full(trees, n_rows)])
    small, todo = [todo[todo[:, 5] <= SMALL]], todo[todo[:, 5] > SMALL]

    def walker(nodes: np.ndarray):
        """A function that finds the rows in ``nodes``: pairs of a row and a place in ``nodes``."""
        place = np.full(len(forest.feature), -1, np.int32)
        place[nodes[:, 0]] = np.arange(len(nodes))
        deepest, walked = int(nodes[:, 3].max()), Forest(edges, trees, forest.feature, forest.cut, forest.left)      # tasks need no counts

        def found(bins, folds):
            at = np.tile(np.arange(trees), (len(bins), 1))
            for _ in range(deepest):
                at = walked.step(bins, at)
            row, column = np.nonzero((place[at] >= 0) & (folds[:, None] != held))
            return row, place[at[row, column]].astype(np.int64)

        return found

    while len(todo):
        now, todo = todo[:LARGE_NODES], todo[LARGE_NODES:]
        find, tried = walker(now), rules.tried(now[:, 1], now[:, 2], now[:, 4] > 0)

        def counted(batches):
            total = 0
            for bins, classes, folds in _slices(batches, width, trees):
                total = total + histogram(with_class(bins, classes), *find(bins, folds), tried)
            if np.ndim(total):
                firsts = range(0, len(now), SLICE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(firsts, pa.int32()), pa.array([total[k:k + SLICE].tobytes() for k in firsts], pa.binary())], ["first", "counts"])

        def chosen(batches):
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for first, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    totals[first] = totals.get(first, 0) + np.frombuffer(counts, np.int64)
            for first, total in totals.items():
                own = slice(first, first + SLICE)
                feature, cut, sides = rules.divide(total.reshape(-1, tried.shape[1], BINS, 2), tried[own], now[own, 1], now[own, 2])
                splits = np.column_stack([np.arange(first, first + len(feature)), feature, cut, sides.reshape(-1, 4)])
                yield pa.RecordBatch.from_arrays([pa.array([splits.astype(np.int64).tobytes()], pa.binary())], ["splits"])

        found = rows.mapInArrow(counted, "first int, counts binary").repartition("first").mapInArrow(chosen, "splits binary").collect()
        splits = np.vstack([np.frombuffer(r.splits, np.int64).reshape(-1, 7) for r in found])
        splits = splits[splits[:, 0].argsort()]
        feature, cut, sides = splits[:, 1], splits[:, 2], splits[:, 3:].reshape(-1, 2, 2)
        done = feature != LEAF
        known = sides.sum(1)
        forest.counts[now[done, 0]] = known[done]
        failed = now[~done & (now[:, 4] == 0)]
        parent, counts = now[done], sides[done].reshape(-1, 2)
        left = len(forest.feature) + 2 * np.arange(len(parent))
        forest.feature[parent[:, 0]], forest.cut[parent[:, 0]], forest.left[parent[:, 0]] = feature[done], cut[done], left
        _append(forest, np.full(len(counts), LEAF), np.zeros(len(counts)), np.zeros(len(counts)), counts)
        side, both = np.tile([0, 1], len(parent)), parent.repeat(2, 0)
        children = np.column_stack([left.repeat(2) + side, both[:, 1], 2 * both[:, 2] + side, both[:, 3] + 1, np.zeros(len(both), int), counts.sum(1)])
        children = children[rules.open(counts, children[:, 1], children[:, 3])]
        failed[:, 4] = 1
        small.append(children[children[:, 5] <= SMALL])
        todo = np.vstack([todo, failed, children[children[:, 5] > SMALL]])

    last = np.vstack(small)
    if not len(last):
        return forest
    # Nodes are dealt to tasks in runs of about as many rows.
    before = np.cumsum(last[:, 5]) - last[:, 5]
    share = min(TASK_ROWS, int(last[:, 5].sum()) // (2 * rows.sparkSession.sparkContext.defaultParallelism) + 1)
    task = np.unique(before // share, return_inverse=True)[1]
    task, find = task.astype(np.min_scalar_type(task.max())), walker(last)

    def sent(batches):
        for bins, classes, folds in _slices(batches, width, trees):
            row, node = find(bins, folds)
            order = np.argsort(task[node], kind="stable")
            row, node = row[order], node[order].astype(np.int32)
            used, starts = np.unique(task[node], return_index=True)
            ends = [*starts[1:], len(node)]
            own = with_class(bins, classes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), *(pa.array([make(a, b).tobytes() for a, b in zip(starts, ends)], pa.binary())
                                                    for make in (lambda a, b: node[a:b], lambda a, b: own.take(row[a:b], 0)))], ["task", "nodes", "rows"])

    def finished(table: pa.Table) -> pa.Table:
        node, own = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("nodes", np.int32), ("rows", np.uint8)))
        number, own = table.column("task")[0].as_py(), own.reshape(-1, width + 1)
        mine = np.flatnonzero(task == number)
        grown = subtrees(rules, own, np.arange(len(own)), node.astype(np.int64) - mine[0], *last[mine, 1:4].T)
        return pa.table([pa.array([number], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in grown)],
                        ["task", "feature", "cut", "left", "counts"])

    found = rows.mapInArrow(sent, "task int, nodes binary, rows binary").repartition(int(task.max()) + 1, "task").groupBy("task").applyInArrow(
        finished, "task int, feature binary, cut binary, left binary, counts binary").collect()
    new, end = [], len(forest.feature)
    for r in sorted(found, key=lambda r: r.task):
        feature, cut, left, counts = (np.frombuffer(part, kind) for part, kind in zip(r[1:], (np.int8, np.uint8, np.int32, np.int32)))
        mine, counts = last[task == r.task, 0], counts.reshape(-1, 2)
        left = np.where(feature == LEAF, 0, left - len(mine) + end)
        forest.feature[mine], forest.cut[mine], forest.left[mine], forest.counts[mine] = (part[:len(mine)] for part in (feature, cut, left, counts))
        new.append([part[len(mine):] for part in (feature, cut, left, counts)])
        end += len(feature) - len(mine)
    if new:
        _append(forest, *(np.concatenate(part) for part in zip(*new)))
    return forest


def _append(forest: Forest, *new: np.ndarray) -> None:
    """Add nodes: their feature, cut, left child and counts."""
    for name, part in zip(("feature", "cut", "left", "counts"), new):
        old = getattr(forest, name)
        setattr(forest, name, np.concatenate([old, part.astype(old.dtype)]))


def binned_rows(rows: DataFrame, edges: list[np.ndarray], x: str = "x", y: str = "class", fold: str = "fold") -> DataFrame:
    """``bins`` (one byte for each feature), ``class`` and ``fold``, spread over the session's cores."""
    empty = Forest(edges, 0)

    def binned(batches):
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            bins = empty.binned(values) if len(batch) else []
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bins], pa.binary()), *batch.columns[1:]], ["bins", "class", "fold"])

    narrow = rows.select(x, F.col(y).cast("int"), F.col(fold).cast("int"))
    return narrow.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, narrow.rdd.getNumPartitions())).mapInArrow(
        binned, "bins binary, class int, fold int")


def bin_edges(rows: DataFrame, n_features: int, x: str = "x") -> list[np.ndarray]:
    """Inner bin boundaries of each feature, at most ``BINS - 1``: quantiles of its values."""
    values = rows.select(*[F.col(x)[k].alias(f"x{k}") for k in range(n_features)])
    found = values.approxQuantile(values.columns, [k / BINS for k in range(BINS)], 1 / (8 * BINS))
    return [np.unique(np.array(q, float))[:BINS - 1] for q in found]


def _groups(rows: DataFrame, specs: list[TreeSpec], max_depth: int, n_features: int, seed: int, numbers: Sequence[int] | None,
            x: str, y: str, fold: str) -> Iterator[tuple[DataFrame, list[TreeSpec], Forest]]:
    """The binned rows, and trees in groups whose nodes fit in ``NODES`` at most."""
    edges = bin_edges(rows, n_features, x)
    table = materialize(binned_rows(rows, edges, x, y, fold))
    n_rows, numbers = table.count(), np.arange(len(specs)) if numbers is None else np.array(numbers)
    together = max(1, NODES // min(2 << max_depth, 2 * n_rows + 1))
    for k in range(0, len(specs), together):
        own = specs[k:k + together]
        yield table, own, _grow(table, n_rows, Rules(own, numbers[k:k + together], n_features, max_depth, seed), edges)


def grow_trees(rows: DataFrame, specs: list[TreeSpec], max_depth: int, n_features: int, seed: int = 0,
               x: str = "x", y: str = "class", fold: str = "fold", numbers: Sequence[int] | None = None) -> list[tuple[Forest, int]]:
    """For each spec its forest and the tree's number there.

    ``rows`` holds a feature array, a 0/1 label and the row's fold. Trees are grown in groups whose nodes
    fit in ``NODES`` at most, whatever the number of rows. A tree's random choices depend on its number: its
    place in ``specs``, unless ``numbers`` says otherwise.
    """
    return [(forest, t) for _, _, forest in _groups(rows, specs, max_depth, n_features, seed, numbers, x, y, fold) for t in range(forest.n_trees)]


def cross_validate(rows: DataFrame, specs: list[TreeSpec], depths: list[int], n_features: int, seed: int = 0,
                   x: str = "x", y: str = "class", fold: str = "fold", numbers: Sequence[int] | None = None) -> np.ndarray:
    """As :func:`fold_hits` for the trees of :func:`grow_trees`, of which only one group is kept at a time."""
    groups = _groups(rows, specs, max(depths), n_features, seed, numbers, x, y, fold)
    return np.vstack([_hits(table, forest, own, depths) for table, own, forest in groups])


def _hits(table: DataFrame, forest: Forest, specs: list[TreeSpec], depths: list[int]) -> np.ndarray:
    """Share of held-out rows of ``table`` (bins, class, fold) that each tree, cut off at each depth, labels correctly."""
    held, votes = np.array([s.held_out_fold for s in specs]), forest.votes(slice(None)).astype(np.uint8)
    walked = Forest(forest.edges, forest.n_trees, forest.feature, forest.cut, forest.left)

    def scored(batches):
        hits = np.zeros((len(held), len(depths) + 1), np.int64)
        for bins, classes, folds in _slices(batches, len(walked.edges), len(held)):
            for left_out in np.unique(folds):
                trees = np.flatnonzero(held == left_out)
                own, truth = bins[folds == left_out], classes[folds == left_out, None]
                node = np.tile(trees, (len(own), 1))
                hits[trees, -1] += len(own)
                for depth in range(max(depths) + 1 if len(trees) else 0):
                    if depth in depths:
                        hits[trees, depths.index(depth)] += (votes[node] == truth).sum(0)
                    node = walked.step(own, node)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(hits.size)), pa.array(hits.ravel())], ["cell", "hits"])

    hits = np.zeros((len(held), len(depths) + 1))
    for cell, number in table.mapInArrow(scored, "cell bigint, hits bigint").groupBy("cell").agg(F.sum("hits")).collect():
        hits.flat[cell] = number
    return hits[:, :-1] / np.maximum(hits[:, -1:], 1)


def fold_hits(rows: DataFrame, trees: list[tuple[Forest, int]], specs: list[TreeSpec], depths: list[int],
              x: str = "x", y: str = "class", fold: str = "fold") -> np.ndarray:
    """Share of held-out rows that each tree, cut off at each depth, labels correctly: specs x depths."""
    out = []
    for forest in {id(f): f for f, _ in trees}.values():
        own = [s for (f, _), s in zip(trees, specs) if f is forest]
        out.append(_hits(binned_rows(rows, forest.edges, x, y, fold), forest, own, depths))
    return np.vstack(out)


def with_prediction(rows: DataFrame, forest: Forest, tree: int, depth: int, keep: list[str], x: str = "x") -> DataFrame:
    """Columns ``keep`` and the 0/1 ``prediction`` of one tree cut off at ``depth``."""
    def predicted(batches):
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(forest.edges))
            bins, node = forest.binned(values), np.full((len(batch), 1), tree)
            for _ in range(depth):
                node = forest.step(bins, node)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(forest.votes(node[:, 0]), pa.int32())], [*keep, "prediction"])

    schema = rows.select(*keep).schema.add("prediction", IntegerType())
    return rows.select(x, *keep).mapInArrow(predicted, schema)
