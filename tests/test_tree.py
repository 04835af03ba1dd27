"""Trees grown together, against one tree grown alone by plain loops, on made-up rows."""

import numpy as np
import pytest

from touchdown.models import tree as T


def _rows(spark, n=260, seed=5):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 2, n), rng.integers(0, 5, n), np.ones(n)]).astype(float)
    y = (((x[:, 0] > 0.3) & (x[:, 1] > 0)) | (x[:, 2] == 3)).astype(int) ^ (rng.random(n) < 0.05)
    fold = np.arange(n) % 4
    table = spark.createDataFrame([(v.tolist(), int(c), int(f)) for v, c, f in zip(x, y, fold)], "x array<double>, class int, fold int")
    return table.repartition(3), x, y, fold


def _alone(bins, y, spec, depth):
    """Nested (feature, cut, left, right) with class counts as leaves; every feature tried at every node."""
    counts = (int((y == 0).sum()), int((y == 1).sum()))
    if depth == 0 or min(counts) == 0 or len(y) < max(spec.min_samples_split, 2 * spec.min_samples_leaf):
        return counts
    best = None
    for f in range(bins.shape[1]):
        for cut in np.unique(bins[:, f])[:-1]:
            side = bins[:, f] <= cut
            if min(side.sum(), (~side).sum()) < spec.min_samples_leaf:
                continue
            worth = 0.0
            for own in (y[side], y[~side]):
                p = np.bincount(own, minlength=2) / len(own)
                worth += len(own) * (1 - (p ** 2).sum() if spec.criterion == "gini" else -sum(q * np.log2(q) for q in p if q))
            if best is None or worth < best[0] - 1e-9:
                best = (worth, f, int(cut), side)
    if best is None:
        return counts
    _, f, cut, side = best
    return f, cut, _alone(bins[side], y[side], spec, depth - 1), _alone(bins[~side], y[~side], spec, depth - 1)


def _nested(forest, node):
    if forest.feature[node] == T.LEAF:
        return tuple(forest.counts[node].tolist())
    left = int(forest.left[node])
    return int(forest.feature[node]), int(forest.cut[node]), _nested(forest, left), _nested(forest, left + 1)


def test_trees_match_one_grown_alone(spark):
    table, x, y, fold = _rows(spark)
    specs = [T.TreeSpec(c, "best", 4, leaf, split, held) for c in ("gini", "entropy") for leaf, split, held in ((1, 2, -1), (4, 2, 1), (2, 30, -1))]
    trees = T.grow_trees(table, specs, 5, 4)
    for (forest, root), spec in zip(trees, specs):
        kept = fold != spec.held_out_fold
        assert _nested(forest, root) == _alone(forest.binned(x)[kept], y[kept], spec, 5)
    assert trees[0][0].depth() == 5


def test_few_and_random_features_still_learn(spark):
    table, x, y, fold = _rows(spark)
    specs = [T.TreeSpec("gini", s, 1, 2, 5, f) for s in ("best", "random") for f in range(4)]
    trees = T.grow_trees(table, specs, 8, 4)
    hits = T.fold_hits(table, trees, specs, [0, 2, 8])
    assert hits.shape == (8, 3) and hits[:4, 2].mean() > 0.8 and hits[4:, 2].mean() > 0.75
    again = T.grow_trees(table.repartition(5), specs, 8, 4)
    assert (trees[0][0].feature == again[0][0].feature).all() and (trees[0][0].counts == again[0][0].counts).all()
    for k, (spec, (forest, root)) in enumerate(zip(specs, trees)):
        node = np.full((len(x), 1), root)
        for _ in range(8):
            node = forest.step(forest.binned(x), node)
        held = fold == spec.held_out_fold
        assert hits[k, 2] == pytest.approx((forest.votes(node[:, 0]) == y)[held].mean())


def test_groups_of_trees_equal_all_at_once(spark, monkeypatch):
    table, *_ = _rows(spark, 80)
    specs = [T.TreeSpec("gini", "best", 4, 1, 2, f) for f in (-1, 0, 1)]
    whole = T.grow_trees(table, specs, 4, 4)
    monkeypatch.setattr(T, "NODES", 40)
    parts = T.grow_trees(table, specs, 4, 4)
    assert len({id(f) for f, _ in parts}) == 3
    assert [_nested(*t) for t in parts] == [_nested(*t) for t in whole]
    assert np.allclose(T.fold_hits(table, parts, specs, [4]), T.fold_hits(table, whole, specs, [4]))


def test_deeper_trees_take_no_more_passes(spark):
    table, *_ = _rows(spark)
    specs, jobs = [T.TreeSpec("gini", "random", 1, 1, 2, f) for f in (-1, 0)], []
    for depth in (2, 14):
        spark.sparkContext.setJobGroup(f"trees of depth {depth}", "")
        trees = T.grow_trees(table, specs, depth, 4)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trees of depth {depth}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert trees[0][0].depth() > 6 and jobs[0] == jobs[1]


def test_large_nodes_are_divided_alike(spark, monkeypatch):
    table, *_ = _rows(spark)
    specs = [T.TreeSpec(c, s, m, 2, 5, f) for c in ("gini", "entropy") for s in ("best", "random") for m in (1, 3) for f in (-1, 2)]
    whole = T.grow_trees(table, specs, 7, 4)
    for name, value in (("SMALL", 25), ("LARGE_NODES", 30), ("TASK_ROWS", 60), ("PAIRS", 500), ("SLICE", 3)):
        monkeypatch.setattr(T, name, value)
    parts = T.grow_trees(table, specs, 7, 4)
    assert [_nested(*t) for t in parts] == [_nested(*t) for t in whole]
    assert (T.cross_validate(table, specs, [2, 7], 4) == T.fold_hits(table, whole, specs, [2, 7])).all()


def test_odd_rows(spark):
    nothing = spark.createDataFrame([], "x array<double>, class int, fold int")
    forest, root = T.grow_trees(nothing, [T.TreeSpec()], 3, 2)[0]
    assert _nested(forest, root) == (0, 0)
    same = spark.createDataFrame([([1.0, None], k % 2, 0) for k in range(9)], "x array<double>, class int, fold int")
    forest, root = T.grow_trees(same, [T.TreeSpec()], 3, 2)[0]
    assert _nested(forest, root) == (5, 4)
    assert {r.prediction for r in T.with_prediction(same, forest, root, 3, ["class"]).collect()} == {0}
