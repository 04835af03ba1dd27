"""The neighbour search against a plain sort of all distances."""

import random

import numpy as np
import pytest

from touchdown.operators import knn


def _nearest(queries, refs, k, p, grouped):
    out = set()
    for q, x, g in queries:
        dist = []
        for r, y, label, h in refs:
            if not grouped or g != h:
                gaps = [abs(a - b) for a, b in zip(x, y)]
                dist.append((sum(gaps) if p == 1 else sum(d * d for d in gaps) ** 0.5, r, label))
        out |= {(q, rank, r, label, d) for rank, (d, r, label) in enumerate(sorted(dist)[:k], 1)}
    return out


@pytest.mark.parametrize("p, grouped", [(1, True), (2, False)])
def test_blocks_find_the_same_neighbours(spark, monkeypatch, p, grouped):
    monkeypatch.setattr(knn, "BLOCK_ROWS", 9)
    rng = random.Random(5)
    point = lambda: [float(rng.randrange(3)) for _ in range(3)]      # few values, so that many distances tie
    refs = [(i, point(), i % 2, i % 4) for i in range(40)]
    queries = [(100 + i, point(), i % 4) for i in range(25)]
    found = knn.k_nearest(
        spark.createDataFrame(queries, "qid bigint, x array<double>, g int"),
        spark.createDataFrame(refs, "rid bigint, x array<double>, label int, g int"), 6, p, group="g" if grouped else None)
    assert {tuple(r) for r in found.collect()} == _nearest(queries, refs, 6, p, grouped)


def test_no_references_give_no_neighbours(spark):
    queries = spark.createDataFrame([(1, [0.0])], "qid bigint, x array<double>")
    assert knn.k_nearest(queries, spark.createDataFrame([], "rid bigint, x array<double>, label int"), 3).count() == 0


@pytest.mark.parametrize("p", [1, 2])
def test_far_points_are_not_compared(monkeypatch, p):
    rng, compared, length = np.random.default_rng(1), [], knn._length
    monkeypatch.setattr(knn, "_length", lambda gaps, p: (d := length(gaps, p), compared.append(d.size))[0])
    x = np.column_stack([rng.random((6000, 2)), rng.integers(0, 2, (6000, 3))])
    points = knn.Points(x, np.arange(6000), np.arange(6000) % 10)
    found = {}
    for row, ref, dist in knn.search(points, points, 5, p, True, np.full(6000, np.inf)):
        for i, j, d in zip(row, ref, dist):
            found.setdefault(int(i), []).append((d, int(j)))
    assert len(found) == 6000 and sum(compared) < 6000 * 6000 / 5
    for i in range(0, 6000, 50):
        gaps = np.abs(x - x[i])
        dist = np.where(points.group == i % 10, np.inf, gaps.sum(1) if p == 1 else np.sqrt((gaps ** 2).sum(1)))
        assert [j for _, j in found[i]] == np.lexsort((points.id, dist))[:5].tolist()
