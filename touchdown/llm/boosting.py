"""Gradient-boosted trees for a yes/no question, in numpy; small models for use inside other jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A split (``feature <= limit`` goes to ``low``) or, with ``feature`` -1, a leaf."""
    feature: int
    limit: float
    value: float
    low: Node | None = None
    high: Node | None = None


class Trees(NamedTuple):
    start: float
    roots: list[Node]


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, rounds: int = 40, depth: int = 3,
              rate: float = 0.3, smoothing: float = 1.0, cuts: int = 32) -> Trees:
    """Minimise weighted logistic loss; each tree is grown by second-order gains over at most ``cuts`` cuts a feature."""
    weight = np.ones(len(y)) if weight is None else weight
    limits = [np.unique(np.quantile(np.unique(x[:, f]), np.linspace(0, 1, cuts), method="lower")) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(own, x[:, f]) for f, own in enumerate(limits)], 1)
    share = np.clip((weight * y).sum() / weight.sum(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    total, roots = np.full(len(y), start), []

    def grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, left: int) -> Node:
        g, h = slope[rows].sum(), curve[rows].sum()
        best = (1e-6, -1, 0)
        for f in range(x.shape[1]) if left else ():
            sums = [np.cumsum(np.bincount(bins[rows, f], v[rows], len(limits[f]) + 1))[:-1] for v in (slope, curve)]
            gain = sums[0] ** 2 / (sums[1] + smoothing) + (g - sums[0]) ** 2 / (h - sums[1] + smoothing) - g ** 2 / (h + smoothing)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (gain[at], f, at)
        _, f, at = best
        if f < 0:
            value = rate * g / (h + smoothing)
            total[rows] += value
            return Node(-1, 0.0, float(value))
        low = bins[rows, f] <= at
        return Node(f, float(limits[f][at]), 0.0, grow(rows[low], slope, curve, left - 1), grow(rows[~low], slope, curve, left - 1))

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(y)), weight * (y - p), weight * p * (1 - p), depth))
    return Trees(start, roots)


def predict_trees(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of yes for every row."""
    total = np.full(len(x), model.start)

    def add(node: Node, rows: np.ndarray) -> None:
        if node.feature < 0:
            total[rows] += node.value
        elif len(rows):
            low = x[rows, node.feature] <= node.limit
            add(node.low, rows[low])
            add(node.high, rows[~low])

    for root in model.roots:
        add(root, np.arange(len(x)))
    return 1 / (1 + np.exp(-total))


def trees_sql(model: Trees, features: Sequence[str]) -> str:
    """The same probability as a SQL expression over ``features``."""
    def tree(node: Node) -> str:
        if node.feature < 0:
            return f"{node.value:.9g}D"
        return f"if({features[node.feature]} <= {node.limit:.9g}D, {tree(node.low)}, {tree(node.high)})"
    return f"1 / (1 + exp(-({model.start:.9g}D + {' + '.join(map(tree, model.roots))})))"
