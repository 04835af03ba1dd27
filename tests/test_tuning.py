"""Tuned landing models against independent numpy solutions."""

import json
import os

import numpy as np
import pytest
from touchdown.functions.columns import round_metric
from touchdown.models.linear import loss_and_bound, LinearSpec
from touchdown.models.prep import FEATURES
from touchdown.plans import landing


def _objective(w, x, y, c, loss):
    t = (2 * y - 1) * (x @ w[:-1] + w[-1])
    return c * (np.logaddexp(0, -t) if loss == "logistic" else np.maximum(0, 1 - t)).sum() + w[:-1] @ w[:-1] / 2


def _logistic(x, y, c):
    """Plain Newton steps on all rows."""
    a, w, ridge = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1), np.append(np.ones(x.shape[1]), 1e-12)
    for _ in range(40):
        p = 1 / (1 + np.exp(-a @ w))
        w = w - np.linalg.solve(c * (a.T * (p * (1 - p))) @ a + np.diag(ridge), c * a.T @ (p - y) + ridge * w)
    return w


def test_halves_round_to_the_even_digit(spark):
    rows = spark.createDataFrame([(0.123455,), (0.123445,), (0.5,), (None,)], "v double")
    assert [r[0] for r in rows.select(round_metric("v")).collect()] == [0.12346, 0.12344, 0.5, None]


@pytest.mark.parametrize("loss", ["logistic", "hinge"])
def test_bound_lies_below_every_objective(spark, loss):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + rng.normal(size=200) > 0.4).astype(int)
    rows = spark.createDataFrame([(v.tolist(), int(c), 0) for v, c in zip(x, y)], "x array<double>, class int, fold int")
    best = _logistic(x, y, 0.5)
    for scale in (0, 0.3, 1):
        value, bound = loss_and_bound(rows, LinearSpec(0, 0.5, -1), best * scale, loss, 0.5)
        assert value == pytest.approx(_objective(best * scale, x, y, 0.5, loss))
        assert bound <= min(_objective(best * s + rng.normal(size=4) * d, x, y, 0.5, loss) for s in (0.5, 1, 1.5) for d in (0, 0.1) for _ in range(50)) + 1e-9
    assert loss == "hinge" or value - bound < 1e-6 * value


@pytest.mark.parametrize("job, column, grid", [
    (landing.logistic_regression_tune, "C", landing.LOGISTIC_C), (landing.linear_svm_tune, "C", landing.SVM_C)])
def test_linear_grids(spark, data_dir, job, column, grid):
    rows = job(spark, os.path.join(data_dir, "sf0.01")).orderBy("candidate").collect()
    assert [r[column] for r in rows] == pytest.approx(list(grid)) and all(0 <= r.mean_accuracy <= 1 for r in rows)
