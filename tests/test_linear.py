"""Batched Newton training of linear classifiers, on small made-up data."""

import numpy as np
import pytest

from touchdown.models import linear
from touchdown.models.linear import LinearSpec, fit_linear_models, fold_accuracy


def _data(spark, n=240, seed=7):
    # Made-up points for the test: two noisy classes split by a tilted line.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.7, size=n)) > 0).astype(int)
    fold = np.arange(n) % 4
    rows = [([float(v) for v in x[i]], int(y[i]), int(fold[i])) for i in range(n)]
    return spark.createDataFrame(rows, "x array<double>, class int, fold int"), x, y, fold


@pytest.mark.parametrize("C", [0.05, 1.0])
def test_logistic_gradient_vanishes(spark, C):
    df, x, y, fold = _data(spark)
    specs = [LinearSpec(0, C, -1), LinearSpec(1, C, 2)]
    w = fit_linear_models(df, specs, "logistic", n_features=3)
    for spec in specs:
        keep = fold != spec.held_out_fold
        xt = np.hstack([x[keep], np.ones((keep.sum(), 1))])
        p = 1 / (1 + np.exp(-xt @ w[spec.model_id]))
        grad = C * xt.T @ (p - y[keep]) + np.append(w[spec.model_id][:-1], 0.0)
        assert np.max(np.abs(grad)) < 1e-6


def test_held_out_accuracy_is_sensible(spark):
    df, *_ = _data(spark)
    specs = [LinearSpec(f, 1.0, f) for f in range(4)]
    w = fit_linear_models(df, specs, "logistic", n_features=3)
    acc = {r.model_id: r.accuracy for r in fold_accuracy(df, specs, w).collect()}
    assert set(acc) == {0, 1, 2, 3}
    assert min(acc.values()) > 0.7


def test_hinge_reaches_the_optimum(spark):
    """No small change of the weights lowers the exact hinge objective noticeably."""
    df, x, y, _ = _data(spark)
    w = fit_linear_models(df, [LinearSpec(0, 1.0, -1)], "hinge", n_features=3)[0]
    a, sign = np.hstack([x, np.ones((len(x), 1))]), 2 * y - 1

    def objective(v):
        return np.maximum(0, 1 - sign * (a @ v)).sum() + v[:-1] @ v[:-1] / 2

    rng = np.random.default_rng(1)
    best = min(objective(w + rng.normal(scale=s, size=4)) for s in (0.3, 0.1, 0.03, 0.01) for _ in range(500))
    assert objective(w) <= best * 1.002


@pytest.mark.parametrize("loss, h", [("logistic", 0.0), ("hinge", 0.5)])
def test_total_loss_adds_up_the_losses_of_all_rows(loss, h):
    t = np.linspace(-3, 3, 101)
    assert linear._total_loss(t, loss, h) == pytest.approx(linear._loss_terms(t, loss, h)[0].sum(), rel=1e-12)


def test_step_lengths_tried_in_portions_lead_to_the_same_weights(spark, monkeypatch):
    df, *_ = _data(spark, 120)
    specs = [LinearSpec(0, 100.0, -1), LinearSpec(1, 0.01, 2)]
    few = fit_linear_models(df, specs, "hinge", n_features=3, smoothing=(2.0, 0.2))
    monkeypatch.setattr(linear, "PORTIONS", (len(linear.STEP_LENGTHS),))
    whole = fit_linear_models(df, specs, "hinge", n_features=3, smoothing=(2.0, 0.2))
    assert sum(linear.PORTIONS) == len(linear.STEP_LENGTHS) and all(np.allclose(few[m], whole[m], atol=1e-6) for m in few)
