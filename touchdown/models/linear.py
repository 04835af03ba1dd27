"""Many L2-regularised linear classifiers trained together by Newton's method.

Cross-validation fits the same model family for every (candidate, fold)
pair. Here all models advance together: each task computes the gradient and
Hessian terms of every model for its rows with numpy, the small sums are added
by model, and the driver solves one (d + 1)-square system per model. Only those
sums, never rows, reach the driver.

Objective per model: C * sum(loss(y * f(x))) + |w|^2 / 2, intercept not
penalised, y in {-1, +1}. ``logistic`` is the log loss. ``hinge`` is solved
through a smoothed hinge (quadratic within h of the kink) whose smoothing is
shrunk towards zero, so the result approaches the hinge optimum.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.session import materialize

# The functions that add up rows travel with the task; workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing widths for the hinge; the first puts every row of w = 0 in the quadratic zone.
HINGE_SMOOTHING = (2.0, 0.2, 0.02)
# Newton steps are tried at these lengths; where the hinge is flat, steps can be far too long.
STEP_LENGTHS = tuple(0.4 ** k for k in range(36))
# Most steps are best at one of the first few lengths; the next ones are tried, in these portions, only while the objective falls.
PORTIONS = (4, 8, 24)


@dataclass(frozen=True)
class LinearSpec:
    """One model to fit: its id, C, the fold left out (-1 trains on every row), and which of
    the fit's feature maps it works on."""

    model_id: int
    C: float
    held_out_fold: int
    view: int = 0


def _dot(w: Column, x: Column, d: int) -> Column:
    z = w[d]
    for i in range(d):
        z = z + w[i] * x[i]
    return z


def _model_table(rows: DataFrame, specs: list[LinearSpec], weights: dict[int, np.ndarray]) -> DataFrame:
    """One small row per model: index, C, held-out fold and current weights."""
    data = [(i, float(s.C), int(s.held_out_fold), [float(v) for v in weights[s.model_id]]) for i, s in enumerate(specs)]
    return rows.sparkSession.createDataFrame(data, "_m int, _C double, _held int, _w array<double>")


def _exploded(rows: DataFrame, models: DataFrame, n_models: int, x: str, y: str, fold: str, held_out: bool) -> DataFrame:
    """One row per (row, model) pair where the model trains on (or, with
    ``held_out``, is scored on) the row. The model table is bounded by the
    number of models and broadcast."""
    idx = F.explode(F.sequence(F.lit(0), F.lit(n_models - 1))).alias("_m")
    e = rows.select(F.col(x).alias("_x"), F.col(y).alias("_label"), F.col(fold).alias("_f"), idx)
    e = e.join(F.broadcast(models), "_m")
    keep = (F.col("_f") == F.col("_held")) if held_out else (F.col("_f") != F.col("_held"))
    return e.filter(keep).withColumn("_y", (F.col("_label") * 2 - 1).cast("double"))


def _loss_terms(t: np.ndarray, loss: str, h: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, first and second derivative with respect to t = y * f(x)."""
    if loss == "logistic":
        s = 1 / (1 + np.exp(np.clip(t, -500, 500)))
        return np.logaddexp(0, -t), -s, s * (1 - s)
    gap = 1 - t
    bent = (gap > 0) & (gap < h)
    return (np.where(bent, gap * gap / (2 * h), np.maximum(gap - h / 2, 0) * (gap > 0)),
            np.where(bent, -gap / h, -(gap > 0).astype(float)), bent / h)


def _total_loss(t: np.ndarray, loss: str, h: float) -> float:
    """The sum of the losses alone, which the search for step lengths needs most often."""
    if loss == "logistic":
        return np.logaddexp(0, -t).sum()
    gap = 1 - t
    bent = np.clip(gap, 0, h)
    return bent @ (gap - bent / 2) / h


def _sums(rows: DataFrame, specs: list[LinearSpec], measure, views=(np.asarray,), held_out: bool = False) -> dict[int, np.ndarray]:
    """Per model, the sum over its training rows (or those held out) of ``measure(spec, x, y)``: one Spark job.

    Each task adds up its rows with numpy and sends one short array per model; these are
    added by model, and only the totals reach the driver.
    """
    layout = "model int, total array<double>"
    alike: dict[tuple[int, int], list[LinearSpec]] = {}         # models that see the same rows
    for s in specs:
        alike.setdefault((s.view, s.held_out_fold), []).append(s)

    def packed(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))], ["model", "total"])

    def measured(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                raw = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
                seen = {v: np.hstack([views[v](raw), np.ones((len(raw), 1))]) for v in {s.view for s in specs}}
                y, fold = 2.0 * batch.column(1).to_numpy() - 1, batch.column(2).to_numpy()
                for (view, left_out), own in alike.items():
                    kept = (fold == left_out) == held_out
                    x, sign = seen[view][kept], y[kept]
                    for s in own:
                        totals[s.model_id] = totals.get(s.model_id, 0) + measure(s, x, sign)
        yield packed(totals)

    def added(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for model, total in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[model] = totals.get(model, 0) + np.array(total)
        yield packed(totals)

    return {r.model: np.array(r.total) for r in rows.mapInArrow(measured, layout).repartition("model").mapInArrow(added, layout).collect()}


def _objective(L: float, w: np.ndarray) -> float:
    return L + 0.5 * float(np.dot(w[:-1], w[:-1]))


def fit_linear_models(
    rows: DataFrame,
    specs: list[LinearSpec],
    loss: str = "logistic",
    x: str = "x",
    y: str = "class",
    fold: str = "fold",
    n_features: int | None = None,
    max_iter: int = 200,
    tol: float = 1e-14,
    views: Sequence[Callable[[np.ndarray], np.ndarray]] = (np.asarray,),
    smoothing: Sequence[float] = HINGE_SMOOTHING,
    start: dict[int, np.ndarray] | None = None,
) -> dict[int, np.ndarray]:
    """Weights (features then intercept) of every model in ``specs``.

    ``rows`` holds a feature array ``x``, a 0/1 label ``y`` and the row's ``fold``. Each
    iteration takes one pass for the Newton steps of all models and one or a few that try a range of
    step lengths. A model is done when its step promises an improvement below ``tol`` times its
    objective; the fit raises if any is not after ``max_iter`` iterations. ``views`` are maps from
    the feature matrix to that of a model, and ``start`` has weights to begin with.
    """
    rows = materialize(rows.select(x, F.col(y).cast("int"), F.col(fold).cast("int")))
    d = n_features if n_features is not None else len(rows.first()[0])
    widths = [views[v](np.zeros((1, d))).shape[1] for v in range(len(views))]
    weights = {s.model_id: np.zeros(widths[s.view] + 1) for s in specs} | (start or {})
    for h in (0.0,) if loss == "logistic" else smoothing:
        active = list(specs)
        for _ in range(max_iter):
            def newton_terms(s: LinearSpec, a: np.ndarray, sign: np.ndarray) -> np.ndarray:
                value, first, second = _loss_terms(sign * (a @ weights[s.model_id]), loss, h)
                slope = a.T @ (first * sign)
                if loss == "logistic":
                    curve = (a * second[:, None]).T @ a
                else:       # only rows near the kink count, all of them alike
                    bent = a.take(np.flatnonzero(second), 0)
                    curve = bent.T @ bent / h
                return s.C * np.concatenate([[value.sum()], slope, curve.ravel()])

            steps, objectives, going = {}, {}, []
            for model, total in _sums(rows, active, newton_terms, views).items():
                w = weights[model]
                slope = total[1:len(w) + 1] + np.append(w[:-1], 0.0)
                curve = total[len(w) + 1:].reshape(len(w), len(w)) + np.diag(np.append(np.ones(len(w) - 1), 1e-10))
                steps[model] = -np.linalg.lstsq(curve, slope, rcond=None)[0]
                objectives[model] = _objective(total[0], w)
                if -slope @ steps[model] > tol * (1 + abs(objectives[model])):
                    going.append(model)
            active = [s for s in active if s.model_id in going]
            if not active:
                break

            # Along a step the objective is convex: once it rises, no shorter length is better.
            tried: dict[int, list[float]] = {s.model_id: [] for s in active}
            searching, first = active, 0
            for portion in PORTIONS:
                lengths = STEP_LENGTHS[first:first + portion]

                def losses(s: LinearSpec, a: np.ndarray, sign: np.ndarray) -> np.ndarray:
                    now, change = sign * (a @ weights[s.model_id]), sign * (a @ steps[s.model_id])
                    return s.C * np.array([_total_loss(now + length * change, loss, h) for length in lengths])

                for model, totals in _sums(rows, searching, losses, views).items():
                    tried[model] += [_objective(t, weights[model] + length * steps[model]) for t, length in zip(totals, lengths)]
                first += portion
                searching = [s for s in searching if np.argmin(tried[s.model_id]) == first - 1 or min(tried[s.model_id]) >= objectives[s.model_id]]
                if not searching:
                    break

            for model, values in tried.items():
                best = int(np.argmin(values))
                if values[best] >= objectives[model]:
                    active = [s for s in active if s.model_id != model]  # at the limit of floating-point numbers
                else:
                    weights[model] = weights[model] + STEP_LENGTHS[best] * steps[model]
            if not active:
                break
        else:
            raise RuntimeError(f"{len(active)} linear models did not converge in {max_iter} iterations")
    return weights


def held_out_accuracy(rows: DataFrame, specs: list[LinearSpec], weights: dict[int, np.ndarray], views: Sequence[Callable]) -> dict[int, float]:
    """Share of held-out rows (columns as for the fit: features, label, fold) that each model labels correctly."""
    def hits(s: LinearSpec, a: np.ndarray, sign: np.ndarray) -> np.ndarray:
        return np.array([((a @ weights[s.model_id] > 0) == (sign > 0)).sum(), len(a)], float)

    return {m: right / max(n, 1) for m, (right, n) in _sums(rows, specs, hits, views, held_out=True).items()}


def loss_and_bound(rows: DataFrame, spec: LinearSpec, w: np.ndarray, loss: str, h: float = HINGE_SMOOTHING[-1]) -> tuple[float, float]:
    """The exact objective at ``w`` and a lower bound that no weights can go below.

    The bound is the dual objective. Each row's multiplier is C times the slope of its loss (for the hinge, smoothed
    by ``h`` as in the fit), scaled down in one class so that both classes weigh the same, as
    the free intercept demands.
    """
    def multipliers(a: np.ndarray, sign: np.ndarray) -> np.ndarray:
        return -_loss_terms(sign * (a @ w), loss, h)[1]

    def weighed(s: LinearSpec, a: np.ndarray, sign: np.ndarray) -> np.ndarray:
        m, t = multipliers(a, sign), sign * (a @ w)
        return np.array([(np.logaddexp(0, -t) if loss == "logistic" else np.maximum(0, 1 - t)).sum(), m[sign > 0].sum(), m[sign < 0].sum()])

    total, positive, negative = _sums(rows, [spec], weighed)[spec.model_id]
    even = min(positive, negative)

    def dual(s: LinearSpec, a: np.ndarray, sign: np.ndarray) -> np.ndarray:
        m = multipliers(a, sign) * even / np.where(sign > 0, max(positive, 1e-300), max(negative, 1e-300))
        p = np.clip(m, 1e-300, 1)
        gain = -p * np.log(p) - (1 - p) * np.log1p(-np.minimum(p, 1 - 1e-16)) if loss == "logistic" else m
        return np.append(gain.sum(), (m * sign) @ a[:, :-1])

    gain, *pull = _sums(rows, [spec], dual)[spec.model_id]
    return float(_objective(spec.C * total, w)), float(spec.C * gain) - 0.5 * spec.C ** 2 * float(np.dot(pull, pull))


def fold_accuracy(
    rows: DataFrame, specs: list[LinearSpec], weights: dict[int, np.ndarray], x: str = "x", y: str = "class", fold: str = "fold"
) -> DataFrame:
    """Accuracy of each model on its held-out fold: ``model_id, accuracy``."""
    d = len(next(iter(weights.values()))) - 1
    models = _model_table(rows, specs, weights).withColumn(
        "model_id", F.array(*[F.lit(s.model_id) for s in specs])[F.col("_m")]
    )
    e = _exploded(rows, models, len(specs), x, y, fold, held_out=True)
    pred = F.when(_dot(F.col("_w"), F.col("_x"), d) > 0, 1).otherwise(0)
    return e.groupBy("model_id").agg(F.avg((pred == F.col("_label")).cast("double")).alias("accuracy"))


def predict(rows: DataFrame, w: np.ndarray, x: str = "x") -> Column:
    """0/1 prediction column of one model."""
    return F.when(_dot(F.array(*[F.lit(float(v)) for v in w]), F.col(x), len(w) - 1) > 0, 1).otherwise(0)
