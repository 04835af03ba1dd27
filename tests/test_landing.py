"""Landing-model preparation and k-NN against reference SQL and a NumPy brute force."""

import hashlib
import math
import os

import duckdb
import numpy as np
import pytest

from tests.compare import assert_same, duckdb_frame
from touchdown.models.prep import FEATURES
from touchdown.plans import landing as L
from touchdown.plans import landing_sql as S

CASES = [
    (L.feature_label_align, S.FEATURE_LABEL_ALIGN_SQL),
    (L.feature_standardize, S.FEATURE_STANDARDIZE_SQL),
    (L.train_test_split, S.TRAIN_TEST_SPLIT_SQL),
    (L.stratified_folds, S.STRATIFIED_FOLDS_SQL),
    (L.knn_classify, S.KNN_CLASSIFY_SQL),
    (L.feature_label_unpaired, S.FEATURE_LABEL_UNPAIRED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), duckdb_frame(root, sql))


def _brute(root):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT f.*, l.class FROM read_parquet('{root}/landing_features.parquet') f "
        f"JOIN read_parquet('{root}/landing_labels.parquet') l USING (flight_number)"
    ).fetchdf()
    rows["h"] = [hashlib.md5(f"2:{k}".encode()).hexdigest() for k in rows.flight_number]
    rows = rows.sort_values(["h", "flight_number"]).reset_index(drop=True)
    n_test = math.ceil(len(rows) / 5)
    test, train = rows.iloc[:n_test].copy(), rows.iloc[n_test:].copy()
    train = train.sort_values("flight_number")
    train["fold"] = train.groupby("class").cumcount() % 10
    mu = train[list(FEATURES)].mean()
    sd = train[list(FEATURES)].std(ddof=0)
    z = lambda df: ((df[list(FEATURES)] - mu) / sd.replace(0, np.nan)).fillna(0.0).to_numpy()
    return train, test, z(train), z(test)


def _vote(d, labels, keys, k):
    order = np.lexsort((keys, d))[:k]
    return 1 if labels[order].sum() * 2 > len(order) else 0


def test_grid_search_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    train, _, x, _ = _brute(root)
    y, keys, folds = train["class"].to_numpy(), train.flight_number.to_numpy(), train.fold.to_numpy()
    want = {}
    for p in (1, 2):
        for k in range(1, 11):
            accs = []
            for f in range(10):
                qi, ri = np.where(folds == f)[0], np.where(folds != f)[0]
                ok = 0
                for i in qi:
                    diff = np.abs(x[ri] - x[i])
                    d = diff.sum(1) if p == 1 else np.sqrt((diff ** 2).sum(1))
                    ok += _vote(d, y[ri], keys[ri], k) == y[i]
                accs.append(ok / len(qi))
            want[(k, p)] = sum(accs) / 10
    got = {(r.n_neighbors, r.p): r.mean_accuracy for r in L.knn_grid_search(spark, root).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-9), key
    best = L.knn_best_params(spark, root).first()
    top = max(want.values())
    assert best.mean_accuracy == pytest.approx(top)
    assert (best.n_neighbors, best.p) == min(kp for kp, v in want.items() if abs(v - top) < 1e-12)


def test_tuned_predictions_accuracy_and_confusion(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    preds = L.knn_test_predictions(spark, root)
    acc = L.accuracy_table(preds).first()
    assert acc.test_rows == preds.count()
    assert acc.accuracy >= 0.8
    cm = L.confusion_matrix(preds).collect()
    assert len(cm) == 4 and sum(r.rows for r in cm) == acc.test_rows
