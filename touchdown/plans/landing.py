"""Landing classifier jobs: data preparation and k-nearest-neighbour tuning.

Rows are landing features paired with labels by flight number. The test
rows are the first fifth (rounded up) in the order of the MD5 of
``'2:<flight_number>'``; the rest train. Features are standardised with the
training rows' statistics, and training rows fall into ten folds that keep
class proportions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.models import prep
from touchdown.models.linear import LinearSpec, fit_linear_models, fold_accuracy
from touchdown.operators.knn import k_nearest, majority_vote
from touchdown.session import materialize
from touchdown.sources.tables import read_table

# Neighbour counts and distance orders searched for k-NN, in grid order.
KNN_NEIGHBOURS = tuple(range(1, 11))
KNN_P = (1, 2)
# The fixed k-NN model: five neighbours, Euclidean distance.
KNN_DEFAULT = (5, 2)


@dataclass
class Prepared:
    train: DataFrame  # flight_number, class, fold, x (standardised features)
    test: DataFrame  # flight_number, class, x
    stats: dict


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return prep.align(read_table(spark, root, "landing_features"), read_table(spark, root, "landing_labels"))


def prepare(rows: DataFrame) -> Prepared:
    """Split, fit scaling on training rows, assign folds and pack vectors."""
    split = materialize(prep.with_split(rows))
    train_raw = split.filter(F.col("split") == "train")
    stats = prep.scaling_stats(train_raw)
    train = prep.with_vector(prep.standardize(prep.with_folds(train_raw), stats))
    test = prep.with_vector(prep.standardize(split.filter(F.col("split") == "test"), stats))
    train = materialize(train.select(prep.KEY, prep.LABEL, "fold", "x"))
    test = materialize(test.select(prep.KEY, prep.LABEL, "x"))
    return Prepared(train, test, stats)


def prepared(spark: SparkSession, root: str) -> Prepared:
    return prepare(labelled_rows(spark, root))


def feature_label_align(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows paired with their label by flight number."""
    return labelled_rows(spark, root).select(prep.KEY, prep.LABEL)


def feature_label_unpaired(spark: SparkSession, root: str) -> DataFrame:
    """Counts of feature rows without a label and labels without features."""
    return prep.unpaired_counts(read_table(spark, root, "landing_features"), read_table(spark, root, "landing_labels"))


def feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Every feature standardised over all feature rows (population deviation)."""
    f = read_table(spark, root, "landing_features")
    out = prep.standardize(f, prep.scaling_stats(f))
    return out.select(prep.KEY, "payload_mass", "flights", "block", "legs", "site_d")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled row marked ``test`` or ``train``."""
    return prep.with_split(labelled_rows(spark, root)).select(prep.KEY, "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Fold 0..9 of each training row, class proportions kept."""
    split = prep.with_split(labelled_rows(spark, root))
    return prep.with_folds(split.filter(F.col("split") == "train")).select(prep.KEY, "fold")


def knn_predict(train: DataFrame, test: DataFrame, k: int, p: int) -> DataFrame:
    """Majority vote of the k nearest training rows for each test row."""
    nb = k_nearest(
        test.select(F.col(prep.KEY).alias("qid"), "x"),
        train.select(F.col(prep.KEY).alias("rid"), "x", F.col(prep.LABEL).alias("label")),
        k, p,
    )
    votes = majority_vote(nb, [k])
    return test.select(prep.KEY, prep.LABEL).join(
        votes.select(F.col("qid").alias(prep.KEY), "prediction"), prep.KEY, "left"
    ).select(prep.KEY, prep.LABEL, F.coalesce("prediction", F.lit(0)).cast("int").alias("prediction"))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Test rows predicted by their five nearest training rows (Euclidean)."""
    d = prepared(spark, root)
    return knn_predict(d.train, d.test, *KNN_DEFAULT)


def knn_cv_scores(train: DataFrame, ks=KNN_NEIGHBOURS, ps=KNN_P) -> DataFrame:
    """Mean ten-fold accuracy of every (n_neighbors, p) candidate.

    The ten nearest out-of-fold neighbours of every training row are found
    once per p; every k and fold is scored from that one table.
    """
    kmax = max(ks)
    q = train.select(F.col(prep.KEY).alias("qid"), "x", "fold")
    r = train.select(F.col(prep.KEY).alias("rid"), "x", F.col(prep.LABEL).alias("label"), "fold")
    truth = train.select(F.col(prep.KEY).alias("qid"), F.col(prep.LABEL).alias("truth"), "fold")
    scores = None
    for p in ps:
        nb = k_nearest(q, r, kmax, p, group="fold")
        votes = majority_vote(nb, list(ks)).join(truth, "qid")
        per_fold = votes.groupBy("k", "fold").agg(
            F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("acc")
        )
        s = per_fold.groupBy("k").agg(F.avg("acc").alias("mean_accuracy")).select(
            F.col("k").alias("n_neighbors"), F.lit(p).alias("p"), "mean_accuracy"
        )
        scores = s if scores is None else scores.unionByName(s)
    return scores.select(F.col("n_neighbors").cast("int"), F.col("p").cast("int"), "mean_accuracy")


def knn_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold accuracy of each k-NN candidate on the training rows."""
    return knn_cv_scores(prepared(spark, root).train)


def best_knn(scores: DataFrame):
    """The best candidate row: highest accuracy, then smaller k, then smaller p."""
    return scores.orderBy(F.col("mean_accuracy").desc(), "n_neighbors", "p").limit(1)


def knn_best_params(spark: SparkSession, root: str) -> DataFrame:
    return best_knn(knn_grid_search(spark, root))


def tuned_knn_predictions(d: Prepared) -> DataFrame:
    best = best_knn(knn_cv_scores(d.train)).first()
    return knn_predict(d.train, d.test, best["n_neighbors"], best["p"])


def knn_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test rows predicted by the best k-NN candidate refitted on all training rows."""
    return tuned_knn_predictions(prepared(spark, root))


def accuracy_table(preds: DataFrame) -> DataFrame:
    return preds.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col(prep.LABEL)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def knn_test_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return accuracy_table(knn_test_predictions(spark, root))


def confusion_matrix(preds: DataFrame, classes=(0, 1)) -> DataFrame:
    """Counts by (class, prediction), zero cells included."""
    spark = preds.sparkSession
    cells = spark.createDataFrame([(a, b) for a in classes for b in classes], f"{prep.LABEL} int, prediction int")
    counts = preds.groupBy(prep.LABEL, "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return cells.join(counts, [prep.LABEL, "prediction"], "left").select(
        prep.LABEL, "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def knn_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix(knn_test_predictions(spark, root))


# Regularisation strengths searched for logistic regression and the linear SVM.
LOGISTIC_C = (0.01, 0.1, 1.0)
SVM_C = tuple(10 ** e for e in (-3.0, -1.5, 0.0, 1.5, 3.0))


def linear_cv_scores(train: DataFrame, cs, loss: str, **fit_args) -> tuple[DataFrame, dict]:
    """Mean ten-fold accuracy per C, fitting every (C, fold) model and each
    refit on all training rows in the same optimiser passes."""
    folds = list(range(prep.N_FOLDS)) + [-1]
    specs = [LinearSpec(ci * len(folds) + j, float(c), f) for ci, c in enumerate(cs) for j, f in enumerate(folds)]
    weights = fit_linear_models(train, specs, loss, n_features=len(prep.FEATURES), **fit_args)
    acc = {r.model_id: r.accuracy for r in fold_accuracy(train, specs, weights).collect()}
    rows = []
    for ci, c in enumerate(cs):
        ids = [ci * len(folds) + j for j, f in enumerate(folds) if f >= 0]
        rows.append((ci, float(c), float(np.mean([acc[m] for m in ids if m in acc]))))
    refits = {float(c): weights[ci * len(folds) + len(folds) - 1] for ci, c in enumerate(cs)}
    scores = train.sparkSession.createDataFrame(rows, "candidate int, C double, mean_accuracy double")
    return scores, refits


def logistic_regression_tune(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold accuracy of L2 logistic regression for each C."""
    return linear_cv_scores(prepared(spark, root).train, LOGISTIC_C, "logistic")[0]


def linear_svm_tune(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold accuracy of the soft-margin linear SVM for each C (smoothed hinge)."""
    return linear_cv_scores(prepared(spark, root).train, SVM_C, "hinge")[0]
