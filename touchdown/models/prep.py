"""Model inputs: pairing features with labels, a repeatable split, folds and scaling.

Every step is a DataFrame job; only bounded summaries (row counts, one mean
and deviation per feature) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.operators.numbering import with_row_number

# The 18 feature columns of the landing model, in model order.
FEATURES = (
    "flight_seq", "payload_mass", "flights", "grid_fins", "reused", "legs", "block",
    "reused_count", "orbit_leo", "orbit_iss", "orbit_gto", "orbit_po", "orbit_sso",
    "orbit_other", "site_a", "site_b", "site_c", "site_d",
)
KEY = "flight_number"
LABEL = "class"
# Seed text that prefixes each key before hashing for the split.
SPLIT_SEED = "2"
TEST_SHARE = 0.2
N_FOLDS = 10


def align(features: DataFrame, labels: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Feature rows paired with their label by key; unpaired rows on either side drop out."""
    return features.join(labels.select(key, label), key, "inner")


def unpaired_counts(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Rows that cannot be paired: ``side`` (features or labels) and ``rows``."""
    f = features.select(key).join(labels.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("rows"))
    lab = labels.select(key).join(features.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("rows"))
    return f.select(F.lit("features").alias("side"), "rows").unionByName(
        lab.select(F.lit("labels").alias("side"), "rows")
    )


def split_hash(key: str = KEY, seed: str = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``: the split order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def with_split(rows: DataFrame, key: str = KEY, test_share: float = TEST_SHARE, seed: str = SPLIT_SEED) -> DataFrame:
    """Add ``split``: the first ceil(share * n) rows in hash order are ``test``.

    The share is exact, not sampled, and no single task sees all rows.
    """
    numbered = with_row_number(rows.withColumn("_h", split_hash(key, seed)), ["_h", key], "_pos")
    n_test = math.ceil(Fraction(str(test_share)) * numbered.count())
    return numbered.withColumn(
        "split", F.when(F.col("_pos") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_pos")


def with_folds(train: DataFrame, key: str = KEY, label: str = LABEL, k: int = N_FOLDS) -> DataFrame:
    """Add ``fold``: within each class, rows in key order get ordinal i and fold (i-1) mod k."""
    numbered = with_row_number(train, [key], "_ord", partition_by=[label])
    return numbered.withColumn("fold", ((F.col("_ord") - 1) % k).cast("int")).drop("_ord")


def scaling_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature, from one aggregate pass."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in features],
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature by (x - mean) / deviation; a zero deviation gives 0."""
    cols = {}
    for c, (mean, std) in stats.items():
        if std is None or std == 0 or mean is None:
            cols[c] = F.lit(0.0)
        else:
            cols[c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)
    return df.withColumns(cols)


def with_vector(df: DataFrame, features: Sequence[str] = FEATURES, out: str = "x") -> DataFrame:
    """Pack the features into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))
