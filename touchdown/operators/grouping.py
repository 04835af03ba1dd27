"""Per-group summaries: first known values, rates and point clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_known(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str], keep_null_key: bool = False
) -> DataFrame:
    """One row per key; each column takes, separately, its first non-null value.

    ``min_by`` over only the non-null values is a partial aggregate, so a
    hot key is combined map-side. A column with no known value gives null.
    """
    g = df if keep_null_key else df.filter(F.col(key).isNotNull())
    order = F.col(order_col)
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns
    ]
    return g.groupBy(key).agg(*aggs)


def rate_by(
    df: DataFrame,
    keys: Sequence[str],
    hit: Column,
    total_col: str,
    hits_col: str,
    rate_col: str,
) -> DataFrame:
    """Rows, hits and hit rate per group; a null ``hit`` counts as a miss."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total_col), F.count_if(F.coalesce(hit, F.lit(False))).alias(hits_col))
        .withColumn(rate_col, F.col(hits_col) / F.col(total_col))
    )


def point_clusters(df: DataFrame, lat: str, lon: str, label: str) -> DataFrame:
    """Collapse points at identical coordinates; count launches, landed, not landed."""
    return (
        df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .groupBy(lat, lon)
        .agg(
            F.count(F.lit(1)).alias("launches"),
            F.count_if(F.col(label) == 1).alias("landed"),
        )
        .withColumn("not_landed", F.col("launches") - F.col("landed"))
    )
