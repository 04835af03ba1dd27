"""Collapse repeated snapshots of a record to its newest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Column | str | Sequence[Column | str],
    count_versions_of: str | None = None,
    versions_col: str = "versions",
) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    ``order`` may be several columns, compared left to right. The choice is
    a ``max_by`` aggregate, so Spark combines map-side before the shuffle:
    a key holding a large share of rows is reduced in every task first and
    never lands whole in one task. With ``count_versions_of`` set, the
    number of distinct values of that column per key is added.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = order if isinstance(order, (list, tuple)) else [order]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in orders]
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    value_cols = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*value_cols), order_key).alias("_latest")]
    if count_versions_of is not None:
        aggs.append(F.count_distinct(count_versions_of).alias(versions_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in value_cols]
    if count_versions_of is not None:
        cols.append(F.col(versions_col))
    return out.select(*cols)
