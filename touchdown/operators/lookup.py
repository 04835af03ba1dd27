"""Dimension lookups: many-to-one left joins by id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions with at most this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(
    facts: DataFrame,
    key: Column | str,
    dim: DataFrame,
    dim_key: str,
    values: Mapping[str, str],
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Add ``values`` (output name -> dimension column) from ``dim`` by key.

    Every fact row is kept; an unmatched or null key gives nulls. The
    dimension must be unique on ``dim_key`` (checked when ``strict``, which
    also fails on unmatched non-null keys).

    Strategy: a dimension proven small (row count checked against
    ``broadcast_max_rows``) is broadcast, so the facts are never shuffled
    and a hot key costs nothing. Otherwise the join shuffles on the key and
    rows with a null key skip the join entirely, so they cannot pile up in
    the one partition that null hashes to.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    kname = "_lookup_key"
    d = dim.select(
        F.col(dim_key).alias(kname), *[F.col(src).alias(out) for out, src in values.items()]
    )
    if strict:
        dup = d.groupBy(kname).count().filter("count > 1").limit(1).count()
        if dup:
            raise ValueError(f"dimension key {dim_key!r} is not unique")
    f = facts.withColumn(kname, key_col)
    small = broadcast_max_rows is not None and bounded_rows(d, broadcast_max_rows)
    if small:
        out = f.join(F.broadcast(d), kname, "left")
    else:
        nulls = f.filter(F.col(kname).isNull())
        for out_name, src in values.items():
            nulls = nulls.withColumn(out_name, F.lit(None).cast(dim.schema[src].dataType))
        out = f.filter(F.col(kname).isNotNull()).join(d, kname, "left").unionByName(nulls)
    if strict:
        missing = out.join(d.select(kname), kname, "left_anti").filter(
            F.col(kname).isNotNull()
        )
        if missing.limit(1).count():
            raise ValueError(f"keys without a match in dimension {dim_key!r}")
    return out.drop(kname)
