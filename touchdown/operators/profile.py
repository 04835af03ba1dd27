"""Missing-value profiling and mean imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN for a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def null_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    name_col: str = "column_name",
    count_col: str = "missing",
) -> DataFrame:
    """One row per column with its count of missing values (null, or NaN in floats).

    All counts come from one aggregate pass; the wide row is then unpivoted.
    """
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in cols])
    return wide.unpivot([], cols, name_col, count_col)


def mean_stats(df: DataFrame, name: str) -> DataFrame:
    """One row: mean over known values, number of known values, number missing."""
    known = ~missing(df, name)
    return df.agg(
        F.avg(F.when(known, F.col(name))).alias("mean"),
        F.count_if(known).alias("values"),
        F.count_if(~known).alias("missing"),
    )


def column_mean(df: DataFrame, name: str) -> float | None:
    """Mean of ``name`` skipping null and NaN; None when nothing is known."""
    return mean_stats(df, name).first()["mean"]


def impute_mean(
    df: DataFrame,
    columns: Sequence[str],
    flag_suffix: str | None = None,
) -> DataFrame:
    """Replace missing values of ``columns`` by each column's known mean.

    The means are computed in one aggregate pass and enter the projection as
    literals, so no join is needed. Other columns keep their nulls. With
    ``flag_suffix`` set, a boolean ``<col><suffix>`` marks the filled rows.
    """
    cols = list(columns)
    row = df.agg(
        *[F.avg(F.when(~missing(df, c), F.col(c))).alias(c) for c in cols]
    ).first()
    out = df
    for c in cols:
        miss = missing(df, c)
        if flag_suffix is not None:
            out = out.withColumn(c + flag_suffix, miss)
        fill = F.lit(row[c]).cast(df.schema[c].dataType)
        out = out.withColumn(c, F.when(miss, fill).otherwise(F.col(c)))
    return out
