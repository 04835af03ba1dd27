"""GeoJSON feature lines: one Feature object per row, longitude first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_feature(lon: Column | str, lat: Column | str, properties: Sequence[str]) -> Column:
    """A GeoJSON Point Feature as JSON text."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"), F.array(lo, la).alias("coordinates")).alias("geometry"),
            F.struct(*properties).alias("properties"),
        )
    )


def line_feature(
    start: tuple[Column | str, Column | str],
    end: tuple[Column | str, Column | str],
    properties: Sequence[str],
) -> Column:
    """A two-point GeoJSON LineString Feature as JSON text; points are (lon, lat)."""

    def pt(p):
        return F.array(*[F.col(c) if isinstance(c, str) else c for c in p])

    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(
                F.lit("LineString").alias("type"), F.array(pt(start), pt(end)).alias("coordinates")
            ).alias("geometry"),
            F.struct(*properties).alias("properties"),
        )
    )


def write_feature_lines(df: DataFrame, feature_col: str, path: str, mode: str = "overwrite") -> None:
    """Write one GeoJSON Feature per line (newline-delimited GeoJSON)."""
    df.select(F.col(feature_col).alias("value")).write.mode(mode).text(path)
