"""Proximity of launchpads to landmarks: nearest per kind, radius pairs, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions import distance_label, equator_distance_km
from touchdown.operators.spatial import nearest_by_kind, within_distance
from touchdown.sources.geojson import line_feature
from touchdown.sources.tables import read_table

# Landmarks this close to a pad count as nearby, in km.
NEARBY_KM = 5.0
# Landmark kinds reported by the proximity summary.
LANDMARK_KINDS = ("coastline", "railway", "highway", "city")


def _pads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "launchpads").select(
        F.col("id").alias("pad_id"), "name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _landmarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landmarks").select(
        "landmark_id", "kind", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")
    ).filter(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull())


def nearest_landmark(spark: SparkSession, root: str) -> DataFrame:
    """Closest landmark of each kind to each launchpad."""
    return nearest_by_kind(_pads(spark, root), _landmarks(spark, root), "pad_id", "landmark_id", "kind")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return within_distance(_pads(spark, root).drop("name"), _landmarks(spark, root), NEARBY_KM)


def landmarks_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Every launchpad and landmark pair at most 5 km apart."""
    return _pairs(spark, root).select("pad_id", "landmark_id", "kind", "distance_km")


def sites_with_nearby_landmark(spark: SparkSession, root: str) -> DataFrame:
    """Launchpads with at least one landmark within 5 km."""
    pads = _pads(spark, root)
    return pads.join(_pairs(spark, root).select("pad_id"), "pad_id", "left_semi").select("pad_id", "name")


def sites_without_nearby_landmark(spark: SparkSession, root: str) -> DataFrame:
    """Launchpads with coordinates and no landmark within 5 km."""
    pads = _pads(spark, root)
    return pads.join(_pairs(spark, root).select("pad_id"), "pad_id", "left_anti").select("pad_id", "name")


def site_proximity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per launchpad: distance to the nearest landmark of each kind and landmarks within 5 km."""
    pads = _pads(spark, root).select("pad_id")
    nearest = nearest_landmark(spark, root)
    wide = nearest.groupBy("pad_id").pivot("kind", list(LANDMARK_KINDS)).agg(F.first("distance_km"))
    counts = _pairs(spark, root).groupBy("pad_id").agg(F.count(F.lit(1)).alias("within_5km"))
    out = pads.join(wide, "pad_id", "left").join(counts, "pad_id", "left")
    return out.select(
        "pad_id",
        *[F.col(k).alias(f"{k}_km") for k in LANDMARK_KINDS],
        F.coalesce(F.col("within_5km"), F.lit(0)).cast("bigint").alias("within_5km"),
    )


def site_geojson(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON lines from each launchpad to its nearest landmark of each kind."""
    pads = _pads(spark, root)
    marks = _landmarks(spark, root).select("landmark_id", "p_lat", "p_lon")
    nearest = nearest_landmark(spark, root)
    rows = nearest.join(pads, "pad_id").join(marks, "landmark_id")
    feature = line_feature(
        ("lon", "lat"), ("p_lon", "p_lat"), ["pad_id", "landmark_id", "kind", "distance_km"]
    )
    return rows.select("pad_id", "kind", feature.alias("feature"))


def site_equator_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each launchpad from the equator along its meridian, with a label."""
    pads = _pads(spark, root)
    km = equator_distance_km("lat", "lon")
    return pads.select("pad_id", "name", km.alias("equator_km")).withColumn(
        "label", distance_label("equator_km")
    )
