"""Which attributes and surroundings of a launch go along with a landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions import equator_distance_km
from touchdown.operators.spatial import nearest_by_kind
from touchdown.plans.launches import launch_dataset_build
from touchdown.plans.proximity import LANDMARK_KINDS
from touchdown.plans.training_set import training_set
from touchdown.session import materialize
from touchdown.sources.tables import read_table

# Distances that every launch site has or lacks, in the order of the report.
DISTANCES = ("equator_km", *(f"{kind}_km" for kind in LANDMARK_KINDS))


def _known(*columns: str):
    """Whether all of these coordinates are numbers."""
    known = F.lit(True)
    for c in columns:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    return known


def surroundings(places: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Distances of each place (``lat``, ``lon``): ``place`` and the columns of ``DISTANCES``.

    ``place`` is a text of both coordinates. Places without both are left out; a distance is null if the
    kind has no landmark with both coordinates.
    """
    places = places.where(_known("lat", "lon")).select(F.concat_ws(",", "lat", "lon").alias("place"), "lat", "lon").dropDuplicates(["place"])
    marks = landmarks.select("landmark_id", "kind", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")).where(_known("p_lat", "p_lon"))
    wide = nearest_by_kind(places, marks, "place", "landmark_id", "kind").groupBy("place").pivot("kind", list(LANDMARK_KINDS)).agg(F.first("distance_km"))
    return places.join(wide, "place", "left").select(
        "place", equator_distance_km("lat", "lon").alias("equator_km"), *[F.col(kind).alias(f"{kind}_km") for kind in LANDMARK_KINDS])


def landing_factors(dataset: DataFrame, landmarks: DataFrame) -> DataFrame:
    """One row per factor of the clean landing dataset: ``factor``, ``launches`` with a known value, its means
    for landed and other launches, and its correlation with landing.

    A launch counts in one pass for all factors; only sums by factor are shuffled. Distances are looked up by
    place, so launches, whose arrays are long, stay where they are.
    """
    located = dataset.withColumn("place", F.when(_known("latitude", "longitude"), F.concat_ws(",", "latitude", "longitude")))
    rows, names = training_set(located, ["latitude", "longitude", "place"])
    names = [*names, *DISTANCES]
    near = materialize(surroundings(rows.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), landmarks))
    value, landed = F.col("value"), F.col("class").cast("double")
    # ``corr`` fails on values that are all equal, even where its result is not asked for.
    correlation = F.try_divide(F.covar_pop(value, landed), F.stddev_pop(value) * F.stddev_pop(landed))
    sums = (
        rows.join(near, "place", "left")
        .select("class", F.posexplode(F.concat("features", F.array(*DISTANCES))).alias("position", "value")).where(value.isNotNull())
        .groupBy("position").agg(
            F.count(F.lit(1)).alias("launches"), F.avg(F.when(F.col("class") == 1, value)).alias("landed_mean"), F.avg(F.when(F.col("class") == 0, value)).alias("other_mean"),
            F.when((F.min(value) < F.max(value)) & (F.min(landed) < F.max(landed)), F.round(correlation, 5)).alias("correlation")))
    factors = dataset.sparkSession.createDataFrame(list(enumerate(names)), "position int, factor string")
    return factors.join(sums, "position", "left").select("factor", F.coalesce("launches", F.lit(0)).alias("launches"), "landed_mean", "other_mean", "correlation")


def landing_factor_report(spark: SparkSession, root: str) -> DataFrame:
    """How each launch attribute and each distance from the launch site goes along with landings."""
    return landing_factors(launch_dataset_build(spark, root), read_table(spark, root, "landmarks"))
