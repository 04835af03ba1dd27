"""Jobs over the prepared per-launch site file: map layers, rates and clusters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from touchdown.functions import marker_color, nan_to_null
from touchdown.operators.grouping import first_known, point_clusters, rate_by
from touchdown.session import require_checkpoint_dir
from touchdown.sources.csv import read_csv, write_csv
from touchdown.sources.geojson import point_feature, write_feature_lines
from touchdown.sources.tables import read_table

SITE_LAUNCHES_SCHEMA = StructType([
    StructField("flight_number", LongType()),
    StructField("date", StringType()),
    StructField("time_utc", StringType()),
    StructField("booster_version", StringType()),
    StructField("launch_site", StringType()),
    StructField("payload", StringType()),
    StructField("payload_mass_kg", DoubleType()),
    StructField("orbit", StringType()),
    StructField("customer", StringType()),
    StructField("landing_outcome", StringType()),
    StructField("class", IntegerType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
])


def site_first_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each site's first known latitude and longitude, chosen per column."""
    s = read_table(spark, root, "site_launches").select("launch_site", "flight_number", "lat", "long")
    return first_known(s, "launch_site", "flight_number", ["lat", "long"])


def site_map_layers(site_launches: DataFrame) -> DataFrame:
    """Map layers: one ``site`` point per launch site and one ``marker`` per launch."""
    s = site_launches.select("launch_site", "flight_number", "lat", "long", "class")
    sites = first_known(s, "launch_site", "flight_number", ["lat", "long"]).select(
        F.lit("site").alias("layer"), "launch_site",
        F.lit(None).cast("bigint").alias("flight_number"), "lat", "long",
        F.lit(None).cast("string").alias("color"),
    )
    markers = s.filter(F.col("lat").isNotNull() & F.col("long").isNotNull()).select(
        F.lit("marker").alias("layer"), "launch_site", "flight_number", "lat", "long",
        marker_color("class").alias("color"),
    )
    return sites.unionByName(markers)


def launch_site_map(spark: SparkSession, root: str) -> DataFrame:
    return site_map_layers(read_table(spark, root, "site_launches"))


def write_site_map(layers: DataFrame, path: str) -> None:
    """Write map layers as GeoJSON Point features, one per line."""
    located = layers.filter(F.col("lat").isNotNull() & F.col("long").isNotNull())
    feats = located.select(
        point_feature("long", "lat", ["layer", "launch_site", "flight_number", "color"]).alias("feature")
    )
    write_feature_lines(feats, "feature", path)


def site_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Launches, landings and landing rate per exact launch site value."""
    s = read_table(spark, root, "site_launches").select("launch_site", "class")
    return rate_by(s, ["launch_site"], F.col("class") == 1, "launches", "landed", "success_rate")


def outcome_point_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Launch outcomes collapsed by identical coordinates."""
    s = read_table(spark, root, "site_launches").select("lat", "long", "class")
    return point_clusters(s, "lat", "long", "class")


def outcome_marker_color(spark: SparkSession, root: str) -> DataFrame:
    """Marker colour of each launch: green when landed, red otherwise."""
    s = read_table(spark, root, "site_launches")
    return s.select("flight_number", marker_color("class").alias("marker_color"))


def site_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """The site file written as CSV with a header and read back with its declared schema.

    The CSV files go to a new folder under the shared checkpoint folder.
    """
    base = require_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/site_csv/{uuid.uuid4().hex}"
    s = read_table(spark, root, "site_launches").select(*SITE_LAUNCHES_SCHEMA.fieldNames())
    write_csv(s, path)
    return read_csv(spark, path, SITE_LAUNCHES_SCHEMA)


def landing_dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Launches, landings and mean payload mass by site, orbit and year, with all subtotals.

    A null site, orbit or year means all of them. The rows are counted once by all three columns; the
    subtotals add up those counts.
    """
    by = ("launch_site", "orbit", "launch_year")
    s = read_table(spark, root, "site_launches").select(
        "launch_site", "orbit", F.substring("date", 1, 4).alias("launch_year"), "class", nan_to_null("payload_mass_kg").alias("mass"))
    counts = s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("launches"), F.count_if(F.col("class") == 1).alias("landed"), F.sum("mass").alias("mass"), F.count("mass").alias("weighed"))
    total = counts.cube(*by).agg(*[F.sum(c).alias(c) for c in ("launches", "landed", "mass", "weighed")])
    return total.select(*by, "launches", "landed", (F.col("landed") / F.col("launches")).alias("landing_rate"),
                        F.try_divide("mass", "weighed").alias("mean_payload_mass_kg"))
