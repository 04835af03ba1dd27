"""Launches of the API and of the scraped pages in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions import first_element, nan_to_null
from touchdown.operators.lookup import lookup
from touchdown.operators.versions import latest_per_key
from touchdown.plans import scrape
from touchdown.plans.launches import launch_date
from touchdown.sources.tables import read_table, write_table

# Columns that the API fills first, and the scraped pages where it has nothing.
SHARED = ("launch_date", "launch_site", "payload_mass")


def api_launches(spark: SparkSession, root: str) -> DataFrame:
    """Flight number, date, site and payload mass of each current launch.

    A launch keeps its flight number in every snapshot, so the newest one is chosen by that number. The
    mass is that of the only payload, null for launches with none or several.
    """
    launches = read_table(spark, root, "launches").select("flight_number", "fetched_at", "id", "date_utc", "launchpad", "payloads")
    current = latest_per_key(launches, "flight_number", ["fetched_at", "id"]).select(
        "flight_number", launch_date().alias("launch_date"), "launchpad",
        F.when(F.array_size("payloads") == 1, first_element("payloads")).alias("payload"))
    current = lookup(current, "launchpad", read_table(spark, root, "launchpads"), "id", {"launch_site": "name"})
    masses = read_table(spark, root, "payloads").select("id", nan_to_null("mass_kg").alias("mass_kg"))
    return lookup(current, "payload", masses, "id", {"payload_mass": "mass_kg"}).select("flight_number", *SHARED)


def scraped_launches(spark: SparkSession, root: str) -> DataFrame:
    """The record of each flight number on the page fetched last (then the last page, table and row)."""
    pages = read_table(spark, root, "wiki_pages")
    found = scrape.launch_records(pages.select("page_id", "html")).select(
        F.col("flight_no").try_cast("bigint").alias("flight_number"), "page_id", "table_idx", "row_idx",
        # Spark's parser refuses one pattern for days of one and two digits in some forms, so the day is padded.
        F.to_date(F.try_to_timestamp(F.regexp_replace("date", "^([0-9]) ", "0$1 "), F.lit("dd MMMM yyyy"))).alias("launch_date"),
        "launch_site", F.col("mass_kg").alias("payload_mass"), "customer")
    dated = found.where("flight_number is not null").join(pages.select("page_id", "fetched_at"), "page_id")
    return latest_per_key(dated, "flight_number", ["fetched_at", "page_id", "table_idx", "row_idx"]).select("flight_number", *SHARED, "customer")


def combine_sources(api: DataFrame, scraped: DataFrame) -> DataFrame:
    """One row per flight number of either side, each shared column from the API or else from the pages."""
    a = api.select("flight_number", F.lit(True).alias("in_api"), *[F.col(c).alias(f"api_{c}") for c in SHARED])
    both = a.join(scraped.withColumn("in_pages", F.lit(True)), "flight_number", "full_outer")
    source = F.when(F.col("in_api") & F.col("in_pages"), "both").when(F.col("in_api"), "api").otherwise("scrape")
    return both.select("flight_number", source.alias("source"), *[F.coalesce(f"api_{c}", c).alias(c) for c in SHARED], "customer")


def launch_sources_combine(spark: SparkSession, root: str) -> DataFrame:
    """All launches known from the API or the scraped pages."""
    return combine_sources(api_launches(spark, root), scraped_launches(spark, root))


def write_combined_launches(spark: SparkSession, root: str, path: str) -> None:
    """Write the combined launches as a Parquet table at ``path``."""
    write_table(launch_sources_combine(spark, root), path)
