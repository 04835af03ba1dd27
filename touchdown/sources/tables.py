"""Parquet tables of the launch domain, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The launch-domain tables, in the order they are usually reported.
LAUNCH_DOMAIN_TABLES = (
    "rockets",
    "launchpads",
    "landpads",
    "launches",
    "payloads",
    "cores",
    "launch_feed",
    "wiki_pages",
    "site_launches",
    "landmarks",
    "landing_features",
    "landing_labels",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give slow work on each row at least as many tasks as the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
