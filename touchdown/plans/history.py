"""Launch snapshots as versions with validity periods, to read the launch data as known at any earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchdown.sources.tables import read_table, write_table


def version_history(snapshots: DataFrame, key: str = "id", taken_at: str = "fetched_at") -> DataFrame:
    """One row per version of each key, with all columns of its first snapshot but ``taken_at``.

    A snapshot starts a version if any other column differs from the snapshot before it (nulls are
    equal, nested values are compared whole). Adds ``version`` from 1, ``valid_from``, ``valid_to`` (null for the last
    version) and ``changed``, the names of the columns that differ from the previous version. Snapshots with
    the same key and time count once. A key's snapshots are compared in one task, in order, without holding them.
    """
    values = sorted(c for c in snapshots.columns if c not in (key, taken_at))
    rows = snapshots.dropDuplicates([key, taken_at]).select(key, F.col(taken_at).alias("valid_from"), F.struct(*values).alias("_now"))
    in_time = Window.partitionBy(key).orderBy("valid_from")
    compared = rows.withColumn("_before", F.lag("_now").over(in_time)).withColumn("changed", F.when(
        F.col("_before").isNotNull(),
        F.array_compact(F.array(*[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), c) for c in values]))
    ).otherwise(F.array().cast("array<string>")))
    versions = compared.where(F.col("_before").isNull() | (F.size("changed") > 0))
    return versions.select(
        key, F.row_number().over(in_time).alias("version"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "changed", "_now.*")


def launch_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each launch with their periods and changed columns."""
    return version_history(read_table(spark, root, "launches")).select("id", "version", "flight_number", "valid_from", "valid_to", "changed")


def write_version_history(spark: SparkSession, root: str, path: str) -> None:
    """Write the history with all launch columns of each version as a Parquet table at ``path``."""
    write_table(version_history(read_table(spark, root, "launches")), path)
