"""Model inputs from the clean landing dataset: one class and one feature array per launch.

Orbits and launch sites are turned into 0/1 entries by a dictionary of the values that occur, in
ascending code point order, so every array has the same layout and its names can be stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions import strip_text
from touchdown.plans.launches import launch_dataset_build
from touchdown.session import materialize
from touchdown.sources.tables import write_table

# Entries that every launch has, in array order; flags become 0 or 1 and missing values 0.
NUMBERS = ("flight_number", "payload_mass", "flights", "grid_fins", "reused", "legs", "block", "reused_count")


def categories(column: Column, values: list[str]) -> Column:
    """An array with 1 at the place of the row's own value in ``values`` and 0 elsewhere."""
    known = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    return F.transform(known, lambda v: F.coalesce(v == column, F.lit(False)).cast("double"))


def training_set(dataset: DataFrame, also: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``flight_number``, ``class`` and ``features`` of every launch, and the features' names.

    Columns named in ``also`` are handed on as they are, after the others.
    Orbits are compared without surrounding white space and case, sites exactly. The dictionary reaches the
    driver; it is as long as the arrays themselves.
    """
    rows = materialize(dataset.select(*NUMBERS, "outcome", "launch_site", F.upper(strip_text("orbit")).alias("orbit"), *also))
    seen = rows.agg(*[F.collect_set(c).alias(c) for c in ("orbit", "launch_site")]).first()
    orbits, sites = sorted(seen.orbit), sorted(seen.launch_site)
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMBERS])
    out = rows.select(
        "flight_number", F.coalesce(F.startswith("outcome", F.lit("True")), F.lit(False)).cast("int").alias("class"),
        F.concat(numbers, categories(F.col("orbit"), orbits), categories(F.col("launch_site"), sites)).alias("features"), *also)
    return out, [*NUMBERS, *(f"orbit={v}" for v in orbits), *(f"launch_site={v}" for v in sites)]


def landing_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Landing class and features of each launch of the clean dataset."""
    return training_set(launch_dataset_build(spark, root))[0]


def write_training_set(dataset: DataFrame, path: str) -> None:
    """Write ``<path>/rows.parquet`` and, in array order, ``<path>/feature_names.parquet`` (position, name)."""
    rows, names = training_set(dataset)
    write_table(rows, f"{path.rstrip('/')}/rows.parquet")
    write_table(dataset.sparkSession.createDataFrame(list(enumerate(names)), "position int, name string").coalesce(1), f"{path.rstrip('/')}/feature_names.parquet")
