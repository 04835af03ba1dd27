"""What upcoming launches will cost, given the chance that their first stage lands.

A logistic regression learns landings from launch time, payload mass, orbit and launchpad: what is
known before a launch. The same passes over the rows also train it without the latest fifth of all
launches, on which its log loss is compared with that of the constant landing rate before.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions import first_element, instant_from_iso, nan_to_null, strip_text
from touchdown.models.linear import LinearSpec, fit_linear_models
from touchdown.operators.lookup import lookup
from touchdown.operators.numbering import with_row_number
from touchdown.operators.versions import latest_per_key
from touchdown.plans.launches import EXCLUDED_BOOSTER
from touchdown.plans.training_set import categories
from touchdown.session import materialize
from touchdown.sources.tables import read_table, write_table

# Price of a launch in dollars, by whether the first stage lands and can fly again.
LANDED_USD = 62_000_000
LOST_USD = 165_000_000
# Weight of the data against the penalty. It holds rare orbits and pads near zero; the trend over years has a wide range and stays free.
PENALTY_C = 0.01
HELD_OUT_SHARE = 5      # one launch in so many, the latest ones

_SECONDS_PER_YEAR = 365.25 * 86_400
# Inputs are counted from about the middle of their range, and missing ones stand there.
_MIDDLE_YEAR, _MIDDLE_LOG_KG = 45.0, 8.0        # years since 1970


def launch_inputs(launches: DataFrame, rockets: DataFrame, payloads: DataFrame) -> DataFrame:
    """Current launches with one core and one payload, without the excluded booster, and what the forecast may know of them."""
    current = latest_per_key(
        launches.select("id", "fetched_at", "flight_number", "date_utc", "upcoming", "rocket", "launchpad", "payloads", "cores"), "id", "fetched_at")
    kept = current.where((F.array_size("payloads") == 1) & (F.array_size("cores") == 1)).select(
        "id", "flight_number", "upcoming", "rocket", "launchpad", instant_from_iso("date_utc").alias("instant"), first_element("payloads").alias("payload"),
        F.coalesce(first_element("cores")["landing_success"], F.lit(False)).cast("int").alias("class"))
    kept = lookup(kept, "rocket", rockets, "id", {"booster": "name"}).where(~F.col("booster").eqNullSafe(F.lit(EXCLUDED_BOOSTER)))
    kept = lookup(kept, "payload", payloads.select("id", nan_to_null("mass_kg").alias("mass_kg"), F.upper(strip_text("orbit")).alias("orbit")), "id",
                  {"mass_kg": "mass_kg", "orbit": "orbit"})
    return kept.select("id", "flight_number", "upcoming", "class", "instant", "mass_kg", "orbit", "launchpad")


def _probability(weights: np.ndarray) -> Column:
    products = F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights[:-1]]), lambda a, b: a * b)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(float(weights[-1])), lambda total, v: total + v)))


def cost_forecast(launches: DataFrame, rockets: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The forecast for each upcoming launch, and a report of the hold-out test.

    The report has one row: ``held_out`` launches, ``model_log_loss`` and ``constant_log_loss``. Both losses
    are null if there are too few launches to hold any out.
    """
    rows = materialize(launch_inputs(launches, rockets, payloads))
    seen = rows.where("not upcoming").agg(F.collect_set("orbit").alias("orbits"), F.collect_set("launchpad").alias("pads"), F.count(F.lit(1)).alias("n")).first()
    year = F.unix_micros("instant") / 1e6 / _SECONDS_PER_YEAR - _MIDDLE_YEAR
    inputs = F.concat(
        F.array(F.coalesce(year, F.lit(0.0)), F.coalesce(F.log1p("mass_kg") - _MIDDLE_LOG_KG, F.lit(0.0)), F.col("mass_kg").isNull().cast("double")),
        categories(F.col("orbit"), sorted(seen.orbits)), categories(F.col("launchpad"), sorted(seen.pads)))
    rows = rows.withColumn("x", inputs)
    known = with_row_number(rows.where("not upcoming").select("id", "instant", "class", "x"), ["instant", "id"], "place")
    known = materialize(known.withColumn("fold", (F.col("place") > seen.n - seen.n // HELD_OUT_SHARE).cast("int")))
    whole, earlier = LinearSpec(0, PENALTY_C, -1), LinearSpec(1, PENALTY_C, 1)
    weights = fit_linear_models(known, [whole, earlier], n_features=3 + len(seen.orbits) + len(seen.pads), tol=1e-10)

    def loss(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-12)), F.lit(1e-12))
        return F.avg(-F.log(F.when(F.col("class") == 1, p).otherwise(1 - p)))

    rate = known.where("fold = 0").agg(F.avg("class")).first()[0]
    report = known.where("fold = 1").agg(
        F.count(F.lit(1)).alias("held_out"), loss(_probability(weights[1])).alias("model_log_loss"), loss(F.lit(rate).cast("double")).alias("constant_log_loss"))
    forecast = rows.where("upcoming").select("id", "flight_number", _probability(weights[0]).alias("landing_probability"))
    p = F.col("landing_probability")
    return forecast.withColumn("expected_cost_usd", LANDED_USD * p + LOST_USD * (1 - p)), report


def _tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("launches", "rockets", "payloads")]


def launch_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Landing probability and expected cost of each upcoming launch; logs the losses of the hold-out test."""
    forecast, report = cost_forecast(*_tables(spark, root))
    logging.getLogger(__name__).info("hold-out test: %s", report.first().asDict())
    return forecast


def write_cost_forecast(spark: SparkSession, root: str, path: str) -> None:
    """Write ``<path>/forecast.parquet`` and ``<path>/hold_out.parquet``."""
    for name, table in zip(("forecast", "hold_out"), cost_forecast(*_tables(spark, root))):
        write_table(table, f"{path.rstrip('/')}/{name}.parquet")
