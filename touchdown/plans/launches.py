"""Jobs over launch records and their dimensions.

``launches`` holds one row per launch per API snapshot. Most jobs first take
the current launches: per launch id, the row with the latest ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions import (
    distance_label,
    first_element,
    haversine_km,
    instant_from_iso,
    nan_to_null,
    outcome_label,
    strip_text,
    utc_date,
)
from touchdown.operators.lookup import lookup
from touchdown.operators.numbering import renumber, with_row_number
from touchdown.operators.profile import impute_mean, mean_stats, null_counts
from touchdown.operators.flatten import flatten_structs
from touchdown.operators.versions import latest_per_key
from touchdown.sources.tables import LAUNCH_DOMAIN_TABLES, read_table

# Launches dated on or before this UTC day enter the landing dataset.
CUTOFF_DATE = "2020-11-13"
# The small early rocket left out of the landing dataset.
EXCLUDED_BOOSTER = "Osprey 1"

PAYLOAD_COLUMNS = (
    "id", "name", "type", "reused", "mass_kg", "mass_lbs", "orbit",
    "customers", "nationalities", "manufacturers",
)


def current_launch_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Newest snapshot of each launch id, with the given columns (id added)."""
    cols = ["id", "fetched_at", *[c for c in columns if c not in ("id", "fetched_at")]]
    launches = read_table(spark, root, "launches").select(*cols)
    out = latest_per_key(launches, "id", "fetched_at")
    return out.select("id", *[c for c in columns if c != "id"])


def launch_date(date_utc: str = "date_utc"):
    """UTC calendar date of the instant in ISO text."""
    return utc_date(instant_from_iso(date_utc))


def current_launches(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each launch with the number of distinct versions seen."""
    launches = read_table(spark, root, "launches").select(
        "id", "flight_number", "fetched_at", "success", "details"
    )
    out = latest_per_key(launches, "id", "fetched_at", count_versions_of="fetched_at")
    return out.select("id", "flight_number", "fetched_at", "versions", "success", "details")


def launch_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every launch row with nested structs flattened to ``parent_child`` columns."""
    launches = read_table(spark, root, "launches").select(
        "id", "flight_number", "fetched_at", "payloads", "cores", "fairings", "links"
    )
    return flatten_structs(launches)


def single_core_payload(spark: SparkSession, root: str) -> DataFrame:
    """Rows with exactly one core and one payload, both unwrapped."""
    launches = read_table(spark, root, "launches")
    return launches.filter(
        (F.array_size("payloads") == 1) & (F.array_size("cores") == 1)
    ).select(
        "id",
        "fetched_at",
        first_element("payloads").alias("payload"),
        first_element("cores").getField("core").alias("core"),
    )


def launch_utc_date(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar date of every launch row."""
    launches = read_table(spark, root, "launches")
    return launches.select("id", "fetched_at", launch_date().alias("launch_date"))


def launches_to_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Launch rows dated on or before the cutoff day in UTC."""
    return launch_utc_date(spark, root).filter(F.col("launch_date") <= F.lit(CUTOFF_DATE).cast("date"))


def _rockets(spark, root):
    return read_table(spark, root, "rockets")


def rocket_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every launch row with its rocket name as ``booster_version``."""
    launches = read_table(spark, root, "launches").select("id", "fetched_at", "rocket")
    out = lookup(launches, "rocket", _rockets(spark, root), "id", {"booster_version": "name"})
    return out.select("id", "fetched_at", "booster_version")


def exclude_booster(spark: SparkSession, root: str) -> DataFrame:
    """Launch rows not flown by the excluded booster; unknown boosters stay."""
    out = rocket_lookup(spark, root)
    return out.filter(~F.col("booster_version").eqNullSafe(F.lit(EXCLUDED_BOOSTER)))


def launchpad_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every launch row with its site name and coordinates."""
    launches = read_table(spark, root, "launches").select("id", "fetched_at", "launchpad")
    pads = read_table(spark, root, "launchpads")
    out = lookup(
        launches, "launchpad", pads, "id",
        {"launch_site": "name", "longitude": "longitude", "latitude": "latitude"},
    )
    return out.select("id", "fetched_at", "launch_site", "longitude", "latitude")


def payload_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every launch row with mass and orbit of its first payload."""
    launches = read_table(spark, root, "launches").select(
        "id", "fetched_at", first_element("payloads").alias("payload")
    )
    payloads = read_table(spark, root, "payloads").select(
        "id", nan_to_null("mass_kg").alias("mass_kg"), "orbit"
    )
    out = lookup(launches, "payload", payloads, "id", {"payload_mass": "mass_kg", "orbit": "orbit"})
    return out.select("id", "fetched_at", "payload", "payload_mass", "orbit")


def core_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every launch row with block, reuse count and serial of its first core."""
    launches = read_table(spark, root, "launches").select(
        "id", "fetched_at", first_element("cores").getField("core").alias("core")
    )
    cores = read_table(spark, root, "cores")
    out = lookup(
        launches, "core", cores, "id",
        {"block": "block", "reused_count": "reuse_count", "serial": "serial"},
    )
    return out.select("id", "fetched_at", "core", "block", "reused_count", "serial")


def _core_field_columns(core):
    return [
        core.getField("flight").alias("flights"),
        core.getField("gridfins").alias("grid_fins"),
        core.getField("reused").alias("reused"),
        core.getField("legs").alias("legs"),
        core.getField("landpad").alias("landing_pad"),
    ]


def core_fields(spark: SparkSession, root: str) -> DataFrame:
    """Flight, grid fin, reuse, leg and landing pad fields of each row's first core."""
    launches = read_table(spark, root, "launches")
    core = first_element("cores")
    return launches.select("id", "fetched_at", *_core_field_columns(core))


def landing_outcome_label(spark: SparkSession, root: str) -> DataFrame:
    """First-core landing written as flag and type text, e.g. ``True ASDS``."""
    launches = read_table(spark, root, "launches")
    core = first_element("cores")
    label = F.when(
        core.isNotNull(),
        outcome_label(core.getField("landing_success"), core.getField("landing_type")),
    )
    return launches.select("id", "fetched_at", label.alias("outcome"))


def launch_renumber(spark: SparkSession, root: str) -> DataFrame:
    """Current launches numbered 1..n in flight-number order."""
    current = current_launch_rows(spark, root, ["id", "flight_number"])
    out = renumber(current, "flight_number", "seq", tie_breakers=["id"])
    return out.select("id", "flight_number", "seq")


def first_launches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` current launches by flight number."""
    current = current_launch_rows(spark, root, ["id", "flight_number", "name", "date_utc"])
    return current.orderBy("flight_number").limit(n).select("flight_number", "id", "name", "date_utc")


def last_launches(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The last ``n`` current launches by flight number, in ascending order."""
    current = current_launch_rows(spark, root, ["id", "flight_number", "name", "date_utc"])
    last = current.orderBy(F.col("flight_number").desc()).limit(n)
    return last.orderBy("flight_number").select("flight_number", "id", "name", "date_utc")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every launch-domain table (Parquet footers answer most of it)."""
    parts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in LAUNCH_DOMAIN_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payload_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per payload column (NaN counts as missing in doubles)."""
    payloads = read_table(spark, root, "payloads")
    return null_counts(payloads, PAYLOAD_COLUMNS)


def payload_mass_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean payload mass over known values, with known and missing counts."""
    payloads = read_table(spark, root, "payloads").select("mass_kg")
    return mean_stats(payloads, "mass_kg").select(
        F.col("mean").alias("mean_mass_kg"), "values", "missing"
    )


def payload_mass_impute(spark: SparkSession, root: str) -> DataFrame:
    """Payload masses with missing ones filled by the known mean."""
    payloads = read_table(spark, root, "payloads").select("id", "mass_kg")
    out = impute_mean(payloads, ["mass_kg"], flag_suffix="_imputed")
    return out.select("id", "mass_kg", F.col("mass_kg_imputed").alias("imputed"))


def payload_mass_by_orbit(spark: SparkSession, root: str) -> DataFrame:
    """Payload counts and mass statistics per cleaned, upper-case orbit code."""
    payloads = read_table(spark, root, "payloads").select("orbit", "mass_kg")
    mass = nan_to_null("mass_kg")
    return (
        payloads.withColumn("orbit", F.upper(strip_text("orbit")))
        .groupBy("orbit")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count(mass).alias("with_mass"),
            F.avg(mass).alias("mean_mass_kg"),
            F.max(mass).alias("max_mass_kg"),
        )
    )


def booster_landing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Landing attempts, landings and rate per rocket over every core of current launches.

    Counts are summed per rocket id first, so the name lookup and the final
    regrouping run on one row per rocket instead of one per core.
    """
    current = current_launch_rows(spark, root, ["id", "rocket", "cores"])
    cores = current.select("rocket", F.explode("cores").alias("c"))
    per_rocket = (
        cores.filter(F.col("c.landing_attempt"))
        .groupBy("rocket")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.coalesce(F.col("c.landing_success"), F.lit(False))).alias("landings"),
        )
    )
    named = lookup(per_rocket, "rocket", _rockets(spark, root), "id", {"booster_version": "name"})
    return (
        named.groupBy("booster_version")
        .agg(F.sum("attempts").alias("attempts"), F.sum("landings").alias("landings"))
        .withColumn("landing_rate", F.col("landings") / F.col("attempts"))
    )


def core_reuse_history(spark: SparkSession, root: str) -> DataFrame:
    """Every flight of each core in time order, linked to the core's previous flight.

    Rows are sorted by ranges of core and time, so a core with very many flights is still
    numbered by several tasks; the link to the previous flight is an equi-join on (core, number - 1).
    """
    current = current_launch_rows(spark, root, ["id", "flight_number", "date_utc", "cores"])
    flights = (
        current.select(
            "flight_number",
            instant_from_iso("date_utc").alias("launch_time"),
            F.explode("cores").alias("c"),
        )
        .select(F.col("c.core").alias("core"), "flight_number", "launch_time")
        .filter(F.col("core").isNotNull())
        .dropDuplicates(["core", "flight_number"])
    )
    order = [F.col("launch_time").asc_nulls_last(), F.col("flight_number").asc_nulls_last()]
    seq = with_row_number(flights, order, "use_seq", partition_by=["core"]).withColumn(
        "use_seq", F.col("use_seq").cast("int")
    )
    prev = seq.select(
        "core",
        (F.col("use_seq") + 1).alias("use_seq"),
        F.col("flight_number").alias("previous_flight_number"),
    )
    return seq.join(prev, ["core", "use_seq"], "left").select(
        "core", "flight_number", "launch_time", "use_seq", "previous_flight_number"
    )


def _core_landpad_distances(spark: SparkSession, root: str) -> DataFrame:
    current = current_launch_rows(spark, root, ["id", "launchpad", "cores"])
    cores = current.select("id", "launchpad", F.posexplode("cores").alias("core_idx", "c")).select(
        "id", "launchpad", F.col("core_idx").cast("int").alias("core_idx"),
        F.col("c.landpad").alias("landpad"),
    ).filter(F.col("landpad").isNotNull())
    pads = read_table(spark, root, "launchpads")
    landpads = read_table(spark, root, "landpads")
    with_pad = lookup(cores, "launchpad", pads, "id", {"pad_lat": "latitude", "pad_lon": "longitude"})
    with_both = lookup(
        with_pad, "landpad", landpads, "id", {"land_lat": "latitude", "land_lon": "longitude"}
    )
    return with_both.withColumn(
        "distance_km", haversine_km("pad_lat", "pad_lon", "land_lat", "land_lon")
    )


def launch_landing_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each current launch's pad to the landing pad of each core."""
    return _core_landpad_distances(spark, root).select("id", "core_idx", "landpad", "distance_km")


def distance_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width labels of launch-to-landing-pad distances."""
    d = _core_landpad_distances(spark, root).filter(F.col("distance_km").isNotNull())
    return d.select("id", "core_idx", distance_label("distance_km").alias("label"))


def unmatched_lookups(spark: SparkSession, root: str) -> DataFrame:
    """References from current launches that match no dimension row."""
    current = current_launch_rows(spark, root, ["id", "rocket", "launchpad", "payloads", "cores"])
    refs = {
        "rocket": (current.select("id", F.col("rocket").alias("ref_id")), "rockets"),
        "launchpad": (current.select("id", F.col("launchpad").alias("ref_id")), "launchpads"),
        "payload": (current.select("id", F.explode("payloads").alias("ref_id")), "payloads"),
        "core": (
            current.select("id", F.explode("cores").alias("c")).select("id", F.col("c.core").alias("ref_id")),
            "cores",
        ),
        "landpad": (
            current.select("id", F.explode("cores").alias("c")).select("id", F.col("c.landpad").alias("ref_id")),
            "landpads",
        ),
    }
    out = None
    for kind, (ref, dim_name) in refs.items():
        dim = read_table(spark, root, dim_name).select(F.col("id").alias("ref_id"))
        miss = ref.filter(F.col("ref_id").isNotNull()).join(dim, "ref_id", "left_anti")
        miss = miss.select("id", F.lit(kind).alias("ref_kind"), "ref_id")
        out = miss if out is None else out.unionByName(miss)
    return out.dropDuplicates()


LAUNCH_DATASET_COLUMNS = (
    "flight_number", "date", "booster_version", "payload_mass", "orbit", "launch_site",
    "outcome", "flights", "grid_fins", "reused", "legs", "landing_pad", "block",
    "reused_count", "serial", "longitude", "latitude",
)


def launch_dataset(
    launches: DataFrame,
    rockets: DataFrame,
    launchpads: DataFrame,
    payloads: DataFrame,
    cores: DataFrame,
    cutoff: str = CUTOFF_DATE,
    excluded_booster: str = EXCLUDED_BOOSTER,
) -> DataFrame:
    """The clean landing dataset from launch snapshots and four dimensions.

    Current launches with exactly one payload and one core, dated up to the
    cutoff, enriched by lookups, without the excluded booster, renumbered
    1..n by original flight number, and with missing payload mass filled by
    the mean of the remaining rows. The order of the last three steps is
    part of the meaning.
    """
    current = latest_per_key(
        launches.select("id", "fetched_at", "flight_number", "date_utc", "rocket", "launchpad", "payloads", "cores"),
        "id",
        "fetched_at",
    )
    core = first_element("cores")
    kept = current.filter(
        (F.array_size("payloads") == 1) & (F.array_size("cores") == 1)
    ).select(
        "flight_number",
        launch_date().alias("date"),
        "rocket",
        "launchpad",
        first_element("payloads").alias("payload"),
        core.alias("core"),
    ).filter(F.col("date") <= F.lit(cutoff).cast("date"))
    kept = lookup(kept, "rocket", rockets, "id", {"booster_version": "name"})
    kept = kept.filter(~F.col("booster_version").eqNullSafe(F.lit(excluded_booster)))
    kept = lookup(
        kept, "launchpad", launchpads, "id",
        {"launch_site": "name", "longitude": "longitude", "latitude": "latitude"},
    )
    pl = payloads.select("id", nan_to_null("mass_kg").alias("mass_kg"), "orbit")
    kept = lookup(kept, "payload", pl, "id", {"payload_mass": "mass_kg", "orbit": "orbit"})
    kept = lookup(
        kept, F.col("core").getField("core"), cores, "id",
        {"block": "block", "reused_count": "reuse_count", "serial": "serial"},
    )
    c = F.col("core")
    rows = kept.select(
        "flight_number", "date", "booster_version", "payload_mass", "orbit", "launch_site",
        outcome_label(c.getField("landing_success"), c.getField("landing_type")).alias("outcome"),
        *_core_field_columns(c),
        "block", "reused_count", "serial", "longitude", "latitude",
    )
    numbered = renumber(rows, "flight_number", "_seq")
    numbered = numbered.withColumn("flight_number", F.col("_seq")).drop("_seq")
    filled = impute_mean(numbered, ["payload_mass"])
    return filled.select(*LAUNCH_DATASET_COLUMNS)


def launch_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """The clean landing dataset built from the tables in ``root``."""
    t = {n: read_table(spark, root, n) for n in ("launches", "rockets", "launchpads", "payloads", "cores")}
    return launch_dataset(t["launches"], t["rockets"], t["launchpads"], t["payloads"], t["cores"])
