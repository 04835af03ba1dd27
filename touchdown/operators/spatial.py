"""Distance joins on the sphere without comparing every pair.

Points become 3-D unit vectors and fall into cubic cells of a chosen side.
Two points closer than distance r along the sphere are closer than the
chord 2 sin(r / 2R) in a straight line, hence in each coordinate, so they
lie in the same or adjacent cells. A radius join is then an equi-join of
one side's cell with the 27 cells around each point of the other side,
followed by the exact haversine filter. Poles and the +-180 meridian need
no special case.

Nearest-point search looks up in a table of occupied cells how coarse cells must be for a
query to have a point in its own or an adjacent one. Cells four times as wide are then sure to
hold the nearest point, so each query joins the points once, at its own width.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.geo import EARTH_RADIUS_KM, haversine_km
from touchdown.operators.lookup import bounded_rows
from touchdown.session import materialize

# The exploded side of a join is broadcast when it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    return 2.0 * math.sin(min(km / (2.0 * radius_km), math.pi / 2))


def with_unit_vector(df: DataFrame, lat: str, lon: str) -> DataFrame:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumns(
        {"_ux": F.cos(la) * F.cos(lo), "_uy": F.cos(la) * F.sin(lo), "_uz": F.sin(la)}
    )


def _cell(side: float) -> list[Column]:
    return [F.floor(F.col(f"_u{a}") / F.lit(side)).alias(f"_c{a}") for a in "xyz"]


def with_cell(df: DataFrame, side: float) -> DataFrame:
    return df.select("*", *_cell(side))


def with_neighbor_cells(df: DataFrame, side: float) -> DataFrame:
    """One row per point and each of the 27 cells around its own."""
    offs = F.array(*[F.array(F.lit(dx), F.lit(dy), F.lit(dz)) for dx, dy, dz in _OFFSETS])
    base = with_cell(df, side)
    e = base.withColumn("_off", F.explode(offs))
    return e.withColumns(
        {f"_c{a}": F.col(f"_c{a}") + F.col("_off")[i] for i, a in enumerate("xyz")}
    ).drop("_off")


def _side_for(km: float, radius_km: float) -> float:
    # A hair above the exact chord so rounding never drops a pair on the edge.
    return chord_for_km(km, radius_km) * (1 + 1e-9) + 1e-12


def _join_cells(probe: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    if bounded_rows(probe, BROADCAST_MAX_ROWS):
        return points.join(F.broadcast(probe), keys, "inner")
    return points.join(probe, keys, "inner")


def within_distance(
    queries: DataFrame,
    points: DataFrame,
    radius_km: float,
    q_lat: str = "lat",
    q_lon: str = "lon",
    p_lat: str = "p_lat",
    p_lon: str = "p_lon",
    distance_col: str = "distance_km",
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Every (query, point) pair at most ``radius_km`` apart, with the distance.

    Column names of the two sides must not clash. Rows with a null
    coordinate take part in no pair. The query side is exploded to 27 cells
    and broadcast when its size allows, so the point side is only scanned.
    """
    side = _side_for(radius_km, earth_radius_km)
    q = with_unit_vector(queries.filter(F.col(q_lat).isNotNull() & F.col(q_lon).isNotNull()), q_lat, q_lon)
    q = with_neighbor_cells(q, side).drop("_ux", "_uy", "_uz")
    p = with_unit_vector(points.filter(F.col(p_lat).isNotNull() & F.col(p_lon).isNotNull()), p_lat, p_lon)
    p = with_cell(p, side).drop("_ux", "_uy", "_uz")
    keys = ["_cx", "_cy", "_cz"]
    pairs = _join_cells(q, p, keys).drop(*keys)
    dist = haversine_km(q_lat, q_lon, p_lat, p_lon, earth_radius_km)
    return pairs.withColumn(distance_col, dist).filter(F.col(distance_col) <= F.lit(radius_km))


def nearest_by_kind(
    queries: DataFrame,
    points: DataFrame,
    query_key: str,
    point_key: str,
    kind_col: str,
    q_lat: str = "lat",
    q_lon: str = "lon",
    p_lat: str = "p_lat",
    p_lon: str = "p_lon",
    start_km: float = 25.0,
    distance_col: str = "distance_km",
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """For each query and kind, the nearest point of that kind (ties to the smaller key).

    Returns ``query_key, kind_col, point_key, distance_col`` for every
    (query, kind) where the kind has at least one point. The finest cells are sized for
    ``start_km``; every further level doubles their side until one cell spans the sphere.
    Only the levels in use, about ten at most, reach Spark's driver.
    """
    q = queries.filter(F.col(q_lat).isNotNull() & F.col(q_lon).isNotNull()).select(query_key, q_lat, q_lon)
    p = points.filter(F.col(p_lat).isNotNull() & F.col(p_lon).isNotNull()).select(point_key, kind_col, p_lat, p_lon)
    side = _side_for(start_km, earth_radius_km)
    top = max(0, math.ceil(math.log2(2.0 / side)))
    cells = ["_cx", "_cy", "_cz"]

    def finest(df: DataFrame, lat: str, lon: str) -> DataFrame:
        return with_cell(with_unit_vector(df, lat, lon), side).drop("_ux", "_uy", "_uz")

    def widened(df: DataFrame) -> DataFrame:
        """Cells of the row's ``_level``: the finest ones halved that often."""
        return df.withColumns({c: F.expr(f"shiftright({c}, _level)") for c in cells})

    def around(df: DataFrame) -> DataFrame:
        """One row for each of the 27 cells around the row's own."""
        e = df.withColumn("_off", F.explode(F.array(*[F.array(*map(F.lit, o)) for o in _OFFSETS])))
        return e.withColumns({c: F.col(c) + F.col("_off")[i] for i, c in enumerate(cells)}).drop("_off")

    q, p = finest(q, q_lat, q_lon), finest(p, p_lat, p_lon)
    every_level = F.explode(F.sequence(F.lit(0), F.lit(top)))
    occupied = widened(p.select(kind_col, *cells).distinct().withColumn("_level", every_level)).distinct()
    near = around(widened(q.withColumn("_level", every_level))).join(occupied, ["_level", *cells])
    # A point in an adjacent cell is less than 2 sqrt(3) sides away, so the nearest one lies within cells four times as wide.
    level = F.least(F.min("_level") + 2, F.lit(top)).alias("_level")
    settled = materialize(near.groupBy(query_key, kind_col).agg(level, *[F.first(c).alias(c) for c in (q_lat, q_lon)]))
    levels = [r[0] for r in settled.select("_level").distinct().collect()]
    if not levels:
        return _empty_nearest(queries, points, query_key, point_key, kind_col, distance_col)
    probe = around(widened(finest(settled, q_lat, q_lon)))
    at_levels = widened(p.withColumn("_level", F.explode(F.array(*map(F.lit, levels)))))
    pairs = _join_cells(probe, at_levels, [kind_col, "_level", *cells])
    found = F.struct(haversine_km(q_lat, q_lon, p_lat, p_lon, earth_radius_km).alias("_d"), point_key)
    best = pairs.groupBy(query_key, kind_col).agg(F.min(found).alias("_b"))
    return best.select(query_key, kind_col, F.col(f"_b.{point_key}").alias(point_key), F.col("_b._d").alias(distance_col))


def _empty_nearest(queries, points, query_key, point_key, kind_col, distance_col):
    spark = queries.sparkSession
    schema = (
        f"{query_key} {queries.schema[query_key].dataType.simpleString()}, "
        f"{kind_col} {points.schema[kind_col].dataType.simpleString()}, "
        f"{point_key} {points.schema[point_key].dataType.simpleString()}, {distance_col} double"
    )
    return spark.createDataFrame([], schema)

