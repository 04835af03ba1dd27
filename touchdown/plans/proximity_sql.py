"""Reference SQL (DuckDB dialect) for the proximity jobs, by brute force over all pairs."""

_PAIRS = """
pads AS (SELECT id AS pad_id, name, latitude AS la1, longitude AS lo1 FROM launchpads
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
marks AS (SELECT landmark_id, kind, lat AS la2, lon AS lo2 FROM landmarks
          WHERE lat IS NOT NULL AND lon IS NOT NULL),
h0 AS (SELECT pad_id, name, landmark_id, kind, la1, lo1, la2, lo2,
              pow(sin(radians(la2 - la1) / 2), 2) +
              cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2) AS a0
       FROM pads, marks),
pairs AS (SELECT *, 6373.0 * 2 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 WHEN a0 < 0 THEN 0.0 ELSE a0 END),
                                        sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 WHEN a0 < 0 THEN 0.0 ELSE a0 END))
                   AS distance_km
          FROM h0)
"""

NEAREST_LANDMARK_SQL = f"""
WITH {_PAIRS}
SELECT pad_id, kind, landmark_id, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY pad_id, kind ORDER BY distance_km, landmark_id) = 1
"""

LANDMARKS_WITHIN_RADIUS_SQL = f"""
WITH {_PAIRS}
SELECT pad_id, landmark_id, kind, distance_km FROM pairs WHERE distance_km <= 5.0
"""

SITES_WITH_NEARBY_LANDMARK_SQL = f"""
WITH {_PAIRS}
SELECT DISTINCT pad_id, name FROM pairs WHERE distance_km <= 5.0
"""

SITES_WITHOUT_NEARBY_LANDMARK_SQL = f"""
WITH {_PAIRS}
SELECT pad_id, name FROM pads
WHERE pad_id NOT IN (SELECT pad_id FROM pairs WHERE distance_km <= 5.0)
"""

SITE_PROXIMITY_SUMMARY_SQL = f"""
WITH {_PAIRS}
SELECT p.pad_id,
       (SELECT min(distance_km) FROM pairs q WHERE q.pad_id = p.pad_id AND kind = 'coastline') AS coastline_km,
       (SELECT min(distance_km) FROM pairs q WHERE q.pad_id = p.pad_id AND kind = 'railway') AS railway_km,
       (SELECT min(distance_km) FROM pairs q WHERE q.pad_id = p.pad_id AND kind = 'highway') AS highway_km,
       (SELECT min(distance_km) FROM pairs q WHERE q.pad_id = p.pad_id AND kind = 'city') AS city_km,
       (SELECT count(*) FROM pairs q WHERE q.pad_id = p.pad_id AND distance_km <= 5.0) AS within_5km
FROM pads p
"""

SITE_EQUATOR_DISTANCE_SQL = """
WITH p AS (SELECT id AS pad_id, name, latitude AS la, pow(sin(radians(0 - latitude) / 2), 2) AS a
           FROM launchpads WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT pad_id, name, 6373.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS equator_km,
       printf('%10.2f KM', 6373.0 * 2 * atan2(sqrt(a), sqrt(1 - a))) AS label
FROM p
"""
