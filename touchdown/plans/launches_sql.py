"""Reference SQL (DuckDB dialect) stating what the launch jobs return.

Each constant runs over views named after the tables and is used by the
test suite to check the Spark job of the same name.
"""

_CURRENT = """
current AS (
  SELECT * FROM launches
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

_UTC_DATE = "CAST(timezone('UTC', TRY_CAST(date_utc AS TIMESTAMPTZ)) AS DATE)"


def _bool_text(x: str) -> str:
    return f"CASE WHEN {x} THEN 'True' WHEN NOT {x} THEN 'False' ELSE 'None' END"


CURRENT_LAUNCHES_SQL = f"""
WITH {_CURRENT}
SELECT c.id, c.flight_number, c.fetched_at,
       (SELECT count(DISTINCT fetched_at) FROM launches l WHERE l.id = c.id) AS versions,
       c.success, c.details
FROM current c
"""

LAUNCH_FLATTEN_SQL = """
SELECT id, flight_number, fetched_at, payloads, cores,
       fairings.reused AS fairings_reused,
       fairings.recovery_attempt AS fairings_recovery_attempt,
       fairings.recovered AS fairings_recovered,
       fairings.ships AS fairings_ships,
       links.webcast AS links_webcast, links.article AS links_article,
       links.wikipedia AS links_wikipedia
FROM launches
"""

SINGLE_CORE_PAYLOAD_SQL = """
SELECT id, fetched_at, payloads[1] AS payload, cores[1].core AS core
FROM launches WHERE len(payloads) = 1 AND len(cores) = 1
"""

LAUNCH_UTC_DATE_SQL = f"SELECT id, fetched_at, {_UTC_DATE} AS launch_date FROM launches"

LAUNCHES_TO_CUTOFF_SQL = f"""
SELECT * FROM ({LAUNCH_UTC_DATE_SQL}) WHERE launch_date <= DATE '2020-11-13'
"""

ROCKET_LOOKUP_SQL = """
SELECT l.id, l.fetched_at, r.name AS booster_version
FROM launches l LEFT JOIN rockets r ON r.id = l.rocket
"""

EXCLUDE_BOOSTER_SQL = f"""
SELECT * FROM ({ROCKET_LOOKUP_SQL}) WHERE booster_version IS DISTINCT FROM 'Osprey 1'
"""

LAUNCHPAD_LOOKUP_SQL = """
SELECT l.id, l.fetched_at, p.name AS launch_site, p.longitude, p.latitude
FROM launches l LEFT JOIN launchpads p ON p.id = l.launchpad
"""

PAYLOAD_LOOKUP_SQL = """
SELECT l.id, l.fetched_at, l.payloads[1] AS payload,
       CASE WHEN isnan(p.mass_kg) THEN NULL ELSE p.mass_kg END AS payload_mass,
       p.orbit
FROM launches l LEFT JOIN payloads p ON p.id = l.payloads[1]
"""

CORE_LOOKUP_SQL = """
SELECT l.id, l.fetched_at, l.cores[1].core AS core, c.block,
       c.reuse_count AS reused_count, c.serial
FROM launches l LEFT JOIN cores c ON c.id = l.cores[1].core
"""

CORE_FIELDS_SQL = """
SELECT id, fetched_at, cores[1].flight AS flights, cores[1].gridfins AS grid_fins,
       cores[1].reused AS reused, cores[1].legs AS legs, cores[1].landpad AS landing_pad
FROM launches
"""

LANDING_OUTCOME_LABEL_SQL = f"""
SELECT id, fetched_at,
       CASE WHEN len(cores) = 0 OR cores[1] IS NULL THEN NULL
            ELSE {_bool_text('cores[1].landing_success')} || ' ' ||
                 coalesce(cores[1].landing_type, 'None') END AS outcome
FROM launches
"""

LAUNCH_RENUMBER_SQL = f"""
WITH {_CURRENT}
SELECT id, flight_number, row_number() OVER (ORDER BY flight_number, id) AS seq FROM current
"""

FIRST_LAUNCHES_SQL = f"""
WITH {_CURRENT}
SELECT flight_number, id, name, date_utc FROM current ORDER BY flight_number LIMIT 5
"""

LAST_LAUNCHES_SQL = f"""
WITH {_CURRENT}
SELECT * FROM (SELECT flight_number, id, name, date_utc FROM current
               ORDER BY flight_number DESC LIMIT 10) ORDER BY flight_number
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "rockets", "launchpads", "landpads", "launches", "payloads", "cores",
        "launch_feed", "wiki_pages", "site_launches", "landmarks",
        "landing_features", "landing_labels",
    )
)

PAYLOAD_NULL_PROFILE_SQL = """
SELECT * FROM (
  SELECT count_if(id IS NULL) AS id, count_if(name IS NULL) AS name,
         count_if(type IS NULL) AS type, count_if(reused IS NULL) AS reused,
         count_if(mass_kg IS NULL OR isnan(mass_kg)) AS mass_kg,
         count_if(mass_lbs IS NULL OR isnan(mass_lbs)) AS mass_lbs,
         count_if(orbit IS NULL) AS orbit, count_if(customers IS NULL) AS customers,
         count_if(nationalities IS NULL) AS nationalities,
         count_if(manufacturers IS NULL) AS manufacturers
  FROM payloads
) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
"""

PAYLOAD_MASS_MEAN_SQL = """
SELECT avg(mass_kg) FILTER (WHERE mass_kg IS NOT NULL AND NOT isnan(mass_kg)) AS mean_mass_kg,
       count(*) FILTER (WHERE mass_kg IS NOT NULL AND NOT isnan(mass_kg)) AS "values",
       count(*) FILTER (WHERE mass_kg IS NULL OR isnan(mass_kg)) AS missing
FROM payloads
"""

PAYLOAD_MASS_IMPUTE_SQL = """
WITH m AS (SELECT avg(mass_kg) AS mu FROM payloads
           WHERE mass_kg IS NOT NULL AND NOT isnan(mass_kg))
SELECT id,
       CASE WHEN mass_kg IS NULL OR isnan(mass_kg) THEN m.mu ELSE mass_kg END AS mass_kg,
       (mass_kg IS NULL OR isnan(mass_kg)) AS imputed
FROM payloads, m
"""

PAYLOAD_MASS_BY_ORBIT_SQL = """
SELECT upper(regexp_replace(orbit, '^\\s+|\\s+$', '', 'g')) AS orbit,
       count(*) AS payloads,
       count(*) FILTER (WHERE mass_kg IS NOT NULL AND NOT isnan(mass_kg)) AS with_mass,
       avg(mass_kg) FILTER (WHERE mass_kg IS NOT NULL AND NOT isnan(mass_kg)) AS mean_mass_kg,
       max(mass_kg) FILTER (WHERE mass_kg IS NOT NULL AND NOT isnan(mass_kg)) AS max_mass_kg
FROM payloads GROUP BY 1
"""

BOOSTER_LANDING_RATE_SQL = f"""
WITH {_CURRENT},
c AS (SELECT rocket, unnest(cores) AS c FROM current)
SELECT r.name AS booster_version, count(*) AS attempts,
       count_if(coalesce(c.c.landing_success, false)) AS landings,
       count_if(coalesce(c.c.landing_success, false)) / count(*) AS landing_rate
FROM c LEFT JOIN rockets r ON r.id = c.rocket
WHERE c.c.landing_attempt
GROUP BY 1
"""

CORE_REUSE_HISTORY_SQL = f"""
WITH {_CURRENT},
f AS (SELECT DISTINCT u.c.core AS core, flight_number,
             timezone('UTC', TRY_CAST(date_utc AS TIMESTAMPTZ)) AS launch_time
      FROM (SELECT flight_number, date_utc, unnest(cores) AS c FROM current) u
      WHERE u.c.core IS NOT NULL),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY core
              ORDER BY launch_time NULLS LAST, flight_number NULLS LAST) AS INTEGER) AS use_seq
      FROM f)
SELECT core, flight_number, launch_time, use_seq,
       lag(flight_number) OVER (PARTITION BY core ORDER BY use_seq) AS previous_flight_number
FROM s
"""

_CORE_DISTANCES = f"""
WITH {_CURRENT},
c AS (SELECT id, launchpad, CAST(generate_subscripts(cores, 1) - 1 AS INTEGER) AS core_idx,
             unnest(cores).landpad AS landpad FROM current),
d AS (SELECT c.id, c.core_idx, c.landpad, p.latitude AS la1, p.longitude AS lo1,
             q.latitude AS la2, q.longitude AS lo2
      FROM c LEFT JOIN launchpads p ON p.id = c.launchpad
             LEFT JOIN landpads q ON q.id = c.landpad
      WHERE c.landpad IS NOT NULL),
h0 AS (SELECT *, pow(sin(radians(la2 - la1) / 2), 2) +
        cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2) AS a0
      FROM d),
h AS (SELECT *, CASE WHEN a0 > 1 THEN 1.0 WHEN a0 < 0 THEN 0.0 ELSE a0 END AS a FROM h0)
"""

LAUNCH_LANDING_DISTANCE_SQL = _CORE_DISTANCES + """
SELECT id, core_idx, landpad, 6373.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km FROM h
"""

DISTANCE_LABEL_SQL = _CORE_DISTANCES + """
SELECT id, core_idx, printf('%10.2f KM', 6373.0 * 2 * atan2(sqrt(a), sqrt(1 - a))) AS label
FROM h WHERE a IS NOT NULL
"""

UNMATCHED_LOOKUPS_SQL = f"""
WITH {_CURRENT},
refs AS (
  SELECT id, 'rocket' AS ref_kind, rocket AS ref_id FROM current
  UNION ALL SELECT id, 'launchpad', launchpad FROM current
  UNION ALL SELECT id, 'payload', unnest(payloads) FROM current
  UNION ALL SELECT id, 'core', unnest(cores).core FROM current
  UNION ALL SELECT id, 'landpad', unnest(cores).landpad FROM current
)
SELECT DISTINCT id, ref_kind, ref_id FROM refs r
WHERE ref_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM (
    SELECT 'rocket' AS k, id FROM rockets UNION ALL SELECT 'launchpad', id FROM launchpads
    UNION ALL SELECT 'payload', id FROM payloads UNION ALL SELECT 'core', id FROM cores
    UNION ALL SELECT 'landpad', id FROM landpads) d
  WHERE d.k = r.ref_kind AND d.id = r.ref_id)
"""

LAUNCH_DATASET_SQL = f"""
WITH {_CURRENT},
k AS (SELECT flight_number, {_UTC_DATE} AS date, rocket, launchpad,
             payloads[1] AS payload, cores[1] AS core
      FROM current WHERE len(payloads) = 1 AND len(cores) = 1),
j AS (SELECT k.flight_number, k.date, r.name AS booster_version,
             CASE WHEN isnan(p.mass_kg) THEN NULL ELSE p.mass_kg END AS payload_mass,
             p.orbit, lp.name AS launch_site,
             {_bool_text('k.core.landing_success')} || ' ' ||
               coalesce(k.core.landing_type, 'None') AS outcome,
             k.core.flight AS flights, k.core.gridfins AS grid_fins, k.core.reused AS reused,
             k.core.legs AS legs, k.core.landpad AS landing_pad, c.block,
             c.reuse_count AS reused_count, c.serial, lp.longitude, lp.latitude
      FROM k LEFT JOIN rockets r ON r.id = k.rocket
             LEFT JOIN launchpads lp ON lp.id = k.launchpad
             LEFT JOIN payloads p ON p.id = k.payload
             LEFT JOIN cores c ON c.id = k.core.core
      WHERE k.date <= DATE '2020-11-13'),
e AS (SELECT * FROM j WHERE booster_version IS DISTINCT FROM 'Osprey 1'),
n AS (SELECT * REPLACE (row_number() OVER (ORDER BY flight_number) AS flight_number) FROM e)
SELECT * REPLACE (coalesce(payload_mass, (SELECT avg(payload_mass) FROM n)) AS payload_mass)
FROM n
"""
