"""Reference SQL (DuckDB dialect) for the site-file jobs."""

SITE_FIRST_COORDINATES_SQL = """
SELECT launch_site,
       arg_min(lat, flight_number) FILTER (WHERE lat IS NOT NULL) AS lat,
       arg_min(long, flight_number) FILTER (WHERE long IS NOT NULL) AS long
FROM site_launches WHERE launch_site IS NOT NULL GROUP BY launch_site
"""

LAUNCH_SITE_MAP_SQL = f"""
SELECT 'site' AS layer, launch_site, CAST(NULL AS BIGINT) AS flight_number, lat, long,
       CAST(NULL AS VARCHAR) AS color
FROM ({SITE_FIRST_COORDINATES_SQL})
UNION ALL
SELECT 'marker', launch_site, flight_number, lat, long,
       CASE WHEN class = 1 THEN 'green' ELSE 'red' END
FROM site_launches WHERE lat IS NOT NULL AND long IS NOT NULL
"""

SITE_SUCCESS_RATE_SQL = """
SELECT launch_site, count(*) AS launches, count(*) FILTER (WHERE class = 1) AS landed,
       count(*) FILTER (WHERE class = 1) / count(*) AS success_rate
FROM site_launches GROUP BY launch_site
"""

OUTCOME_POINT_CLUSTERS_SQL = """
SELECT lat, long, count(*) AS launches, count(*) FILTER (WHERE class = 1) AS landed,
       count(*) - count(*) FILTER (WHERE class = 1) AS not_landed
FROM site_launches WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY lat, long
"""

OUTCOME_MARKER_COLOR_SQL = """
SELECT flight_number, CASE WHEN class = 1 THEN 'green' ELSE 'red' END AS marker_color
FROM site_launches
"""

SITE_CSV_LOAD_SQL = """
SELECT flight_number, date, time_utc, booster_version, launch_site, payload,
       payload_mass_kg, orbit, customer, landing_outcome, class, lat, long
FROM site_launches
"""

LANDING_DASHBOARD_SUMMARY_SQL = """
SELECT launch_site, orbit, substr(date, 1, 4) AS launch_year, count(*) AS launches, count(*) FILTER (WHERE class = 1) AS landed,
       count(*) FILTER (WHERE class = 1) / count(*) AS landing_rate,
       avg(payload_mass_kg) FILTER (WHERE NOT isnan(payload_mass_kg)) AS mean_payload_mass_kg
FROM site_launches GROUP BY CUBE (launch_site, orbit, substr(date, 1, 4))
"""
