"""Reference SQL (DuckDB dialect) for the model inputs built from the landing dataset."""

from touchdown.plans.launches_sql import LAUNCH_DATASET_SQL

LANDING_TRAINING_SET_SQL = f"""
WITH d AS (SELECT * REPLACE (upper(regexp_replace(orbit, '^\\s+|\\s+$', '', 'g')) AS orbit) FROM ({LAUNCH_DATASET_SQL})),
names AS (SELECT list_sort(list(DISTINCT orbit) FILTER (WHERE orbit IS NOT NULL)) AS orbits,
                 list_sort(list(DISTINCT launch_site) FILTER (WHERE launch_site IS NOT NULL)) AS sites FROM d)
SELECT flight_number, CASE WHEN outcome LIKE 'True%' THEN 1 ELSE 0 END AS class,
       [coalesce(v, 0.0) FOR v IN [flight_number::DOUBLE, payload_mass, flights::DOUBLE, grid_fins::INT::DOUBLE, reused::INT::DOUBLE,
                                   legs::INT::DOUBLE, block::DOUBLE, reused_count::DOUBLE]]
       || [coalesce((v = orbit)::INT, 0)::DOUBLE FOR v IN orbits] || [coalesce((v = launch_site)::INT, 0)::DOUBLE FOR v IN sites] AS features
FROM d, names
"""
