"""Reference SQL (DuckDB dialect) for the history of launch versions."""

_COLUMNS = (
    "cores", "date_precision", "date_utc", "details", "fairings", "flight_number", "launchpad", "links", "name",
    "payloads", "rocket", "success", "upcoming",
)
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COLUMNS)

LAUNCH_VERSION_HISTORY_SQL = f"""
WITH compared AS (
  SELECT id, flight_number, fetched_at, row_number() OVER w AS place, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
  FROM (SELECT DISTINCT * FROM launches) WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
versions AS (SELECT * FROM compared WHERE place = 1 OR len(changed) > 0)
SELECT id, CAST(row_number() OVER v AS INT) AS version, flight_number, fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
       CASE WHEN place = 1 THEN [] ELSE changed END AS changed
FROM versions WINDOW v AS (PARTITION BY id ORDER BY fetched_at)
"""
