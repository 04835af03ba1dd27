"""Reference SQL (DuckDB dialect) for landing-model preparation and k-NN, by brute force."""

from touchdown.models.prep import FEATURES

_ROWS = """
rows AS (SELECT f.*, l.class FROM landing_features f JOIN landing_labels l USING (flight_number)),
ordered AS (SELECT *, row_number() OVER (ORDER BY md5('2:' || CAST(flight_number AS VARCHAR)), flight_number) AS pos,
                   count(*) OVER () AS n FROM rows),
split AS (SELECT *, CASE WHEN pos <= CAST(ceil(n / 5.0) AS BIGINT) THEN 'test' ELSE 'train' END AS split FROM ordered)
"""

_STATS = "stats AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES
) + " FROM split WHERE split = 'train')"


def _z(c: str, src: str) -> str:
    return f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({src}.{c} - m_{c}) / s_{c} END"


FEATURE_LABEL_ALIGN_SQL = """
SELECT f.flight_number, l.class FROM landing_features f JOIN landing_labels l USING (flight_number)
"""

FEATURE_STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES
) + " FROM landing_features) SELECT flight_number, " + ", ".join(
    f"{_z(c, 'f')} AS {c}" for c in ("payload_mass", "flights", "block", "legs", "site_d")
) + " FROM landing_features f, s"

TRAIN_TEST_SPLIT_SQL = f"WITH {_ROWS} SELECT flight_number, split FROM split"

STRATIFIED_FOLDS_SQL = f"""
WITH {_ROWS}
SELECT flight_number,
       CAST((row_number() OVER (PARTITION BY class ORDER BY flight_number) - 1) % 10 AS INTEGER) AS fold
FROM split WHERE split = 'train'
"""

_DIST = " + ".join(f"pow(({_z(c, 'a')}) - ({_z(c, 'b')}), 2)" for c in FEATURES)

KNN_CLASSIFY_SQL = f"""
WITH {_ROWS}, {_STATS},
pairs AS (SELECT a.flight_number AS q, a.class AS truth, b.flight_number AS r, b.class AS lab,
                 sqrt({_DIST}) AS d
          FROM split a, split b, stats
          WHERE a.split = 'test' AND b.split = 'train'),
top AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY q ORDER BY d, r) <= 5)
SELECT q AS flight_number, CAST(any_value(truth) AS INTEGER) AS class,
       CAST(CASE WHEN sum(lab) * 2 > count(*) THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM top GROUP BY q
"""

FEATURE_LABEL_UNPAIRED_SQL = """
SELECT 'features' AS side, count(*) AS rows FROM landing_features f
WHERE NOT EXISTS (SELECT 1 FROM landing_labels l WHERE l.flight_number = f.flight_number)
UNION ALL
SELECT 'labels', count(*) FROM landing_labels l
WHERE NOT EXISTS (SELECT 1 FROM landing_features f WHERE f.flight_number = l.flight_number)
"""
