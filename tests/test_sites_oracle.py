"""Site-file and proximity jobs against their reference SQL."""

import json
import os

import pytest

from tests.compare import assert_same, duckdb_frame
from touchdown.plans import proximity as P
from touchdown.plans import proximity_sql as PS
from touchdown.plans import sites as S
from touchdown.plans import sites_sql as SS

CASES = [
    (S.site_first_coordinates, SS.SITE_FIRST_COORDINATES_SQL),
    (S.launch_site_map, SS.LAUNCH_SITE_MAP_SQL),
    (S.site_success_rate, SS.SITE_SUCCESS_RATE_SQL),
    (S.outcome_point_clusters, SS.OUTCOME_POINT_CLUSTERS_SQL),
    (S.outcome_marker_color, SS.OUTCOME_MARKER_COLOR_SQL),
    (S.site_csv_load, SS.SITE_CSV_LOAD_SQL),
    (P.nearest_landmark, PS.NEAREST_LANDMARK_SQL),
    (P.landmarks_within_radius, PS.LANDMARKS_WITHIN_RADIUS_SQL),
    (P.sites_with_nearby_landmark, PS.SITES_WITH_NEARBY_LANDMARK_SQL),
    (P.sites_without_nearby_landmark, PS.SITES_WITHOUT_NEARBY_LANDMARK_SQL),
    (P.site_proximity_summary, PS.SITE_PROXIMITY_SUMMARY_SQL),
    (P.site_equator_distance, PS.SITE_EQUATOR_DISTANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), duckdb_frame(root, sql))


def test_geojson_lines_follow_nearest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    near = {(r.pad_id, r.kind): r for r in P.nearest_landmark(spark, root).collect()}
    rows = P.site_geojson(spark, root).collect()
    assert len(rows) == len(near)
    for r in rows:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and f["geometry"]["type"] == "LineString"
        props = f["properties"]
        n = near[(r.pad_id, r.kind)]
        assert props["landmark_id"] == n.landmark_id
        assert abs(props["distance_km"] - n.distance_km) < 1e-9
        assert len(f["geometry"]["coordinates"]) == 2
