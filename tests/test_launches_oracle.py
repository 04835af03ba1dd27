"""Launch jobs against their reference SQL on the small and the odd tables."""

import os

import pytest

from tests.compare import assert_same, duckdb_frame
from touchdown.plans import launches as L
from touchdown.plans import launches_sql as S

CASES = [
    (L.current_launches, S.CURRENT_LAUNCHES_SQL),
    (L.launch_flatten, S.LAUNCH_FLATTEN_SQL),
    (L.single_core_payload, S.SINGLE_CORE_PAYLOAD_SQL),
    (L.launch_utc_date, S.LAUNCH_UTC_DATE_SQL),
    (L.launches_to_cutoff, S.LAUNCHES_TO_CUTOFF_SQL),
    (L.rocket_lookup, S.ROCKET_LOOKUP_SQL),
    (L.exclude_booster, S.EXCLUDE_BOOSTER_SQL),
    (L.launchpad_lookup, S.LAUNCHPAD_LOOKUP_SQL),
    (L.payload_lookup, S.PAYLOAD_LOOKUP_SQL),
    (L.core_lookup, S.CORE_LOOKUP_SQL),
    (L.core_fields, S.CORE_FIELDS_SQL),
    (L.landing_outcome_label, S.LANDING_OUTCOME_LABEL_SQL),
    (L.launch_renumber, S.LAUNCH_RENUMBER_SQL),
    (L.first_launches, S.FIRST_LAUNCHES_SQL),
    (L.last_launches, S.LAST_LAUNCHES_SQL),
    (L.table_row_counts, S.TABLE_ROW_COUNTS_SQL),
    (L.payload_null_profile, S.PAYLOAD_NULL_PROFILE_SQL),
    (L.payload_mass_mean, S.PAYLOAD_MASS_MEAN_SQL),
    (L.payload_mass_impute, S.PAYLOAD_MASS_IMPUTE_SQL),
    (L.payload_mass_by_orbit, S.PAYLOAD_MASS_BY_ORBIT_SQL),
    (L.booster_landing_rate, S.BOOSTER_LANDING_RATE_SQL),
    (L.core_reuse_history, S.CORE_REUSE_HISTORY_SQL),
    (L.launch_landing_distance, S.LAUNCH_LANDING_DISTANCE_SQL),
    (L.distance_label_job, S.DISTANCE_LABEL_SQL),
    (L.unmatched_lookups, S.UNMATCHED_LOOKUPS_SQL),
    (L.launch_dataset_build, S.LAUNCH_DATASET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), duckdb_frame(root, sql))
