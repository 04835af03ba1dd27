"""Plan checks: the DataFrame jobs keep every expression on the JVM side."""

import os

import pytest

from touchdown.plans import launches, proximity, sites

JOBS = [
    launches.launch_dataset_build, launches.current_launches, launches.booster_landing_rate,
    launches.core_reuse_history, launches.unmatched_lookups, sites.launch_site_map,
    proximity.landmarks_within_radius,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_wise_python(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "FileScan parquet" in plan or "Scan" in plan
