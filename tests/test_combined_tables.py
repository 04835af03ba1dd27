"""Dashboard summary, model inputs, version history and the launches of both sources."""

import datetime as dt
import os

import pytest

from tests.compare import assert_same, duckdb_frame
from touchdown.plans import combine, history, launches, sites, training_set
from touchdown.plans.history_sql import LAUNCH_VERSION_HISTORY_SQL
from touchdown.plans.sites_sql import LANDING_DASHBOARD_SUMMARY_SQL
from touchdown.plans.training_set_sql import LANDING_TRAINING_SET_SQL
from touchdown.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sites.landing_dashboard_summary, LANDING_DASHBOARD_SUMMARY_SQL),
    (training_set.landing_training_set, LANDING_TRAINING_SET_SQL),
    (history.launch_version_history, LAUNCH_VERSION_HISTORY_SQL),
], ids=["dashboard", "training_set", "history"])
def test_matches_reference(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), duckdb_frame(root, sql))


def test_subtotals_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows, n = sites.landing_dashboard_summary(spark, root).collect(), read_table(spark, root, "site_launches").count()
    by_grouping = {}
    for r in rows:
        key = tuple(v is None for v in r[:3])
        by_grouping[key] = by_grouping.get(key, 0) + r.launches
    assert len(by_grouping) == 8 and set(by_grouping.values()) == {n}


def test_feature_names_are_written_in_array_order(spark, data_dir, scratch_dir):
    dataset = launches.launch_dataset_build(spark, os.path.join(data_dir, "sf0.001"))
    training_set.write_training_set(dataset, scratch_dir)
    names = [r.name for r in spark.read.parquet(f"{scratch_dir}/feature_names.parquet").orderBy("position").collect()]
    source = {r.flight_number: r for r in dataset.collect()}
    rows = spark.read.parquet(f"{scratch_dir}/rows.parquet").collect()
    assert len(rows) == len(source) and len(set(names)) == len(names)
    for r in rows:
        own, values = source[r.flight_number], dict(zip(names, r.features, strict=True))
        assert values["payload_mass"] == own.payload_mass and r["class"] == own.outcome.startswith("True")
        assert [k for k, v in values.items() if "=" in k and v] == [
            *([f"orbit={own.orbit.strip().upper()}"] if own.orbit else []), *([f"launch_site={own.launch_site}"] if own.launch_site else [])]


def test_each_column_falls_back_alone(spark):
    # made-up launches: the API lacks a date in one and a mass in the other
    shared = "flight_number bigint, launch_date date, launch_site string, payload_mass double"
    day = dt.date(2020, 1, 2)
    api = spark.createDataFrame([(1, None, "A", 5.0), (2, day, None, None), (3, None, None, None)], shared)
    pages = spark.createDataFrame([(1, day, "B", 6.0, "x"), (2, None, "B", 7.0, None), (4, None, None, None, None)], f"{shared}, customer string")
    assert {tuple(r) for r in combine.combine_sources(api, pages).collect()} == {
        (1, "both", day, "A", 5.0, "x"), (2, "both", day, "B", 7.0, None), (3, "api", None, None, None, None), (4, "scrape", None, None, None, None)}


def test_a_return_to_earlier_values_is_a_version(spark, scratch_dir):
    # made-up snapshots, out of order, with a repeated row
    rows = [("a", 3, "x", [1]), ("a", 1, "x", [1]), ("a", 2, None, [1]), ("a", 2, None, [1]), ("a", 4, "x", [1]), ("a", 5, "y", None), ("b", 9, None, None)]
    out = history.version_history(spark.createDataFrame(rows, "id string, fetched_at int, name string, parts array<int>"))
    assert {(r.id, r.version, r.valid_from, r.valid_to, tuple(r.changed), r.name) for r in out.collect()} == {
        ("a", 1, 1, 2, (), "x"), ("a", 2, 2, 3, ("name",), None), ("a", 3, 3, 5, ("name",), "x"), ("a", 4, 5, None, ("name", "parts"), "y"), ("b", 1, 9, None, (), None)}
