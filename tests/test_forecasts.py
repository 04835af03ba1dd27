"""Cost forecast and factor report against plain recomputation."""

import math

import numpy as np
import pytest

from touchdown.plans import cost, factors, launches, training_set
from touchdown.sources.tables import read_table


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6373.0 * math.asin(math.sqrt(h))


def _number(v):
    return v is not None and not math.isnan(v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_factors_match_numpy(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    dataset = launches.launch_dataset_build(spark, root).collect()
    rows, names = training_set.training_set(spark.createDataFrame(dataset, launches.launch_dataset_build(spark, root).schema))
    rows = {r.flight_number: r for r in rows.collect()}
    marks = [m for m in read_table(spark, root, "landmarks").collect() if _number(m.lat) and _number(m.lon)]
    known, columns = {}, {name: [] for name in (*names, *factors.DISTANCES)}
    for r in dataset:
        own = rows[r.flight_number]
        for name, v in zip(names, own.features):
            columns[name].append((v, own["class"]))
        place = (r.latitude, r.longitude)
        if not all(map(_number, place)):
            continue
        if place not in known:
            known[place] = [_km(*place, 0.0, place[1])] + [
                min((_km(*place, m.lat, m.lon) for m in marks if m.kind == kind), default=None) for kind in factors.LANDMARK_KINDS]
        for name, v in zip(factors.DISTANCES, known[place]):
            if v is not None:
                columns[name].append((v, own["class"]))
    got = {r.factor: r for r in factors.landing_factor_report(spark, root).collect()}
    assert set(got) == set(columns)
    for name, pairs in columns.items():
        r, (v, y) = got[name], np.array(pairs, float).reshape(-1, 2).T
        assert r.launches == len(pairs)
        for mean, own in ((r.landed_mean, v[y == 1]), (r.other_mean, v[y == 0])):
            assert mean == pytest.approx(own.mean(), rel=1e-6) if len(own) else mean is None
        varied = len(set(v)) > 1 and len(set(y)) > 1
        assert r.correlation == pytest.approx(np.corrcoef(v, y)[0, 1], abs=2e-5) if varied else r.correlation is None


def test_cost_forecast_beats_the_constant_rate(spark, data_dir):
    tables = [read_table(spark, f"{data_dir}/sf0.01", name) for name in ("launches", "rockets", "payloads")]
    forecast, report = cost.cost_forecast(*tables)
    rows, test = forecast.collect(), report.first()
    upcoming = {r.id for r in cost.launch_inputs(*tables).where("upcoming").collect()}
    assert {r.id for r in rows} == upcoming and len(rows) == len(upcoming) > 0
    assert all(0 <= r.landing_probability <= 1 for r in rows)
    assert all(r.expected_cost_usd == pytest.approx(165e6 - 103e6 * r.landing_probability) for r in rows)
    assert test.held_out > 100 and test.model_log_loss < test.constant_log_loss - 0.05
    assert {r.id: r.landing_probability for r in cost.cost_forecast(*tables)[0].collect()} == pytest.approx({r.id: r.landing_probability for r in rows})


def test_cost_forecast_without_launches(spark, data_dir):
    tables = [read_table(spark, f"{data_dir}/sf0.001", name) for name in ("launches", "rockets", "payloads")]
    forecast, report = cost.cost_forecast(tables[0].limit(0), *tables[1:])
    assert forecast.count() == 0 and tuple(report.first()) == (0, None, None)


def test_factors_need_no_join_of_launches(spark):
    # made-up launches; both have one number, which a join by number would count four times
    numbers = ", ".join(f"{c} double" for c in training_set.NUMBERS)
    dataset = spark.createDataFrame([(1.0,) * 8 + (f"{o} ASDS", "A", "LEO", 10.0, x) for o, x in ((True, 20.0), (False, None))],
                                    f"{numbers}, outcome string, launch_site string, orbit string, latitude double, longitude double")
    marks = spark.createDataFrame([(1, "city", 10.0, 20.0)], "landmark_id bigint, kind string, lat double, lon double")
    known = {r.factor: r.launches for r in factors.landing_factors(dataset, marks).collect()}
    assert known["block"] == known["launch_site=A"] == 2 and known["city_km"] == known["equator_km"] == 1 and known["coastline_km"] == 0
