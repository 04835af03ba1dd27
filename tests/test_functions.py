"""Edge cases of column functions and small operators, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from touchdown.functions import haversine_km, instant_from_iso, marker_color, outcome_label, utc_date
from touchdown.models.prep import scaling_stats, standardize
from touchdown.operators.grouping import first_known
from touchdown.operators.profile import impute_mean, null_counts


def test_outcome_label(spark):
    df = spark.createDataFrame([(True, "ASDS"), (None, None), (False, "RTLS")], "s boolean, t string")
    assert [r[0] for r in df.select(outcome_label("s", "t")).collect()] == ["True ASDS", "None None", "False RTLS"]


@pytest.mark.parametrize("a,b,want", [
    ((0, 0), (0, 1), 111.229833), ((0, 0), (90, 0), 10010.684991), ((0, 0), (0, 180), 20021.369981),
    ((0, 179.5), (0, -179.5), 111.229833),
])
def test_haversine(spark, a, b, want):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]))], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] == pytest.approx(want, abs=1e-6)


def test_haversine_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_utc_date_and_cutoff(spark):
    df = spark.createDataFrame([("2020-11-13T23:59:59.000Z",), ("2020-11-14T00:00:00.000Z",),
                                ("2019-05-24T22:30:00.000-04:00",), ("not a date",)], "t string")
    got = [r[0] for r in df.select(utc_date(instant_from_iso("t")).cast("string")).collect()]
    assert got == ["2020-11-13", "2020-11-14", "2019-05-25", None]


def test_first_known_per_column(spark):
    df = spark.createDataFrame([("s", 1, None, 5.0), ("s", 2, 2.0, 6.0), (None, 0, 9.0, 9.0)],
                               "site string, n int, lat double, lon double")
    rows = first_known(df, "site", "n", ["lat", "lon"]).collect()
    assert [(r.site, r.lat, r.lon) for r in rows] == [("s", 2.0, 5.0)]


def test_missing_and_impute(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, 3.0)], "id int, m double")
    assert {r.column_name: r.missing for r in null_counts(df, ["m"]).collect()} == {"m": 2}
    out = impute_mean(df, ["m"], flag_suffix="_filled").orderBy("id").collect()
    assert [r.m for r in out] == [1.0, 2.0, 2.0, 3.0]
    assert [r.m_filled for r in out] == [False, True, True, False]


def test_marker_color(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "c int")
    assert [r[0] for r in df.select(marker_color("c")).collect()] == ["green", "red", "red"]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    out = standardize(df, scaling_stats(df, ["a", "b"])).collect()
    assert [round(r.a, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.b for r in out] == [0.0, 0.0, 0.0]
    assert not any(math.isnan(r.a) for r in out)
