"""Inputs that are almost right: each has one defined result. All texts are made up for the tests."""

import datetime

import pytest

from touchdown.functions.columns import instant_from_iso, utc_date
from touchdown.sources import feed as feed_src


@pytest.mark.parametrize("text, day", [
    ("2020", None), ("2020-11-13", None), ("12:30", None), ("", None),
    ("2020-11-13T23:30:00Z", "2020-11-13"), ("2020-11-13T23:30:00-05:00", "2020-11-14")])
def test_dates_need_a_time(spark, text, day):
    got = spark.createDataFrame([(text,)], "t string").select(utc_date(instant_from_iso("t"))).first()[0]
    assert got == (day and datetime.date.fromisoformat(day))


@pytest.mark.parametrize("body, ids, reasons", [
    ('{"id":"a"} trailing <html>', [], ["malformed"]),
    ('{"id":"a"}{"id":"b"}', [], ["malformed"]),
    ('{"id":"a"},{"id":"b"}', [], ["malformed"]),
    ('{"id":"a","docs":"text"}', ["a"], []),
    ('{"id":"a","note":1,"note":2}', ["a"], []),
    ('{"docs":[{"id":"a"},{"id":"b"}]}', ["a", "b"], []),
    ('{"id":"a","cores":[{"core":"c","flight":99999999999}]}', ["a"], ["bad_type"]),
])
def test_every_body_is_parsed_or_quarantined(spark, body, ids, reasons):
    feed = spark.createDataFrame([(1, datetime.datetime(2024, 1, 1), 200, body)], "response_id bigint, received_at timestamp, status_code int, body string")
    assert sorted(r.id for r in feed_src.parse_feed(feed).collect()) == ids
    assert [r.reason for r in feed_src.quarantine(feed).collect()] == reasons
