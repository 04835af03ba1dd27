"""Feed parsing, quarantine and merge against a plain-Python reading of the same rows."""

import json
import os

import pyarrow.parquet as pq
import pytest

from touchdown.plans import feed as feed_jobs
from touchdown.sources import feed as feed_src

LAUNCH = feed_src.LAUNCH_FIELDS
CORE = feed_src.CORE_FIELDS


def _ok(value, kind):
    if value is None:
        return True
    if kind in ("bigint", "int"):
        return isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63
    if kind == "boolean":
        return isinstance(value, bool)
    return isinstance(value, str)


def _objects(rows):
    for r in rows:
        if r["status_code"] != 200:
            yield r, None, None, "status"
            continue
        try:
            body = json.loads(r["body"])
        except Exception:
            yield r, None, None, "malformed"
            continue
        docs = body.get("docs") if isinstance(body, dict) else None
        objs = docs if isinstance(body, dict) and docs is not None else [body]
        for i, o in enumerate(objs if isinstance(objs, list) else []):
            yield r, i, o, None


def _verdict(o):
    if not isinstance(o, dict) or not isinstance(o.get("id"), str):
        return "missing_id"
    for k, t in LAUNCH.items():
        if not _ok(o.get(k), t):
            return "bad_type"
    p = o.get("payloads")
    if p is not None and not (isinstance(p, list) and all(_ok(e, "string") for e in p)):
        return "bad_type"
    c = o.get("cores")
    if c is not None:
        if not isinstance(c, list):
            return "bad_type"
        for e in c:
            if e is None:
                continue
            if not isinstance(e, dict) or not all(_ok(e.get(k), t) for k, t in CORE.items()):
                return "bad_type"
    return None


def _feed_rows(root):
    return pq.read_table(os.path.join(root, "launch_feed.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_plain_python(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    want = set()
    for r, i, o, reason in _objects(_feed_rows(root)):
        reason = reason or _verdict(o)
        if reason:
            want.add((r["response_id"], i, reason))
    got = {tuple(x) for x in feed_jobs.launch_feed_quarantine(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    want = {}
    for r, i, o, reason in _objects(_feed_rows(root)):
        if reason:
            continue
        o = o if isinstance(o, dict) else {}
        val = lambda k, t: o.get(k) if _ok(o.get(k), t) else None
        want[(r["response_id"], i)] = (val("id", "string"), val("flight_number", "bigint"), val("name", "string"),
                                       val("success", "boolean"))
    got = {(x.response_id, x.doc_idx): (x.id, x.flight_number, x.name, x.success)
           for x in feed_jobs.launch_feed_parse(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_newest_version_wins(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    best = {}
    for s in pq.read_table(os.path.join(root, "launches.parquet")).to_pylist():
        key = (s["fetched_at"], 0, -1, -1)
        if s["id"] not in best or key > best[s["id"]][0]:
            best[s["id"]] = (key, s["flight_number"], s["success"], "snapshot")
    for r, i, o, reason in _objects(_feed_rows(root)):
        if reason or _verdict(o):
            continue
        key = (r["received_at"], 1, r["response_id"], i)
        if o["id"] not in best or key > best[o["id"]][0]:
            best[o["id"]] = (key, o.get("flight_number"), o.get("success"), "feed")
    got = {x.id: (x.flight_number, x.success, x.source) for x in feed_jobs.launch_feed_merge(spark, root).collect()}
    assert got == {k: v[1:] for k, v in best.items()}


def test_upsert_twice_is_unchanged(spark, data_dir, scratch_dir):
    from touchdown.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.01")
    table = os.path.join(scratch_dir, "launches_current")
    feed = read_table(spark, root, "launch_feed")
    first = sorted(repr(tuple(r)) for r in feed_jobs.upsert_feed(spark, table, feed, initial=read_table(spark, root, "launches")).collect())
    second = sorted(repr(tuple(r)) for r in feed_jobs.upsert_feed(spark, table, feed).collect())
    assert first == second
    assert len(first) == feed_jobs.launch_feed_merge(spark, root).count()


def test_stream_restart_matches_batch_merge(spark, data_dir, scratch_dir):
    """Feed split into files by response id, streamed in two runs with a stop between."""
    from pyspark.sql import functions as F

    from touchdown.sources.tables import read_table
    from touchdown.streaming import feed_stream

    root = os.path.join(data_dir, "sf0.01")
    feed = read_table(spark, root, "launch_feed")
    src = os.path.join(scratch_dir, "feed_in")
    cut = feed.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    feed.filter(F.col("response_id") <= cut).repartition(2).write.parquet(os.path.join(src, "part1"))
    args = dict(
        launches=read_table(spark, root, "launches"),
        state_root=os.path.join(scratch_dir, "table"),
        checkpoint_location=os.path.join(scratch_dir, "progress"),
        quarantine_root=os.path.join(scratch_dir, "quarantine"),
        max_files_per_trigger=1,
    )
    feed_stream.start_feed_stream(spark, os.path.join(src, "*"), **args).awaitTermination()
    first_epochs = feed_stream.complete_epochs(spark, args["state_root"])
    # A batch writes the launches it mentions, not the table.
    own = spark.read.parquet(os.path.join(args["state_root"], f"epoch={first_epochs[-1]}"))
    assert 0 < own.count() <= feed.count() and own.filter("source != 'feed'").count() == 0
    feed.filter(F.col("response_id") > cut).repartition(2).write.parquet(os.path.join(src, "part2"))
    feed_stream.start_feed_stream(spark, os.path.join(src, "*"), **args).awaitTermination()
    assert len(feed_stream.complete_epochs(spark, args["state_root"])) > len(first_epochs)
    got = sorted(repr(tuple(r)) for r in feed_stream.final_table(spark, args["state_root"]).collect())
    want = sorted(repr(tuple(r)) for r in feed_jobs.launch_feed_merge(spark, root).collect())
    assert got == want
    quarantined = spark.read.parquet(os.path.join(args["quarantine_root"], "*")).count()
    assert quarantined == feed_jobs.launch_feed_quarantine(spark, root).count()


def test_stream_stopped_in_mid_batch_loses_nothing(spark, data_dir, scratch_dir, monkeypatch):
    """The job dies after a batch's quarantine is written; the next start replays that batch."""
    from touchdown.sources.tables import read_table
    from touchdown.streaming import feed_stream

    root = os.path.join(data_dir, "sf0.001")
    read_table(spark, root, "launch_feed").repartition(3).write.parquet(os.path.join(scratch_dir, "in"))
    args = dict(
        launches=read_table(spark, root, "launches"), state_root=os.path.join(scratch_dir, "table"),
        checkpoint_location=os.path.join(scratch_dir, "progress"), quarantine_root=os.path.join(scratch_dir, "quarantine"), max_files_per_trigger=1)
    merge, calls = feed_stream.feed_src.feed_versions, []

    def dies_in_the_second_batch(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(batch)

    monkeypatch.setattr(feed_stream.feed_src, "feed_versions", dies_in_the_second_batch)
    with pytest.raises(Exception, match="stopped"):
        feed_stream.start_feed_stream(spark, os.path.join(scratch_dir, "in"), **args).awaitTermination()
    assert feed_stream.complete_epochs(spark, args["state_root"]) == [-1, 0]
    feed_stream.compact(spark, args["state_root"], new := os.path.join(scratch_dir, "compacted"))
    feed_stream.start_feed_stream(spark, os.path.join(scratch_dir, "in"), **args | {"state_root": new}).awaitTermination()
    assert feed_stream.complete_epochs(spark, new) == [-1, 1, 2]
    want = sorted(repr(tuple(r)) for r in feed_jobs.launch_feed_merge(spark, root).collect())
    assert sorted(repr(tuple(r)) for r in feed_stream.final_table(spark, new).collect()) == want
