"""Operators against brute force on small made-up inputs: spatial joins at the poles
and across longitude +-180, and numbering by ranges with repeated first keys."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchdown.operators.numbering import with_row_number
from touchdown.operators.spatial import nearest_by_kind, within_distance


def _hav(a, b, c, d, r=6373.0):
    la1, lo1, la2, lo2 = map(math.radians, (a, b, c, d))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    h = min(1.0, max(0.0, h))
    return r * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _points(seed):
    # Made-up coordinates clustered at both poles and on both sides of the antimeridian.
    rng = np.random.default_rng(seed)
    centres = [(89.99, 0.0), (-89.98, 120.0), (10.0, 179.99), (10.0, -179.99), (0.0, 0.0)]
    out = []
    for i in range(400):
        la, lo = centres[i % len(centres)]
        la = max(-90.0, min(90.0, la + rng.normal(scale=0.03)))
        lo = ((lo + rng.normal(scale=0.05) + 180.0) % 360.0) - 180.0
        out.append((la, lo))
    return out


def test_within_distance_equals_brute_force(spark):
    pads = [(f"p{i}", la, lo) for i, (la, lo) in enumerate(_points(1)[:40])]
    marks = [(i, "k" if i % 2 else "j", la, lo) for i, (la, lo) in enumerate(_points(2))]
    q = spark.createDataFrame(pads, "pad_id string, lat double, lon double")
    p = spark.createDataFrame(marks, "landmark_id bigint, kind string, p_lat double, p_lon double")
    got = {(r.pad_id, r.landmark_id) for r in within_distance(q, p, 5.0).collect()}
    want = {(a, b) for a, la, lo in pads for b, _, pla, plo in marks if _hav(la, lo, pla, plo) <= 5.0}
    assert want and got == want


def test_nearest_by_kind_equals_brute_force(spark):
    pads = [(f"p{i}", la, lo) for i, (la, lo) in enumerate(_points(3)[:30])]
    marks = [(i, "k" if i % 3 else "j", la, lo) for i, (la, lo) in enumerate(_points(4)[:120])]
    q = spark.createDataFrame(pads, "pad_id string, lat double, lon double")
    p = spark.createDataFrame(marks, "landmark_id bigint, kind string, p_lat double, p_lon double")
    got = {(r.pad_id, r.kind): (r.landmark_id, r.distance_km) for r in
           nearest_by_kind(q, p, "pad_id", "landmark_id", "kind", start_km=2.0).collect()}
    want = {}
    for a, la, lo in pads:
        for b, k, pla, plo in marks:
            d = _hav(la, lo, pla, plo)
            if (a, k) not in want or (d, b) < (want[(a, k)][1], want[(a, k)][0]):
                want[(a, k)] = (b, d)
    assert got.keys() == want.keys()
    for key, (b, d) in want.items():
        assert got[key][0] == b and abs(got[key][1] - d) < 1e-9


@pytest.mark.parametrize("groups", [[], ["g"], ["g", "h"]])
def test_numbering_by_ranges_equals_window(spark, groups):
    rows = [(i, i // 7 if i % 11 else None, (i * 37) % 5 or None, f"{i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, g int, h string").repartition(6)
    out = with_row_number(df, ["k", "id"], "seq", partition_by=groups)
    assert out.columns == [*df.columns, "seq"]
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy(*groups).orderBy("k", "id")))
    assert sorted(tuple(r) for r in out.select("id", "seq").collect()) == sorted(
        tuple(r) for r in want.select("id", "seq").collect()
    )


def test_numbering_spreads_over_tasks(spark):
    """Many ranges, each numbered on its own; no rows give no numbers."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(before, ("50", "false")):
            spark.conf.set(k, v)
        out = with_row_number(spark.range(3000).repartition(4), [F.col("id").desc()])
        assert len(out.inputFiles()) >= 40
        assert all(r.seq == 3000 - r.id for r in out.collect())
        assert with_row_number(spark.range(0), ["id"]).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_lookup_shuffle_path_equals_broadcast_path(spark):
    from touchdown.operators.lookup import lookup

    # Made-up facts with null, unmatched and repeated keys.
    facts = spark.createDataFrame(
        [(i, None if i % 5 == 0 else f"k{i % 13}") for i in range(200)], "fid int, key string"
    )
    dim = spark.createDataFrame([(f"k{j}", j * 1.5) for j in range(10)], "id string, v double")
    small = lookup(facts, "key", dim, "id", {"value": "v"})
    shuffled = lookup(facts, "key", dim, "id", {"value": "v"}, broadcast_max_rows=None)
    a = sorted(tuple(r) for r in small.select("fid", "key", "value").collect())
    b = sorted(tuple(r) for r in shuffled.select("fid", "key", "value").collect())
    assert a == b and len(a) == 200
    assert sum(1 for r in a if r[2] is None) == 40 + sum(1 for i in range(200) if i % 5 and i % 13 >= 10)
