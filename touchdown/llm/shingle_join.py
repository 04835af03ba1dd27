"""Near-duplicate documents: exact Jaccard join on word shingles, and its components.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least ``percent`` (75). The join finds every link, by a grouped prefix join:

1. All shingles are counted into a table of fixed size. It orders shingles from rare to
   common, so that a passage that many documents share comes last in each of them.
2. Two linked sets must share one of their first ``n - ceil(0.75 n) + 1`` shingles in that
   order. Documents with the same prefix and size form one group, and only groups meet in the
   join on prefix shingles. Position and size bound the possible overlap and remove most
   pairs.
3. Candidate groups are expanded into their distinct sets, whose texts are compared exactly. The
   texts of all sets to be compared with one set travel to it once; where these are more than
   ``MEETINGS``, several tasks share them, each with a copy of that one text.

Large families of near copies would give a square number of pairs. Therefore each prefix
shingle first links its groups to one pivot. Sets that this connects need no further
comparison; the second pass compares only sets of different components that share a prefix
shingle. The components are those of all links.

Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer than
five words has one shingle, the whole sequence. Texts without words link with nothing. Rows
repeating an id count as one document. Shingles are 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.llm.components import connected_components
from touchdown.llm.keyfilter import keep_wanted, key_bitmap
from touchdown.llm.wordhash import LOWER, SPACED, mix, powers, span_hashes, text_slices, word_bounds
from touchdown.session import materialize

WORDS = 5
PERCENT = 75
COUNT_BITS = 23
MEETINGS = 4096
_PARTS = 512
_BASE = 0xD6E8FEB86659FD93


def shingle_runs(column: pa.Array, words: int = WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all shingles of a slice of texts, and where each text's begin (one more than texts)."""
    for first, end, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, SPACED)
        hashes = span_hashes(data, starts, ends)
        counts = np.bincount(rows, minlength=end - first)
        at = np.concatenate(([0], np.cumsum(counts)))
        weights = powers(_BASE, words + 1)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled += hashes[k:k + len(rolled)] * weights[k + 1]
        whole = np.ones(len(hashes), bool)       # shingles that end in the text where they begin
        for k in range(1, words):
            ends_at = at[1:] - k
            whole[ends_at[(ends_at >= at[:-1]) & (counts > 0)]] = False
        short = np.flatnonzero((counts > 0) & (counts < words))
        values = np.zeros(len(hashes), np.uint64)
        values[:len(rolled)] = rolled
        for row in short:
            own = hashes[at[row]:at[row + 1]]
            values[at[row]] = (own * weights[1:len(own) + 1]).sum(dtype=np.uint64) + np.uint64(len(own))
            whole[at[row]] = True
        kept = np.concatenate(([0], np.cumsum(whole)))
        yield mix(values[whole]), kept[at]


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.uint16)
    for batch in batches:
        for values, _ in shingle_runs(batch.column(0)):
            np.add.at(counts, (values >> np.uint64(64 - COUNT_BITS)).astype(np.int64), np.uint16(1))
        np.minimum(counts, 1 << 14, out=counts)     # far from overflow; beyond it, all are simply common
    for part, own in enumerate(counts.reshape(_PARTS, -1)):
        if own.any():
            yield _packed(part, own)


def _packed(part: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zlib.compress(values.tobytes(), 1)], pa.binary())], ["part", "packed"])


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part and turn them into levels, two for every doubling."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.frombuffer(zlib.decompress(packed), np.uint16)
            sums[part] = sums.get(part, 0) + counts.astype(np.int64)
    for part, counts in sums.items():
        yield _packed(part, np.round(2 * np.log2(np.maximum(counts, 1))).astype(np.uint8))


def shingle_levels(texts: DataFrame) -> bytes:
    """How common each of ``2**COUNT_BITS`` classes of shingles is over all texts; packed.

    Any content gives a right join; good levels make it fast.
    """
    layout = "part int, packed binary"
    summed = texts.mapInArrow(_count_shingles, layout).repartition(_PARTS // 8, "part").mapInArrow(_levels, layout)
    levels = np.zeros((_PARTS, (1 << COUNT_BITS) // _PARTS), np.uint8)
    for part, packed in summed.collect():
        levels[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return zlib.compress(levels.tobytes(), 1)


def _signed(values: list[int], missing: list[bool] | None = None) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64), mask=None if missing is None else np.array(missing, bool))


def _prefixes(packed_levels: bytes, percent: int):
    """Turn (id, version, text) into (id, version, n, sid, gid, prefix).

    Of equal sets in a task, only the first has a ``gid`` and a prefix.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(zlib.decompress(packed_levels), np.uint8)
        seen: set[int] = set()
        for batch in batches:
            sizes, sids, gids, prefixes, ends = [], [], [], [], [0]
            for values, at in shingle_runs(batch.column(2)):
                for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
                    own = np.unique(values[begin:end])
                    n = len(own)
                    sid = int(own.sum(dtype=np.uint64)) if n else 0
                    gid, taken = 0, 0
                    if n and sid not in seen:       # a repeated set adds nothing to the join
                        seen.add(sid)
                        taken = n - -(-percent * n // 100) + 1
                        prefix = own[np.argsort(levels[own >> np.uint64(64 - COUNT_BITS)], kind="stable")[:taken]]
                        gid = (int((prefix * powers(_BASE, taken)).sum(dtype=np.uint64)) + n) & 0xFFFFFFFFFFFFFFFF
                        prefixes.append(prefix)
                    sizes.append(n)
                    sids.append(sid)
                    gids.append(gid)
                    ends.append(ends[-1] + taken)
            tokens = np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), _signed(sids), _signed(gids, [g == 0 for g in gids]),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.view(np.int64)))],
                ["id", "version", "n", "sid", "gid", "prefix"])
    return run


def _compare(percent: int):
    """Turn (b, sid, text), where each set b comes before those to be compared with it, into the pairs (a, b) that are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(0, np.uint64)
        for batch in batches:
            linked, row = [], 0
            b, a = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for values, at in shingle_runs(batch.column(2)):
                for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
                    own = np.unique(values[begin:end])
                    if a[row] == b[row]:
                        met = own
                    else:
                        shared = len(np.intersect1d(own, met, assume_unique=True))
                        if 100 * shared >= percent * (len(own) + len(met) - shared):
                            linked.append(row)
                    row += 1
            yield pa.RecordBatch.from_arrays([pa.array(a[linked], pa.int64()), pa.array(b[linked], pa.int64())], ["a", "b"])
    return run


def _overlap_possible(rest: Column | str, other: Column | str, sizes: Column, percent: int) -> Column:
    """Whether two sets that meet first at this shingle can still share enough: what follows bounds the overlap."""
    return (100 + percent) * F.least(rest, other) >= percent * sizes


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose texts are similar enough. ``sets``: sid, id, version of one text each."""
    pairs = materialize(pairs)
    shares = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / MEETINGS).alias("shares"))
    wanted = materialize(
        pairs.join(shares, "b").select("b", F.pmod("a", "shares").alias("share"), F.col("a").alias("sid"))
        .unionByName(shares.select("b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), F.col("b").alias("sid")))
        .join(sets, "sid"))
    kind = dict(docs.dtypes)["id"]
    texts = (
        docs.mapInArrow(keep_wanted(key_bitmap(wanted, "version"), "version"), f"id {kind}, version bigint, text string")
        .join(wanted.hint("shuffle_hash").withColumnsRenamed({"id": "_id", "version": "_version"}),
              F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
        .select("b", "share", "sid", "text"))
    met = texts.repartition("b", "share").sortWithinPartitions("b", "share", F.col("sid") != F.col("b")).select("b", "sid", "text")
    return materialize(met.mapInArrow(_compare(percent), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``id``, ``version`` (hash of the text), ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the document, itself included.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    levels = shingle_levels(docs.select("text"))
    described = docs.mapInArrow(
        _prefixes(levels, percent), f"id {dict(docs.dtypes)['id']}, version bigint, n bigint, sid bigint, gid bigint, prefix array<bigint>")
    rows = materialize(described.drop("prefix"))        # prefixes take more room than time: they are made again where they are needed
    sets = materialize(rows.where("n > 0").groupBy("sid").agg(
        F.min(F.struct("id", "version")).alias("first"), F.max("n").alias("n"), F.max("gid").alias("gid")
    ).select("sid", "n", "gid", "first.id", "first.version"))

    # copies mostly resemble the document they come from more than each other, so the smallest id is the pivot;
    # rows of one document differ in their first two columns only, which keeps the shuffle small
    run = Window.partitionBy("token")
    met = materialize(
        described.where("size(prefix) > 0").select("gid", "n", "id", F.posexplode("prefix").alias("at", "token"))
        .select("token", (F.col("n") - F.col("at")).alias("rest"), "gid", "n", "id")
        .withColumn("low", F.min("gid").over(run)).withColumn("high", F.max("gid").over(run))
        .where("low <> high").groupBy("token", "gid", "n", "rest").agg(F.min("id").alias("id"))      # each task has sent its own copy of a repeated set
        .withColumn("pivot", F.min(F.struct("id", "gid", "n", "rest")).over(run)).drop("id"))
    groups = materialize(sets.groupBy("gid").agg(F.min(F.struct("id", "sid")).alias("first"), F.count(F.lit(1)).alias("n_sets")).select(
        "gid", F.col("first.sid").alias("lead"), "n_sets"))
    to_pivot = met.where((F.col("gid") != F.col("pivot.gid")) & _overlap_possible("rest", "pivot.rest", F.col("n") + F.col("pivot.n"), percent))
    to_pivot = (
        to_pivot.select("gid", F.col("pivot.gid").alias("pivot")).distinct()
        .join(groups.select("gid", F.col("lead").alias("a")), "gid").join(groups.select(F.col("gid").alias("pivot"), F.col("lead").alias("b")), "pivot").select("a", "b"))
    in_group = sets.join(groups.where("n_sets > 1"), "gid").where("sid <> lead").select(F.col("sid").alias("a"), F.col("lead").alias("b"))
    links = _verified(to_pivot.unionByName(in_group), sets.select("sid", "id", "version"), docs, percent)
    links = links.unionByName(_verified(_between_components(met, sets, groups, links, percent), sets.select("sid", "id", "version"), docs, percent))

    parts = connected_components(links).withColumnRenamed("node", "sid").join(sets.select("sid", "id"), "sid")
    joined = parts.join(parts.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("sid", "component_id")
    labels = sets.join(joined, "sid", "left").select("sid", F.coalesce("component_id", "id").alias("component_id"))
    return rows.where("n > 0").join(labels, "sid").select("id", "version", F.col("n").alias("n_shingles"), "component_id").unionByName(
        rows.where("n = 0").select("id", "version", F.col("n").alias("n_shingles"), F.col("id").alias("component_id")))


def _between_components(met: DataFrame, sets: DataFrame, groups: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a prefix shingle, may be similar, and are not yet connected."""
    parts = connected_components(links)
    placed = sets.join(parts, sets["sid"] == parts["node"], "left").select("gid", "sid", F.coalesce("component", "sid").alias("part"))
    same_prefix = sets.join(groups.where("n_sets > 1"), "gid").select(F.col("gid").alias("token"), "gid", "n", F.col("n").alias("rest")).distinct()
    run = Window.partitionBy("token")
    runs = materialize(
        met.select("token", "gid", "n", "rest").unionByName(same_prefix).join(placed, "gid")
        .withColumn("low", F.min("part").over(run)).withColumn("high", F.max("part").over(run))
        .where("low <> high").select("token", "part", "sid", "n", "rest"))
    a, b = (runs.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("part", "sid", "n", "rest")]) for side in "ab")
    return (
        a.join(b, "token").where((F.col("part_a") < F.col("part_b")) & _overlap_possible("rest_a", "rest_b", F.col("n_a") + F.col("n_b"), percent))
        .select(F.col("sid_a").alias("a"), F.col("sid_b").alias("b")).distinct())


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with the smallest id of every component only, all columns unchanged.

    Texts without words stay. Rows repeating id and text stay together.
    """
    kept = near_duplicates(docs, doc_id, text, percent).where(F.col("id").eqNullSafe(F.col("component_id"))).select(
        F.col("id").alias("_id"), F.col("version").alias("_version")).distinct()
    return docs.join(kept.hint("shuffle_hash"), docs[doc_id].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_version")), "left_semi")
