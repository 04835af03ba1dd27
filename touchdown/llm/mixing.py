"""Choose how often each document enters a training mix, so that sources meet targets.

Sources get a share of the mix by weight, but never more than twice their own size.
Inside a source every document starts with the same fractional number of copies.
Pivotal rounding makes the numbers whole without moving a source off its target: two
documents with fractional copies exchange words, in a random direction that keeps the
expected copies, until one of them is whole; the other goes on to meet the next.

The exchange runs as a reduction tree. Groups of at most about ``fan_in`` documents are
rounded independently, each leaves one fractional document, and these meet on the next
level until every source has one left, which is rounded to the nearest whole. That puts a
source off its target by at most half of one document; the gap is then narrowed by one copy
more or less of the document whose size fits it best, twice. Random numbers come from
hashes of the rows, so reruns agree.

Null text has size 0. Null sources form one source, sorted last. Repeated rows are taken
equally often and count with all their words. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
FAN_IN = 4096
REPAIRS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` (distinct) and ``target`` words for each source.

    ``weights`` repeat over the sources in code-point order, null last. The total is
    ``share`` times all words. A source above ``most`` times its size is cut to that, and the
    excess is shared among the others by weight until none is above; each pass is one
    aggregate over the table of sources.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = materialize(
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1)))
    rate, capped = 0.0, -1
    while True:
        full = F.col("weight") * rate >= most * F.col("source_size")
        row = table.agg(
            F.sum("source_size"), F.sum(F.when(full, most * F.col("source_size"))),
            F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if row[3] == capped or not row[2]:
            break
        capped = row[3]
        rate = (share * row[0] - (row[1] or 0.0)) / row[2]
    return table.withColumn("target", F.least(F.col("weight") * rate, most * F.col("source_size"))).drop("weight")


def round_group(size: np.ndarray, copies: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Pivotal rounding of one group: at most one entry stays fractional.

    The words ``sum(size * copies)`` stay the same, and so does every expected copy number.
    """
    copies = copies.astype(float).copy()
    open_at = -1
    for j in np.flatnonzero(copies % 1 > 0):
        if size[j] == 0:
            copies[j] = np.floor(copies[j])
            continue
        if open_at < 0:
            open_at = j
            continue
        i = open_at
        a, b = copies[i] % 1, copies[j] % 1
        up = min((1 - a) * size[i], b * size[j])      # words that can go from j to i
        down = min(a * size[i], (1 - b) * size[j])    # words that can go from i to j
        moved = up if rng.random() * (up + down) < down else -down
        low_i, low_j = np.floor(copies[i]), np.floor(copies[j])
        a, b = a + moved / size[i], b - moved / size[j]
        # whichever met its bound is made exactly whole
        if min(a, 1 - a) * size[i] <= min(b, 1 - b) * size[j]:
            copies[i], copies[j], open_at = low_i + round(a), low_j + b, j
        else:
            copies[i], copies[j], open_at = low_i + a, low_j + round(b), i
        if copies[open_at] % 1 < 1e-12 or copies[open_at] % 1 > 1 - 1e-12:
            copies[open_at], open_at = round(copies[open_at]), -1
    return copies


def _round_rows(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["lot", "doc"], kind="stable", na_position="first")
    rng = np.random.default_rng(int(rows["lot"].iloc[0]) & 0x7FFFFFFFFFFFFFFF)
    rows["copies"] = round_group((rows["size"] * rows["n_rows"]).to_numpy(), rows["copies"].to_numpy(), rng)
    return rows


def _version(text: Column | str, source: Column | str) -> Column:
    return F.xxhash64(text, source)


def choose_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, fan_in: int = FAN_IN) -> DataFrame:
    """Whole ``copies`` for each document, with its ``size`` and its source's ``source_size`` and ``target``.

    One row per distinct ``doc`` and ``version`` (a hash of text and source); ``n_rows`` says
    how many equal rows it stands for. Equal rows are taken equally often.
    """
    sizes = materialize(
        docs.select(F.col(doc_id).alias("doc"), _version(text, source).alias("version"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .groupBy("doc", "version", "source", "size").agg(F.count(F.lit(1)).alias("n_rows")))
    targets = materialize(source_targets(sizes, weights, share, most))
    level = (
        sizes.withColumn("lot", F.xxhash64("doc", "version"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    whole = F.col("copies") == F.floor("copies")
    left = targets.agg(F.max("n_docs")).first()[0] or 0
    groups, out = F.ceil(F.col("n_docs") / fan_in), None
    while True:
        rounded = materialize(
            level.groupBy("source", F.pmod(F.col("lot"), groups).alias("_group")).applyInPandas(_round_rows, level.schema))
        level, left = rounded.where(~whole), -(-left // fan_in)
        done = rounded.where(whole) if left > 1 else rounded.withColumn("copies", F.round("copies"))
        out = done if out is None else out.unionByName(done)
        if left <= 1:
            break
        groups = F.ceil(groups / fan_in)
    for _ in range(REPAIRS):
        out = _repair(materialize(out))
    return out.select("doc", "version", "source", "size", "n_rows", "source_size", "target", F.col("copies").cast("int").alias("copies"))


def _repair(chosen: DataFrame) -> DataFrame:
    """Move each source closer to its target by one copy of the document whose size fits the gap best."""
    words = F.col("size") * F.col("n_rows")
    gaps = chosen.groupBy("source", "target").agg((F.first("target") - F.sum(words * F.col("copies"))).alias("gap"))
    least = F.floor(F.col("target") / F.col("source_size"))
    can_move = F.when(F.col("gap") > 0, F.col("copies") == least).otherwise(F.col("copies") > least) & (least < F.col("target") / F.col("source_size"))
    best = (
        chosen.join(gaps.select(F.col("source").alias("_source"), "gap"), F.col("source").eqNullSafe(F.col("_source")))
        .where(can_move & (words < 2 * F.abs("gap")) & (words > 0))
        .groupBy("source").agg(F.min_by(F.struct("lot", "doc", "version", F.signum("gap").alias("step")), F.struct(F.abs(F.abs("gap") - words), "lot")).alias("fix"))
        .select(F.col("fix.lot").alias("_lot"), F.col("fix.doc").alias("_doc"), F.col("fix.version").alias("_version"), "fix.step"))
    fixed = chosen.join(best, (F.col("lot") == F.col("_lot")) & F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")), "left")
    return fixed.withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0.0))).select(chosen.columns)


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as it was chosen, with the columns of ``docs``.

    Texts without words are left out.
    """
    chosen = choose_copies(docs, doc_id, text, source, **options).where("copies > 0 and size > 0").select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("copies").alias("_copies"))
    joined = docs.join(
        chosen.hint("shuffle_hash"), docs[doc_id].eqNullSafe(F.col("_doc")) & (_version(docs[text], docs[source]) == F.col("_version")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])
