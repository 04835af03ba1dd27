"""Remove lines that several documents share, keeping each in one document.

Lines are compared by key: the line without surrounding ASCII white space, A-Z in
lower case. A key held by two documents or more keeps its lines only in the document
with the smallest id. The job moves 128-bit key hashes, never text:

1. Every line becomes (key hash, document, position); the small table is written once.
2. The hashes are range-partitioned with a slice of the documents as second key, and
   sorted by document and position. Each sorted run is streamed: its first document
   stays in the race, lines of later documents are dropped. The slices split a line
   that stands in a third of all documents over many tasks.
3. The slice winners, at most one document per slice and key, are streamed the same way.
4. Dropped positions come back as one sparse bitmap per document: 64 lines a word, and
   only words that lose a line are stored.

Everything is DataFrame code. Null text is one empty line. A null id counts as the
smallest id. Rows that repeat an id count as one document, and each keeps its own bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.session import materialize

MIN_KEY_CHARS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay. Pure ASCII takes the fast function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key_hash(line: Column) -> Column:
    """Two differently seeded 64-bit hashes of the line's key; null for short keys."""
    stripped = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    hashes = F.transform(F.array(ascii_lower(stripped)), lambda k: F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b")))[0]
    return F.when(F.length(stripped) >= MIN_KEY_CHARS, hashes)


def dropped_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to drop, as one row per document that loses any.

    Returns ``doc``, ``version`` (a hash of the text, so that rows repeating an id stay
    apart), and ``dropped``, a map from word number to a 64-bit word whose bit i is set
    when line ``64 * word + i`` goes.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = materialize(
        docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(F.transform(_lines(F.col(text)), _key_hash)).alias("line", "key"))
        .where("key is not null")
        .select("doc", "version", "line", "key.a", "key.b", F.pmod(F.xxhash64("doc"), F.lit(slices)).alias("slice"))
    )
    order = [F.col("doc").asc_nulls_first(), "line"]

    def streamed(df: DataFrame, *keys: str) -> DataFrame:
        run = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.repartitionByRange(*keys).withColumn("late", ~F.col("doc").eqNullSafe(F.first("doc").over(run)))

    by_slice = materialize(streamed(lines, "a", "b", "slice"))
    winners = streamed(by_slice.where("not late").drop("late"), "a", "b")
    gone = by_slice.where("late").unionByName(winners.where("late"))
    words = gone.groupBy("doc", "version", F.expr("line div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
    return words.groupBy("doc", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``. A document whose every line goes
    keeps its row with an empty text. All other columns pass through unchanged.
    """
    bitmaps = dropped_lines(docs, doc_id, text).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("dropped").alias("_dropped"))
    joined = docs.join(
        bitmaps.hint("shuffle_hash"),
        docs[doc_id].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_version")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.try_element_at("_dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(word, F.pmod(i, F.lit(64))) == 0

    lost = F.aggregate(F.map_values("_dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return joined.withColumns({
        text: F.when(F.col("_dropped").isNull(), whole).otherwise(F.array_join(F.filter(_lines(F.col(text)), stays), "\n")),
        "n_lines": F.size(_lines(F.col(text))).cast("bigint"),
        "n_dropped": F.coalesce(lost, F.lit(0)).cast("bigint"),
    }).drop("_doc", "_version", "_dropped")
