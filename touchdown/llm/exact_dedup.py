"""Exact deduplication of documents as a stateful stream.

Documents are read as a stream. Each becomes a SHA-256 digest of its text (A-Z in lower
case), its id and a locator (file and row). The stream keeps one state row per digest in
RocksDB, without expiry: the largest id so far, where that document stands, and how many
documents share the digest. The aggregate combines inside each task first, so a text that
a third of all documents share costs one row per task. A later run with the same
``state_dir`` goes on from the kept state and reads only new files.

A shared digest is a hit, and hits are checked on their full bytes: the texts of hit
documents are reduced to smallest and largest text per digest, which must be equal. A
bitmap of the hit digests (fixed size, 1 MB) keeps other texts out of that shuffle; when
it fills up, more texts travel but the result is the same.

Null text counts as empty, and empty texts equal each other. Rows repeating an id count
as separate documents of one id. Null ids lose against any id.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.keyfilter import key_bitmap, may_hold
from touchdown.session import materialize, require_checkpoint_dir

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",   # small stores take only the disk they fill
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by ``digest``."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        digests = [hashlib.sha256((t.as_buffer().to_pybytes() if t.is_valid else b"").lower()).digest() for t in batch.column(at)]
        yield batch.set_column(at, "digest", pa.array(digests, pa.binary()))


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema).replace("`text` string", "digest binary")


def stream_state(spark: SparkSession, path: str, state_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Run the stream over all files at ``path`` not yet seen by ``state_dir``; return the state.

    Columns: ``digest``, ``keep`` (struct of id, file and row) and ``group_size``.
    """
    schema = spark.read.parquet(path).select(doc_id, text).schema
    path = path.rstrip("/")
    found = f"{path[:-1]}[{path[-1]}]"  # as a pattern, a table may be one file or a folder
    docs = spark.readStream.schema(schema).parquet(found).select(
        F.col(doc_id).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), F.col(text).alias("text"))
    state = docs.mapInArrow(_digests, _schema(docs)).groupBy("digest").agg(
        F.max(F.struct("id", "file", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    spark.createDataFrame([], state.schema).write.mode("overwrite").parquet(f"{state_dir}/changes/batch=-1")
    before = {k: spark.conf.get(k, None) for k in _STATE_STORE}
    for k, v in _STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        query = (
            state.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/stream").trigger(availableNow=True)
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={n}"))
            .start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    changes = spark.read.parquet(f"{state_dir}/changes")
    return changes.groupBy("digest").agg(F.max_by("keep", "group_size").alias("keep"), F.max("group_size").alias("group_size"))


def _with_hit_texts(bitmap: np.ndarray):
    """Digest every text again and keep the bytes of those that may be shared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            lowered = [(t.as_buffer().to_pybytes() if t.is_valid else b"").lower() for t in batch.column(at)]
            digests = [hashlib.sha256(t).digest() for t in lowered]
            keys = np.array([int.from_bytes(d[:4], "big") for d in digests], np.int64)
            hits = [t if hit else None for t, hit in zip(lowered, may_hold(bitmap, keys))]
            yield batch.set_column(at, "digest", pa.array(digests, pa.binary())).append_column("hit", pa.array(hits, pa.binary()))
    return run


def exact_copies(spark: SparkSession, path: str, state_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document at ``path``: which document of its equal texts stays.

    Columns: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Exactly one row of a
    group is kept, also where rows repeat an id. ``state_dir`` is a shared folder that holds
    the stream's state between runs; by default each run starts anew under the session's
    checkpoint folder. Raises if texts of one digest differ in any byte.
    """
    state_dir = state_dir or f"{require_checkpoint_dir(spark).rstrip('/')}/dedup-{uuid.uuid4().hex}"
    state = materialize(stream_state(spark, path, state_dir, doc_id, text))
    docs = spark.read.parquet(path).select(
        F.col(doc_id).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), F.col(text).alias("text"))
    shared = state.where("group_size > 1").select(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint").alias("key"))
    rows = materialize(docs.mapInArrow(_with_hit_texts(key_bitmap(shared, "key")), f"{_schema(docs)}, hit binary"))
    differing = rows.where("hit is not null").groupBy("digest").agg(F.min("hit").alias("low"), F.max("hit").alias("high")).where("low <> high")
    if not differing.isEmpty():
        raise RuntimeError("texts with one SHA-256 digest differ; the input changed while it was read")
    return rows.drop("hit").join(state, "digest").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        ((F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))).alias("kept"), "digest")
