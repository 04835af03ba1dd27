"""Apply the response feed to the launch table as a restartable stream.

The state is keyed by launch. Each micro-batch is reduced to the newest valid version of every launch it
mentions and written as one folder, ``<state>/epoch=<n>``; other launches are not touched, so the work
of a batch follows the batch, not the table. The launch table is the newest version of each launch over all
complete epochs, by the same rule as the batch merge (ties go to feed over snapshot, then the larger
response id, then the larger position in a page). If the stream stops in mid-batch and restarts, Spark
replays that epoch from its checkpoint and rewrites the same folder, so no row is lost or applied twice.
Rejected responses of a batch go to ``<quarantine>/epoch=<n>``.

Reading the table costs more with every epoch. :func:`compact` folds them into the seed of a new state
folder, with which the stream can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchdown.sources import feed as feed_src

FEED_SCHEMA = (
    "response_id bigint, received_at timestamp, endpoint string, status_code int, "
    "content_type string, body string"
)
SEED_EPOCH = -1


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``; file stream sources watch globs or folders."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def complete_epochs(spark: SparkSession, state_root: str) -> list[int]:
    """Epoch numbers whose table folder was written completely."""
    jvm, root, fs = _fs(spark, state_root)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _epoch_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/epoch={n}"


def read_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The launch table over all complete epochs, with the columns that order versions."""
    epochs = complete_epochs(spark, state_root)
    if not epochs:
        return None
    return feed_src.newest_versions(spark.read.parquet(*[_epoch_path(state_root, n) for n in epochs]))


def seed_state(spark: SparkSession, state_root: str, launches: DataFrame) -> None:
    """Write the initial table from launch snapshots unless a state exists."""
    if complete_epochs(spark, state_root):
        return
    seed = feed_src.newest_versions(feed_src.snapshot_versions(launches))
    seed.write.mode("overwrite").parquet(_epoch_path(state_root, SEED_EPOCH))


def compact(spark: SparkSession, state_root: str, new_root: str) -> None:
    """Write the current table as the seed of a state in ``new_root``, which must hold none.

    Start the stream again with ``new_root`` and the old checkpoint location. The old state stays.
    """
    if complete_epochs(spark, new_root):
        raise ValueError(f"{new_root} already holds a launch table")
    read_state(spark, state_root).write.mode("overwrite").parquet(_epoch_path(new_root, SEED_EPOCH))


def _apply_batch(state_root: str, quarantine_root: str | None):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if quarantine_root:
                feed_src.quarantine(batch).write.mode("overwrite").parquet(_epoch_path(quarantine_root, epoch_id))
            feed_src.newest_versions(feed_src.feed_versions(batch)).write.mode("overwrite").parquet(_epoch_path(state_root, epoch_id))
        finally:
            batch.unpersist()

    return apply


def start_feed_stream(
    spark: SparkSession,
    feed_path: str,
    launches: DataFrame,
    state_root: str,
    checkpoint_location: str,
    quarantine_root: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the feed files at ``feed_path`` into ``state_root``."""
    seed_state(spark, state_root, launches)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_path)
    writer = (
        stream.writeStream.foreachBatch(_apply_batch(state_root, quarantine_root))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def final_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The launch table after all complete epochs."""
    state = read_state(spark, state_root)
    if state is None:
        raise RuntimeError(f"no launch table under {state_root}")
    return state.select(*feed_src.VERSION_COLUMNS, "version_at", "source")
