"""Jobs over the raw response feed: parse, quarantine and merge into launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.session import materialize
from touchdown.sources import feed as feed_src
from touchdown.sources.tables import read_table

MERGED_COLUMNS = (*feed_src.VERSION_COLUMNS, "version_at", "source")


def launch_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed launch rows, one per object in the 200 responses of the feed."""
    return feed_src.parse_feed(read_table(spark, root, "launch_feed"))


def launch_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected response or object with its reason."""
    return feed_src.quarantine(read_table(spark, root, "launch_feed"))


def merge_feed(launches: DataFrame, feed: DataFrame) -> DataFrame:
    """Current launch table after applying every valid feed version.

    Keeps ``response_id`` and ``doc_idx`` of the winning version so that a
    stored result merges with the same feed again to itself.
    """
    versions = feed_src.snapshot_versions(launches).unionByName(feed_src.feed_versions(feed))
    return feed_src.newest_versions(versions)


def launch_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Launch snapshots upserted with valid feed versions, newest winning."""
    launches = read_table(spark, root, "launches")
    feed = read_table(spark, root, "launch_feed")
    return merge_feed(launches, feed).select(*MERGED_COLUMNS)


def _stored_as_versions(table: DataFrame) -> DataFrame:
    return table.select(*feed_src.VERSION_COLUMNS, "version_at", "source", "response_id", "doc_idx")


def upsert_feed(spark: SparkSession, table_path: str, feed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge ``feed`` into the launch table stored at ``table_path`` and write it back.

    Without a stored table, ``initial`` launch snapshots seed it. Merging is
    deterministic and the stored rows keep their version keys, so running
    the same feed again leaves the table unchanged. The new table is
    checkpointed before it replaces the old one.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    if exists or initial is None:
        current = _stored_as_versions(spark.read.parquet(table_path))
    else:
        current = feed_src.snapshot_versions(initial)
    versions = current.unionByName(feed_src.feed_versions(feed))
    merged = materialize(feed_src.newest_versions(versions))
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def launch_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final launch table after streaming the whole feed into the snapshots.

    State, quarantine and stream progress live in a new folder under the
    shared checkpoint folder.
    """
    import uuid

    from touchdown.session import require_checkpoint_dir
    from touchdown.sources.tables import table_path
    from touchdown.streaming import feed_stream

    base = f"{require_checkpoint_dir(spark).rstrip('/')}/launch_feed_stream/{uuid.uuid4().hex}"
    q = feed_stream.start_feed_stream(
        spark,
        feed_stream.file_glob(table_path(root, "launch_feed")),
        read_table(spark, root, "launches"),
        state_root=f"{base}/table",
        checkpoint_location=f"{base}/progress",
        quarantine_root=f"{base}/quarantine",
    )
    q.awaitTermination()
    return feed_stream.final_table(spark, f"{base}/table")


def write_quarantine(feed: DataFrame, path: str) -> None:
    """Write the rejections of ``feed`` as a Parquet table."""
    feed_src.quarantine(feed).write.mode("overwrite").parquet(path)


def count_by_reason(q: DataFrame) -> DataFrame:
    return q.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
