"""Session helpers shared by jobs that need durable intermediate state."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_written: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Read from ``spark.checkpoint.dir`` first, then from the context (set by
    ``SparkContext.setCheckpointDir``).
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; fails on a cluster where none is set.

    Under a ``local`` master all tasks share the machine's disk, so a temporary folder
    serves; it is removed when Python ends.
    """
    path = checkpoint_dir(spark)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep durable state "
                "need a folder shared by every executor"
            )
        path = tempfile.mkdtemp(prefix="touchdown-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later actions.

    The result is written as a Parquet table under the shared checkpoint folder and read
    back, which cuts the lineage in one pass (a reliable RDD checkpoint would compute the
    plan twice), so a lost executor does not replay the whole plan.
    """
    spark = df.sparkSession
    target = f"{require_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(target)
    _written.append(target)
    return spark.read.parquet(target)


def drop_intermediate_tables(spark: SparkSession) -> int:
    """Delete the tables that :func:`materialize` wrote in this process; returns their number.

    Call it once the results that read them have been written or collected.
    """
    jvm = spark.sparkContext._jvm
    count = len(_written)
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return count
