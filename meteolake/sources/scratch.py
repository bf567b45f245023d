"""Shared working folders for intermediate tables.

Intermediate data must outlive any one executor, so it goes under the shared
folder the cluster names in ``spark.checkpoint.dir``, never a machine-local
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run's intermediate output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point it at the configured shared folder.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    folder on one machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-checkpoints-"))
        else:
            shared_root(spark)
    return sc.getCheckpointDir()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that its size is known to later joins."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Write options for tables of many small folders. On a local disk Hadoop starts a process for every file to set its
#: mode, and one more for its checksum file, which takes longer than the data; without checksum files half of them go.
#: Other stores are not affected.
MANY_FOLDERS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def by_folder(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` with each folder's rows in one task, and the folders dealt evenly to all cores.

    For folders that stay small, such as a station's day: the time to write them
    goes by their number, so tasks must not be merged because they hold few bytes.
    Folders of the same parent, such as a station's month, share a task: every
    task makes the parents of its folders anew, and moves them as a whole.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *(parts[:-1] or parts))
