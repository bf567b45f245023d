"""Input tables by folder, and working tables that survive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meteolake.sources.scratch import ensure_checkpoint_dir, work_dir

#: A side is broadcast only when a count of its rows has shown at most this many.
BROADCAST_ROWS = 200_000
#: Rows in a row group where each row is a block of documents, some megabytes.
BLOCK_ROWS = 8


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the written table.

    Later reads start from the files, whichever executors are left, and Spark
    knows their size when it plans joins. A task holds a whole row group when it
    writes or reads one: ``group_rows`` bounds it for rows of megabytes, of which
    a group would otherwise have at least a hundred.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, name)
    # Snappy would hold buffers as large as a block of documents outside the heap.
    writer = df.write.option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for a stored, narrow table of at most ``max_rows`` rows; larger ones get none."""
    return F.broadcast(df) if df.count() <= max_rows else df
