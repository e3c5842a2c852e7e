"""Table scans over a folder of Parquet tables (one ``<name>.parquet`` each)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Stored bytes per task worth spreading an under-split scan for: the line
# tables hold short text that is parsed cell by cell, so even small
# compressed inputs carry seconds of per-row work.
SPREAD_BYTES_PER_TASK = 256 * 1024


def input_bytes(df: DataFrame) -> int:
    """Total stored size of the files a DataFrame scans (file metadata only)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def spread(df: DataFrame, max_partitions: int | None = None,
           bytes_per_task: int = SPREAD_BYTES_PER_TASK) -> DataFrame:
    """Round-robin an under-split scan over more tasks.

    A table stored as a few large row groups scans in a few tasks, and all
    per-row work up to the first shuffle would run in them.  The scan is
    spread over one task per ``bytes_per_task`` of stored data, at most the
    cluster's parallelism (or ``max_partitions``).  Tables that already
    scan in enough splits, and small tables, are returned as they are, so a
    shuffle is added only where it buys parallelism.  Filters and column
    pruning still reach the scan below it.
    """
    cap = max_partitions or df.sparkSession.sparkContext.defaultParallelism
    have = df.rdd.getNumPartitions()
    if have >= cap:
        return df
    want = min(cap, max(1, math.ceil(input_bytes(df) / bytes_per_task)))
    return df.repartition(want) if want > have else df


def read_table(spark: SparkSession, root: str, name: str, spread_out: bool = True) -> DataFrame:
    """Scan table ``name`` below ``root``; filters and projections push down."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_out else df
