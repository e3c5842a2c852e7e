"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library expects: UTC clock, adaptive execution
# with skew splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per shuffle partition after adaptive coalescing; a partition
# of this size sorts and aggregates in executor memory without spilling
# much on common executor sizes.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def sizing_conf(input_bytes: int, cores: int,
                partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan settings for a run over ``input_bytes`` of input on
    ``cores`` task slots.

    The initial shuffle partition count covers the input at
    ``partition_bytes`` each (at least two waves of tasks), and adaptive
    execution coalesces the small ones and splits skewed ones, so the same
    job suits a test table and a 100 TB scan.
    """
    parts = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "driftwood", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    Jobs that must persist intermediate tables or stream progress write below
    it, so that lost executors never lose committed work.  The cluster sets it;
    the library never invents a machine-local one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() with a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one only in
    local mode when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value
    is always used as it is.  A local session without one (a laptop or a unit
    test) gets a fresh folder of its own, so jobs that persist state still
    run there.  On a cluster without the setting this raises instead of
    falling back to a machine-local folder.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise
    root = tempfile.mkdtemp(prefix="driftwood-")
    spark.sparkContext.setCheckpointDir(root)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{ensure_checkpoint_root(spark)}/driftwood/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet in a fresh folder under the shared
    checkpoint root and return the table read back.

    This cuts the lineage like a checkpoint, but computes the input only
    once and stores it columnar, so later passes (several outputs, size
    probes, range sampling) read the written files instead of re-running
    the plan, and a lost executor costs no recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
