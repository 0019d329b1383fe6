"""Session settings and small planning helpers shared by all modules."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

def build_session(master: str = "local[*]", app: str = "forecourt",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Timestamps are wall-clock (``timestamp_ntz``); the session zone is pinned to
    UTC so that ``timestamp`` columns such as the synthetic ``now`` never shift.
    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(input_bytes: int, total_cores: int,
                     shuffled_share: float = 0.25) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of raw sales.

    The largest shuffle carries the few columns that a rollup needs, about
    ``shuffled_share`` of the input; each of its partitions gets 1 GB, and there are
    never fewer than two for each core.  Large scan splits keep the number of
    shuffle blocks (scan tasks times partitions) in bounds; adaptive execution
    merges the partitions of smaller shuffles.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes * shuffled_share) // 1024 ** 3))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(1024 ** 3, max(128 * 1024 ** 2, input_bytes // (20 * total_cores)))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 ** 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and staging writes.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system every
    executor and the driver can reach), and a session without one is an
    error.  Only a local-mode session without one gets a temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; a folder on one "
                               "machine is not reachable from the executors")
        configured = os.path.join(os.environ.get("TMPDIR", "/tmp"),
                                  f"forecourt-checkpoints-{uuid.uuid4().hex[:8]}")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"
