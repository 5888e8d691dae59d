"""Session helpers: a tuned local session for tests and tools, and the
shared folders a job writes to (outputs, checkpoints)."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tessera.output.dir"


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster's shared `spark.checkpoint.dir` is used when set.  Only when
    nothing is configured is a folder under the warehouse directory (which is
    shared storage on a cluster) registered, so iterative jobs can always cut
    their lineage with a reliable checkpoint.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(_warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    `spark.tessera.output.dir` wins; otherwise the warehouse directory.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    root = configured or _warehouse_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def output_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)
