"""Session helpers: building a session and finding shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the library expects.

    UTC session time, AQE with skew-join splitting, streaming state on disk, and
    the web UI off.  On a cluster pass the cluster's master and leave the rest
    to spark-defaults; its shuffle partition count holds unless one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The session's setting always wins.  Only a local-mode session without the
    setting gets a fresh folder of its own, because there the driver's disk is
    the only disk; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's written tables, under ``ledgerlens.output.dir``.

    Defaults to a sub-folder of the checkpoint folder, which is shared by the
    cluster.  Each call returns a fresh path so runs never collide.
    """
    base = spark.conf.get("ledgerlens.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/ledgerlens-output"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
