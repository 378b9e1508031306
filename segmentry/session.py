"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session option naming the folder where jobs that have a "save" step write.
OUTPUT_DIR_CONF = "spark.segmentry.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "segmentry", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster the session usually exists already; jobs take it as an
    argument and never create one themselves.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Per-device sets are compact in bytes but expand after their join;
        # a small floor keeps such stages from collapsing into one task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128KB")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage write there. The folder comes from the session
    (``spark.checkpoint.dir``); a caller that has none (a local test) must
    set it before running such a job.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is reachable by every task.
        path = _local_scratch()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path


_LOCAL_SCRATCH: list[str] = []


def _local_scratch() -> str:
    if not _LOCAL_SCRATCH:
        _LOCAL_SCRATCH.append(tempfile.mkdtemp(prefix="segmentry-"))
    return _LOCAL_SCRATCH[0]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context and return it."""
    path = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def output_dir(spark: SparkSession) -> str | None:
    """Folder for saved segments and reports, or None when saving is off."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    return value or None


def output_target(spark: SparkSession, name: str) -> str:
    """``<output dir>/<name>``, or a fresh shared folder when the session names no output dir."""
    base = output_dir(spark)
    return new_work_dir(spark, name) if base is None else f"{base.rstrip('/')}/{name}"
