"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "giftlens") -> SparkSession:
    """A session with the settings the library assumes: AQE on, UI off, UTC session zone.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so
    that a shuffle partition holds roughly 128-256 MB.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def with_short_batches(spark: SparkSession, rows: int = 500) -> SparkSession:
    """A session of its own with the settings of ``spark`` that hands Python at most ``rows`` rows at once.

    For tables whose rows hold long lists, where the usual batches would fill the executors' memory.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    usual = int(own.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(min(usual, rows) if usual > 0 else rows))
    return own


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins. Only when neither the setting nor the
    context has one is a fresh private folder created, and only in local mode;
    on a cluster this raises an error, as executors don't share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="giftlens-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name
