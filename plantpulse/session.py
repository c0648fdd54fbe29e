"""Spark session settings and the shared work folder.

All times in the maintenance store are UTC wall times, so every job runs with a
UTC session time zone. Jobs that write tables (outboxes, quarantines, fitted
statistics, stream checkpoints) place them under the folder named by
``spark.checkpoint.dir``; on a cluster that must be a shared file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, adaptive execution with skew
# splitting, and Arrow for the few pandas kernels.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

BATCH_BYTES = "8388608b"  # bytes of a batch that Spark hands to a Python function


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "plantpulse",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the maintenance jobs."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(JOB_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.sql.ansi.enabled": "true",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; calendar dates and months depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches that Python functions receive small, so that long arrays and texts do not fill a worker's memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key) != BATCH_BYTES:
        spark.conf.set(key, BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary
    folder, which is then registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plantpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, job, uuid.uuid4().hex[:12])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Pandas UDFs and grouped-map functions refer to the package's kernels; the
    package is zipped once per Spark application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="plantpulse-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
