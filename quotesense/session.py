"""Session helpers: UTC time, a shared working folder, and a session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def create_session(app: str = "quotesense", master: str | None = None,
                   shuffle_partitions: int | None = None, advisory_partition_bytes: str = "128m",
                   max_partition_bytes: str | None = None) -> SparkSession:
    """Build a session with the settings every job here assumes.

    Time is UTC throughout: calendar dates, hours and minutes are UTC buckets.
    Adaptive query execution coalesces small shuffles towards
    ``advisory_partition_bytes`` and splits skewed join partitions at run
    time.  On a large cluster set ``shuffle_partitions`` to a few times the
    total executor cores (AQE merges the small ones) and keep
    ``max_partition_bytes`` (scan split size) at 128-256 MB so every task's
    input fits in executor memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
               .config("spark.ui.enabled", "false"))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make UTC the session time zone, so dates and buckets are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the setting must be given.
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured.rstrip("/")
    root = sc.getCheckpointDir()
    if not root and configured:
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="quotesense-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quotesense/{name}/{uuid.uuid4().hex}"
