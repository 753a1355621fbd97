"""Session settings the jobs rely on and the shared work folder they use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and parse wall-clock times in UTC.

    Window keys and log lines are rendered in the session time zone, so the
    jobs pin it to UTC to make their output independent of where they run.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def accept_duplicate_json_keys(spark: SparkSession) -> None:
    """Parse JSON objects with repeated keys as standard readers do: the last value wins.

    Spark otherwise treats such objects as unparsable. The flag is fixed when
    an expression is analysed, so it is set before JSON columns are built.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Streaming checkpoints, sinks written by the packaged jobs and lineage
    cuts all live under this folder, which on a cluster must be visible to
    every executor (HDFS, S3, a shared mount).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session: its own disk is shared by every executor thread.
        root = tempfile.mkdtemp(prefix="chatpulse-")
        sc.setCheckpointDir(f"{root}/rdd")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job under the shared root."""
    return f"{checkpoint_root(spark)}/chatpulse/{name}-{uuid.uuid4().hex[:12]}"
