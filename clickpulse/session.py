"""Session helpers: UTC time, adaptive execution and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: event times are rendered and bucketed in UTC, and adaptive
# execution re-plans joins and partition counts from the sizes it actually measures.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "clickpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs (the UI stays off)."""
    builder = (SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every job reads and writes UTC event times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    fresh folder of its own, since a machine-local folder is useless to a cluster.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(f"{root.rstrip('/')}/rdd")
        return root.rstrip("/")
    if context.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[context.applicationId]
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="clickpulse-")
    context.setCheckpointDir(os.path.join(root, "rdd"))
    _LOCAL_ROOTS[context.applicationId] = root
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
