"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC business time, adaptive execution for skewed
# keys (one item or customer may carry a large share of rows), and Arrow batches
# for the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "larder",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required, because stream checkpoints, lineage cuts
    and snapshots must survive the loss of any executor.  A local session without
    the setting gets a fresh private folder, which is what tests use.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running larder jobs")
    folder = tempfile.mkdtemp(prefix="larder-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex])


def stored(table: DataFrame, *parts: str) -> DataFrame:
    """The table as files in a new work folder: worked out once, and of known size in later joins."""
    path = work_dir(table.sparkSession, *parts)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
