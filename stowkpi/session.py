"""Spark session settings and the shared work folder.

All operators assume the session time zone is UTC: day, week and month
boundaries of instants are UTC unless an operator converts to a local zone
explicitly.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stowkpi",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


UTC_ZONES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every day, week and month boundary
    of the library assumes; a session already on UTC is left as it is."""
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_ZONES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one
    already set on the context). Only a local-mode session without one gets
    a fresh private folder, since there is no cluster to share it with.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stowkpi-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never used path under the shared folder for one job run."""
    return f"{checkpoint_dir(spark)}/stowkpi-{label}-{uuid.uuid4().hex[:12]}"
