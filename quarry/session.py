"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Times are interpreted in UTC and ANSI mode stays on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and jobs that must store an intermediate
    table write it there. When the setting is missing, a folder in the warehouse is used,
    which executors share too.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = path_join(spark.conf.get("spark.sql.warehouse.dir"), "quarry-checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one intermediate table."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def path_join(base: str, *parts: str) -> str:
    """Join path pieces with '/', which works for local paths and URIs alike."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
