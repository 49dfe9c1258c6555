"""Spark session settings and shared working folders.

Every job in this library assumes a UTC session: window bounds, day and hour
buckets are all computed on UTC wall time.
"""

from __future__ import annotations

import os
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
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compute calendar buckets in UTC; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without it gets a fresh folder of its own, registered as
    the context's checkpoint folder so later calls reuse it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-ckpt-"))
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder.

    Local folders (plain paths or ``file:`` URIs) are created here; folders on
    other file systems are created by the writers that fill them.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/eventide-runs/{job}-{uuid.uuid4().hex[:12]}"
    local = None
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
    elif ":" not in path.split("/", 1)[0]:
        local = path
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path
