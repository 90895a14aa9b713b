"""Spark session settings and the shared work folder.

The engine is a set of lazy DataFrame plans, so the only session-level
choices are the ones that shape shuffles:

* Adaptive query execution re-plans at run time: it coalesces small shuffle
  partitions, splits skewed join partitions and turns a sort-merge join into a
  broadcast join when the measured side is small. Explicit broadcasts are
  used only for tables whose size is bounded by construction.
* Joins keep Spark's default of co-partitioning on all join keys, so a join
  never reuses a coarser partitioning (for example by seller alone, which
  would put a seller holding a third of the rows into one task).
* The session time zone is UTC so that stored ``TIMESTAMP`` values and
  ``TIMESTAMP_NTZ`` load times never shift.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "adoptima",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` so that one partition of the largest shuffle
    (sales rows keyed by product) stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged tables and run folders.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset, the
    folder under ``spark.sql.warehouse.dir`` is used. That folder is local by
    default, which other machines cannot see, so on a cluster a local one is
    refused.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint if checkpoint else None
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local = warehouse.startswith(("file:", "/"))
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse.rstrip("/") + "/adoptima_work"
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the workspace, for one run's output."""
    base = "/".join([workspace_dir(spark), *parts])
    return f"{base}/{uuid.uuid4().hex}"
