"""Session set-up and the shared working folder used for archives and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, adaptive execution and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gridledger",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Up to this many keys, a lookup names each of them in its filter, and Parquet tests each against its Bloom filters.
LISTED_KEYS = 256


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results and running times depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", str(LISTED_KEYS))
    # A job's events reach their aggregation sorted by job: without this, Spark hashes and then sorts them again.
    spark.conf.set("spark.sql.execution.replaceHashWithSortAgg", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (a shared file system path). Only a local-mode
    session without the setting gets a fresh folder of its own, which is then registered
    as the checkpoint folder so that later calls agree.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.removeprefix("file:")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running archive jobs")
    folder = tempfile.mkdtemp(prefix="gridledger-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path
