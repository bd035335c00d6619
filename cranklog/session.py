"""Session settings and shared storage locations.

Jobs run in UTC, with adaptive execution on.  Iterative jobs cut their
lineage with reliable checkpoints, and jobs that publish tables or run
streams write below the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage.  Only a local session with no such folder
gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.cranklog.warehouse"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cranklog") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time, AQE, groupings
    that are dealt out by all of their keys, so that the rows of one large run
    spread over many tasks, and JSON objects in which the last value of a repeated
    key counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.requireAllClusterKeysForDistribution", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    A local session without either gets a new temporary folder; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cranklog-ckpt-"))
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published tables and stream state.

    ``spark.cranklog.warehouse`` when set, else a folder beside the
    checkpoints.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cranklog-warehouse"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the warehouse for one run of a job."""
    return f"{warehouse_dir(spark)}/{name}-{uuid.uuid4().hex}"
