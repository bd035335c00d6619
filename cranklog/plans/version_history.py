"""Store the history of components, and bring it up to date with new runs.

Each update writes one version folder with the runs it applied and the changes
of state of those components whose history they alter.  Readers take every
component from its newest version, so nothing else is written again.  A version
counts once its marker is there: an update that stopped half-way is not seen,
and its runs are applied by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cranklog.operators import versions
from cranklog.plans import storage

LOG = "user_id string, started_at timestamp, run_id long"
STARTS = f"user_id string, component_id string, {LOG.split(', ', 1)[1]}, state struct<status: string, name: string, type: string>"


def applied_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs that the stored history covers."""
    return storage.read_parts(spark, root, "runs", LOG).drop("v")


def stored_starts(spark: SparkSession, root: str) -> DataFrame:
    """Changes of state, each component's as its newest version has them."""
    newest = F.max("v").over(Window.partitionBy(*versions.COMPONENT))
    return storage.read_parts(spark, root, "starts", STARTS).withColumn("newest", newest).where("v = newest").drop("v", "newest")


def apply_runs(spark: SparkSession, root: str, complete: DataFrame, states: DataFrame) -> None:
    """Bring the history up to date with complete runs; those applied before are
    skipped.  ``states`` are those of ``versions.observed_states``."""
    log = applied_runs(spark, root)
    fresh = complete.select("user_id", "started_at", "run_id").join(log, "run_id", "left_anti").select("user_id", "started_at", "run_id")
    fresh = fresh.checkpoint(eager=True)
    if fresh.isEmpty():
        return
    states = states.join(fresh.select("run_id"), "run_id", "left_semi")
    path = f"{root}/v={storage.next_version(spark, root)}"
    versions.changed_starts(stored_starts(spark, root), log, fresh, states).write.parquet(f"{path}/starts")
    fresh.write.parquet(f"{path}/runs")
    storage.mark_complete(spark, path)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history of every component, one row per period of unchanged state."""
    return versions.component_versions(stored_starts(spark, root), applied_runs(spark, root))
