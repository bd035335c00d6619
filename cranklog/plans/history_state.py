"""Keep one current-state row per component, upserted as runs arrive.

All runs that have landed since are applied together: their winning rows are
merged into the previous version of the state, and the next version is written
together with the log of applied runs.  Runs already in the log are skipped, so
applying a run twice changes nothing.  The state of an id is
that of its latest run by (started_at, run_id), so the order in which runs
arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cranklog.operators import history
from cranklog.plans import storage


def apply_runs(spark: SparkSession, state_root: str, candidates: DataFrame) -> str:
    """Merge the history candidates of runs not applied before into the
    newest state version and write the next one; returns its path."""
    current = storage.latest_version(spark, state_root)
    state = log = None
    if current is not None:
        state = spark.read.parquet(f"{current}/state")
        log = spark.read.parquet(f"{current}/runs")
        candidates = candidates.join(log, "run_id", "left_anti")
    merged = history.merge_history(state, candidates)
    runs = candidates.select("run_id").distinct()
    if log is not None:
        runs = log.unionByName(runs).distinct()
    path = f"{state_root}/v={storage.next_version(spark, state_root)}"
    merged.write.mode("errorifexists").parquet(f"{path}/state")
    runs.write.mode("errorifexists").parquet(f"{path}/runs")
    storage.mark_complete(spark, path)
    return path


def read_history(spark: SparkSession, state_root: str) -> DataFrame:
    """The published columns of the newest history version."""
    current = storage.latest_version(spark, state_root)
    return history.history_view(spark.read.parquet(f"{current}/state"))
