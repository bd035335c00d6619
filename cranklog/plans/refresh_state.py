"""Write the stored detail state after a refresh as a new version.

The plan (one action per listed component of each account's latest complete
run) and the paired payloads decide which components are replaced; the new
state keeps every other file.  It is written as the next numbered version
under the state root, and only a complete version is ever read, so a stopped
refresh leaves the previous state in force and a rerun over the same input
writes the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cranklog.operators import refresh
from cranklog.plans import storage

LISTING = ["file_name", "component_id", "retired", "source", "run_id"]


def refresh_state(spark: SparkSession, state_root: str, stored: DataFrame, plan: DataFrame, pairs: DataFrame) -> DataFrame:
    """Apply the refresh, write the new version and return its listing."""
    new_state = refresh.apply_refresh(stored, plan, pairs)
    path = storage.write_version(new_state, state_root)
    return spark.read.parquet(path).select(*LISTING)


def current_detail_files(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The newest complete stored state as ``detail_files`` rows, if any."""
    path = storage.latest_version(spark, state_root)
    if path is None:
        return None
    return spark.read.parquet(path).select("file_name", "stored_at", "body")
