"""Download runs: completeness, landed copies and the list precedence.

A run fetched four lists for one account.  It is complete when every list
request returned HTTP 200.  Rows can land twice as exact copies; one copy per
(run_id, position) for bikes, or (run_id, list, position) for components, is
kept.  When one id occurs in several lists of a run, not installed beats
installed beats retired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUS_COLUMNS = ["bikes_status", "retired_status", "not_installed_status", "installed_status"]


def is_complete() -> Column:
    """True when all four list requests of a run returned 200 (NULL is not 200)."""
    cond = F.lit(True)
    for c in STATUS_COLUMNS:
        cond = cond & F.coalesce(F.col(c) == 200, F.lit(False))
    return cond


def complete_runs(fetch_runs: DataFrame) -> DataFrame:
    """run_id, user_id, started_at of every complete run."""
    return fetch_runs.where(is_complete()).select("run_id", "user_id", "started_at")


def landed_bikes(bike_records: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Bike list rows of complete runs, one copy per (run_id, position)."""
    runs = complete_runs(fetch_runs).select("run_id")
    return bike_records.join(runs, "run_id", "left_semi").dropDuplicates(["run_id", "position"])


def landed_components(component_records: DataFrame, fetch_runs: DataFrame | None = None) -> DataFrame:
    """Component list rows, one copy per (run_id, list, position); only those
    of complete runs when ``fetch_runs`` is given."""
    rows = component_records
    if fetch_runs is not None:
        rows = rows.join(complete_runs(fetch_runs).select("run_id"), "run_id", "left_semi")
    return rows.dropDuplicates(["run_id", "list", "position"])


def list_rank(c: str = "list") -> Column:
    """Precedence of a list, smaller wins: not_installed, installed, retired."""
    return (
        F.when(F.col(c) == "not_installed", F.lit(0))
        .when(F.col(c) == "installed", F.lit(1))
        .when(F.col(c) == "retired", F.lit(2))
        .otherwise(F.lit(3))
    )


def winning_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the component row of the winning list with the lowest
    position.  Aggregates with ``min_by`` so the choice is combined map-side."""
    payload = [c for c in rows.columns if c not in keys]
    order = F.struct(list_rank().alias("rank"), F.col("position").alias("position"))
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*payload), order).alias("w"))
    return picked.select(*keys, "w.*")


def run_order(runs: DataFrame, partition: str = "user_id") -> DataFrame:
    """Adds ``previous_run_id`` and ``previous_started_at``: the run before each
    run of the same account, by started_at then run_id.  One row per run, so
    the window holds runs, not list rows."""
    w = Window.partitionBy(partition).orderBy("started_at", "run_id")
    return runs.withColumn("previous_run_id", F.lag("run_id").over(w)).withColumn(
        "previous_started_at", F.lag("started_at").over(w)
    )
