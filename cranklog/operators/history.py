"""Run-to-run history: statuses, transitions, change feeds and usage growth.

An account's complete runs are ordered by started_at, ties by run_id.
Windows run over runs (one row per run) or over one component's or bike's
own runs, never over all list rows of an account, so a large fleet account
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cranklog.functions import instant
from cranklog.functions.timestamps import days_between
from cranklog.operators.runs import list_rank, run_order, winning_rows

#: Any list that names an id counts before its being embedded in a bike.
EMBEDDED_ONLY = 4


def _rank_status():
    return (
        F.when(F.col("rank") == 0, F.lit("not_installed"))
        .when(F.col("rank") == 1, F.lit("installed"))
        .when(F.col("rank") == 2, F.lit("retired"))
        .when(F.col("rank") == EMBEDDED_ONLY, F.lit("installed"))
    )


def run_statuses(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """(run_id, id, status) of every id present in a run: its winning list, or
    'installed' when it is only embedded in a bike."""
    lists = landed_components.select("run_id", "id", list_rank().alias("rank"))
    emb = landed_bikes.select("run_id", F.explode("components.id").alias("id"), F.lit(EMBEDDED_ONLY).alias("rank"))
    best = lists.unionByName(emb).groupBy("run_id", "id").agg(F.min("rank").alias("rank"))
    return best.select("run_id", "id", _rank_status().alias("status"))


def run_pairs(complete: DataFrame) -> DataFrame:
    """(run_id, previous_run_id, user_id) for consecutive complete runs of an account."""
    return run_order(complete).where(F.col("previous_run_id").isNotNull()).select("run_id", "previous_run_id", "user_id")


def _paired(statuses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per consecutive pair and id present in either run: from and to status,
    'absent' where the id is missing."""
    before = statuses.join(pairs.withColumnRenamed("run_id", "later").withColumnRenamed("previous_run_id", "run_id"), "run_id").select(
        "later", F.col("run_id").alias("previous_run_id"), "id", F.col("status").alias("from_status")
    )
    after = statuses.join(pairs, "run_id").select(
        F.col("run_id").alias("later"), "previous_run_id", "id", F.col("status").alias("to_status")
    )
    j = before.join(after, ["later", "previous_run_id", "id"], "full_outer")
    return j.select(
        F.col("later").alias("run_id"),
        "previous_run_id",
        "id",
        F.coalesce("from_status", F.lit("absent")).alias("from_status"),
        F.coalesce("to_status", F.lit("absent")).alias("to_status"),
    )


def status_transitions(statuses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) changes between consecutive runs."""
    p = _paired(statuses, pairs).where(F.col("from_status") != F.col("to_status"))
    return p.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def run_changes(statuses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ids that appeared ('added') or disappeared ('dropped') between runs."""
    p = _paired(statuses, pairs)
    added = p.where((F.col("from_status") == "absent") & (F.col("to_status") != "absent"))
    dropped = p.where((F.col("from_status") != "absent") & (F.col("to_status") == "absent"))
    return added.select("run_id", "previous_run_id", F.col("id").alias("component_id"), F.lit("added").alias("change")).unionByName(
        dropped.select("run_id", "previous_run_id", F.col("id").alias("component_id"), F.lit("dropped").alias("change"))
    )


def retirement_events(statuses: DataFrame, pairs: DataFrame, landed_components: DataFrame) -> DataFrame:
    """The run in which each component is first seen retired after another
    status (absent included), with that previous status."""
    p = _paired(statuses, pairs).where((F.col("to_status") == "retired") & (F.col("from_status") != "retired"))
    retired_rows = winning_rows(
        landed_components.where(F.col("list") == "retired").select("run_id", "id", "list", "position", "user_id", "type", "retired_at"),
        ["run_id", "id"],
    )
    j = p.join(retired_rows, ["run_id", "id"])
    return j.select(
        "run_id",
        F.col("id").alias("component_id"),
        "user_id",
        F.col("from_status").alias("previous_status"),
        "type",
        instant("retired_at").alias("retired"),
    )


def usage_regression(landed_components: DataFrame, complete: DataFrame) -> DataFrame:
    """Consecutive runs of a component where its reported distance went down."""
    rows = winning_rows(landed_components.select("run_id", "id", "list", "position", F.col("usage.distance").alias("distance")), ["run_id", "id"])
    rows = rows.join(complete.select("run_id", "started_at"), "run_id")
    w = Window.partitionBy("id").orderBy("started_at", "run_id")
    lagged = rows.select(
        "id", "run_id", "distance", F.lag("run_id").over(w).alias("previous_run_id"), F.lag("distance").over(w).alias("previous_distance")
    )
    hit = lagged.where(
        F.col("previous_run_id").isNotNull() & F.col("distance").isNotNull() & F.col("previous_distance").isNotNull() & (F.col("distance") < F.col("previous_distance"))
    )
    return hit.select(F.col("id").alias("component_id"), "run_id", "previous_run_id", "distance", "previous_distance")


def bike_usage_growth(landed_bikes: DataFrame, complete: DataFrame) -> DataFrame:
    """Rides and km each bike gained between consecutive runs listing it."""
    first = landed_bikes.groupBy("run_id", "id").agg(F.min_by(F.col("usage"), F.col("position")).alias("u"))
    rows = first.join(complete.select("run_id", "started_at"), "run_id")
    w = Window.partitionBy("id").orderBy("started_at", "run_id")
    lagged = rows.select(
        "id",
        "run_id",
        "started_at",
        F.col("u.rides").alias("rides"),
        F.col("u.distance").alias("distance"),
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("started_at").over(w).alias("previous_started_at"),
        F.lag(F.col("u.rides")).over(w).alias("previous_rides"),
        F.lag(F.col("u.distance")).over(w).alias("previous_distance"),
    )
    return lagged.where(F.col("previous_run_id").isNotNull()).select(
        F.col("id").alias("bike_id"),
        "run_id",
        "previous_run_id",
        days_between("started_at", "previous_started_at").alias("days"),
        (F.col("rides") - F.col("previous_rides")).alias("rides_delta"),
        ((F.col("distance") - F.col("previous_distance")) / 1000.0).alias("distance_km_delta"),
    )


def history_rows(landed_components: DataFrame, complete: DataFrame) -> DataFrame:
    """Per (run_id, id): the run's winning row as a history candidate."""
    rows = winning_rows(
        landed_components.select("run_id", "id", "list", "position", "user_id", "name", "type", F.col("usage.distance").alias("distance")),
        ["run_id", "id"],
    )
    return rows.join(complete.select("run_id", "started_at"), "run_id").select(
        F.col("id").alias("component_id"),
        "user_id",
        "run_id",
        F.col("list").alias("status"),
        "name",
        "type",
        "distance",
        "started_at",
    )


HISTORY_FIELDS = ["user_id", "run_id", "status", "name", "type", "distance", "started_at"]


def merge_history(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of history candidates into the current-state table.

    The state of an id comes from its latest run by (started_at, run_id);
    first_seen keeps the earliest started_at and runs_listed adds the runs of
    the batch.  The caller passes only runs not applied before, so applying a
    run twice changes nothing, and the latest-run rule makes the result
    independent of arrival order.
    """
    fresh = batch.groupBy("component_id").agg(
        F.max_by(F.struct(*HISTORY_FIELDS), F.struct("started_at", "run_id")).alias("s"),
        F.min("started_at").alias("first_seen"),
        F.count_distinct("run_id").alias("runs_listed"),
    )
    if state is None:
        return fresh
    both = state.unionByName(fresh)
    return both.groupBy("component_id").agg(
        F.max_by(F.col("s"), F.struct(F.col("s.started_at"), F.col("s.run_id"))).alias("s"),
        F.min("first_seen").alias("first_seen"),
        F.sum("runs_listed").alias("runs_listed"),
    )


def history_view(state: DataFrame) -> DataFrame:
    """The published columns of the current-state table."""
    return state.select(
        "component_id",
        "s.user_id",
        "s.run_id",
        "s.status",
        "s.name",
        "s.type",
        "s.distance",
        "first_seen",
        F.col("runs_listed").cast("long").alias("runs_listed"),
    )
