"""The history of every component as periods of unchanged state.

An account's complete runs, in order, give a component one state each: its
status, name and type, or absence.  Only the runs at which the state changes are
kept; how long a state lasted, and over how many runs, follows from the list of
runs.  A run that arrives late can therefore split a period, join two or move
the start of one without a look at the runs around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cranklog.operators.history import EMBEDDED_ONLY, _rank_status
from cranklog.operators.normalize import embedded_occurrences
from cranklog.operators.runs import list_rank

COMPONENT = ["user_id", "component_id"]
ORDER = ["started_at", "run_id"]


def observed_states(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """(run_id, component_id, state) of every id that a run shows.

    The state holds status, name and type of the first row of the winning list, or
    of the first embedded copy of an id that no list names.
    """
    listed = landed_components.select("run_id", "id", list_rank().alias("rank"), F.col("position").alias("p"), F.lit(0).alias("o"), "name", "type")
    embedded = embedded_occurrences(landed_bikes).select(
        "run_id", "id", F.lit(EMBEDDED_ONLY).alias("rank"), F.col("bike_position").alias("p"), F.col("ordinal").alias("o"), "name", "type"
    )
    first = F.min_by(F.struct(_rank_status().alias("status"), "name", "type"), F.struct("rank", "p", "o"))
    return listed.union(embedded).where(F.col("id").isNotNull()).groupBy("run_id", F.col("id").alias("component_id")).agg(first.alias("state"))


def changed_starts(starts: DataFrame, log: DataFrame, fresh: DataFrame, states: DataFrame) -> DataFrame:
    """Apply new runs to the stored changes of state.

    ``starts`` (user_id, component_id, started_at, run_id, state) has the runs at
    which a component's state changed, ``log`` (user_id, started_at, run_id) the
    runs applied before and ``fresh`` the new ones, whose ``states`` are given.
    Returns all starts of every component of which any start comes or goes.
    """
    absent = F.struct(F.lit("absent").alias("status"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("type"))
    none = F.lit(None).cast(states.schema["state"].dataType)
    users = fresh.select("user_id").distinct()
    stored = starts.join(users, "user_id", "left_semi")
    runs = log.join(users, "user_id", "left_semi").withColumn("new", F.lit(False)).union(fresh.select(*log.columns).withColumn("new", F.lit(True)))
    order = Window.partitionBy("user_id").orderBy(*ORDER)
    # After a new run an old one may have to take up the former state again.
    runs = runs.withColumn("resumes", ~F.col("new") & F.coalesce(F.lag("new").over(order), F.lit(False))).where("new OR resumes")

    seen = states.join(fresh, "run_id").select(*COMPONENT, *ORDER, "state")
    members = stored.select(COMPONENT).union(seen.select(COMPONENT)).distinct()
    asked = members.join(runs, "user_id").select(
        *COMPONENT, *ORDER, none.alias("stored"), F.when(F.col("new"), absent).alias("missing"), none.alias("seen")
    )
    points = asked.union(stored.select(*COMPONENT, *ORDER, F.col("state"), none, none)).union(seen.select(*COMPONENT, *ORDER, none, none, F.col("state")))
    points = points.groupBy(*COMPONENT, *ORDER).agg(*(F.max(c).alias(c) for c in ("stored", "missing", "seen")))

    history = Window.partitionBy(*COMPONENT).orderBy(*ORDER)
    before = F.last("stored", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    points = points.withColumn("state", F.coalesce("seen", "missing", before, absent))
    points = points.withColumn("starts", ~F.col("state").eqNullSafe(F.coalesce(F.lag("state").over(history), absent)))
    altered = F.max(F.col("starts") != F.col("stored").isNotNull()).over(Window.partitionBy(*COMPONENT))
    return points.withColumn("altered", altered).where("altered AND starts").select(*COMPONENT, *ORDER, "state")


def component_versions(starts: DataFrame, log: DataFrame) -> DataFrame:
    """One row per component and period of unchanged state."""
    order = Window.partitionBy("user_id").orderBy(*ORDER)
    runs = log.select("user_id", "run_id", F.row_number().over(order).alias("n"), F.count("*").over(Window.partitionBy("user_id")).alias("total"))
    history = Window.partitionBy(*COMPONENT).orderBy("n")
    rows = starts.join(runs, ["user_id", "run_id"])
    return rows.select(
        *COMPONENT, F.row_number().over(history).alias("version"), "run_id", "state.status", "state.name", "state.type",
        F.col("started_at").alias("valid_from"), F.lead("started_at").over(history).alias("valid_to"),
        (F.coalesce(F.lead("n").over(history), F.col("total") + 1) - F.col("n")).cast("long").alias("runs"),
    )
