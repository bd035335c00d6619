"""When components were on bikes, and how far they were ridden there.

Installations form a graph that changes over time: a tire sits on a wheel from
one instant to another, the wheel on one bike and later on the next.  A component
is on a bike for as long as some chain of installations leads there, all of them
in force together.  Periods are handed down from the bikes: whatever sits on a
component shares its periods while both installations last.  Each pass hands
down only periods that are new or have grown, so loops among components end by
themselves, and there are as many passes as the longest chain has components.

Times are microseconds while periods are worked out; ENDLESS stands for no end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cranklog.functions import instant
from cranklog.session import checkpoint_dir

ENDLESS = (1 << 63) - 1
PERIOD = ["component_id", "bike_id", "start", "end"]


def in_force(installations: DataFrame) -> DataFrame:
    """Installations with the time they were in force: from added until removed,
    or without end.  Those with unreadable times, and those removed before they
    began, never were."""
    end = F.when(F.col("removed_at").isNull(), F.lit(ENDLESS)).otherwise(F.unix_micros(instant("removed_at")))
    rows = installations.where(F.col("component_id").isNotNull()).select(
        "component_id", "target_type", "target_id", "bike_id", F.unix_micros(instant("added_at")).alias("start"), end.alias("end")
    )
    return rows.where("start < end").distinct()


def unbroken(periods: DataFrame) -> DataFrame:
    """Join touching and overlapping periods of one component on one bike."""
    longest = periods.groupBy("component_id", "bike_id", "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy("component_id", "bike_id").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = longest.withColumn("first", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    numbered = first.withColumn("number", F.sum("first").over(order))
    return numbered.groupBy("component_id", "bike_id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).select(PERIOD)


def bike_periods(installations: DataFrame) -> DataFrame:
    """One row per component, bike and longest unbroken period: ``from_at``
    (included) and ``to_at`` (excluded, NULL if endless)."""
    checkpoint_dir(installations.sparkSession)
    force = in_force(installations).checkpoint(eager=True)
    direct = force.where((F.col("target_type") == "bike") & F.col("bike_id").isNotNull())
    mounted = force.where(F.col("target_type") == "component").select("component_id", "target_id", "start", "end").distinct()
    known = unbroken(direct.select(PERIOD)).checkpoint(eager=True)
    fresh = known
    while not fresh.isEmpty():
        carrier = fresh.select(F.col("component_id").alias("target_id"), "bike_id", F.col("start").alias("s"), F.col("end").alias("e"))
        shared = mounted.join(carrier, (mounted["target_id"] == carrier["target_id"]) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")))
        handed = shared.select("component_id", "bike_id", F.greatest("start", "s").alias("start"), F.least("end", "e").alias("end"))
        merged = unbroken(known.union(handed)).checkpoint(eager=True)
        fresh = merged.join(known, PERIOD, "left_anti").checkpoint(eager=True)
        known = merged
    ends = F.when(F.col("end") < ENDLESS, F.timestamp_micros("end"))
    return known.select("component_id", "bike_id", F.timestamp_micros("start").alias("from_at"), ends.alias("to_at"))


def bike_readings(bike_usage: DataFrame, complete: DataFrame) -> DataFrame:
    """The distance of each bike at each instant a run started: (bike_id, read_at,
    distance).  Of several rows, the later run's first one counts."""
    rows = bike_usage.where(F.col("distance").isNotNull()).join(complete.select("run_id", "started_at"), "run_id")
    first = F.min_by("distance", F.struct(-F.col("run_id"), F.col("position")))
    return rows.groupBy("bike_id", F.col("started_at").alias("read_at")).agg(first.alias("distance"))


def _reading(side: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col("reading")))


def installation_distance(periods: DataFrame, readings: DataFrame) -> DataFrame:
    """How far each component was ridden in each period on a bike.

    Starts and ends of periods are sorted in between the bike's readings, and each
    takes the last reading before it; an endless period ends with the last of all.
    NULL where a bike was not read by then.
    """
    of_bike = readings.select(
        "bike_id", F.unix_micros("read_at").alias("at"), F.lit(0).alias("turn"), F.struct("read_at", (F.col("distance") / 1000).alias("km")).alias("read")
    )
    sides = F.array(
        F.struct(F.lit("start").alias("side"), F.unix_micros("from_at").alias("at")),
        F.struct(F.lit("end").alias("side"), F.coalesce(F.unix_micros("to_at"), F.lit(ENDLESS)).alias("at")),
    )
    asked = periods.select("bike_id", F.struct("component_id", "from_at", "to_at").alias("period"), F.inline(sides)).withColumn("turn", F.lit(1))
    order = Window.partitionBy("bike_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = of_bike.unionByName(asked, allowMissingColumns=True).withColumn("reading", F.last("read", ignorenulls=True).over(order))
    found = both.where("turn = 1").groupBy("bike_id", "period").agg(_reading("start").alias("s"), _reading("end").alias("e"))
    return found.select(
        "period.component_id", "bike_id", "period.from_at", "period.to_at",
        F.col("s.km").alias("start_km"), F.col("e.km").alias("end_km"),
        F.col("s.read_at").alias("start_read_at"), F.col("e.read_at").alias("end_read_at"),
        (F.col("e.km") - F.col("s.km")).alias("distance_km"),
    )
