"""Installation intervals and retirement timelines.

Installation times are read as UTC instants (see ``functions.timestamps``).
Overlapping installations are found with a bucketed range join: each
interval is listed under every time bucket it touches, candidates meet only
inside a shared bucket, and each pair is reported once, in the bucket where
the overlap starts.  No component's installations are paired all against all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cranklog.functions import SENTINEL, instant
from cranklog.functions.timestamps import days_between
from cranklog.schemas import TAG_FIELDS

DEFAULT_BUCKET_DAYS = 30


def installation_spans(installations: DataFrame) -> DataFrame:
    """Added and removed instants, open flag and span in fractional days of
    every stored installation row."""
    added = instant("added_at")
    removed = instant("removed_at")
    is_open = F.col("removed_at").isNull() | (F.col("removed_at") == SENTINEL)
    return installations.select(
        "file_name",
        "ordinal",
        "id",
        "component_id",
        "target_type",
        "target_id",
        added.alias("added"),
        removed.alias("removed"),
        is_open.alias("open"),
        days_between(removed, added).alias("span_days"),
    )


def first_per_installation(rows: DataFrame) -> DataFrame:
    """The first row per installation id by (file_name, ordinal)."""
    keep = [c for c in rows.columns if c != "id"]
    return (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*keep), F.struct("file_name", "ordinal")).alias("r"))
        .select("id", "r.*")
    )


def _starts_before_end(start, end):
    """True when ``start`` lies before ``end``; a NULL end is unbounded."""
    return end.isNull() | (start < end)


def overlapping_installations(spans: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs of installations of one component whose intervals overlap.

    Intervals run from added to removed, or without end when open; an
    unreadable removal time leaves the row out.  Touching intervals do not
    overlap.  Intervals are listed up to the latest added time of their
    component at most, the last moment another interval can start.
    """
    base = first_per_installation(spans).where(
        F.col("added").isNotNull() & (F.col("open") | F.col("removed").isNotNull()) & F.col("component_id").isNotNull()
    )
    width = bucket_days * 86_400_000_000
    last = base.groupBy("component_id").agg(F.max("added").alias("last_added"))
    b = base.join(last, "component_id").select(
        "component_id",
        "id",
        "added",
        F.when(F.col("open"), F.lit(None).cast("timestamp")).otherwise(F.col("removed")).alias("end"),
        F.floor(F.unix_micros("added") / width).alias("b0"),
        F.floor(F.unix_micros(F.when(F.col("open"), F.col("last_added")).otherwise(F.least("removed", "last_added"))) / width).alias("b1"),
    )
    # an interval that ends before it starts can only overlap at its start
    listed = b.select("component_id", "id", "added", "end", F.explode(F.sequence("b0", F.greatest("b0", "b1"))).alias("bucket"))
    a = listed.select("component_id", "bucket", *[F.col(c).alias(f"a_{c}") for c in ("id", "added", "end")])
    c = listed.select("component_id", "bucket", *[F.col(c).alias(f"b_{c}") for c in ("id", "added", "end")])
    j = a.join(c, ["component_id", "bucket"]).where(
        (F.col("a_id") < F.col("b_id"))
        & _starts_before_end(F.col("a_added"), F.col("b_end"))
        & _starts_before_end(F.col("b_added"), F.col("a_end"))
    )
    start = F.greatest("a_added", "b_added")
    j = j.where(F.floor(F.unix_micros(start) / width) == F.col("bucket"))
    end = F.when(F.col("a_end").isNull(), F.col("b_end")).when(F.col("b_end").isNull(), F.col("a_end")).otherwise(F.least("a_end", "b_end"))
    return j.select(
        "component_id", F.col("a_id").alias("first_id"), F.col("b_id").alias("second_id"), start.alias("overlap_start"), end.alias("overlap_end")
    )


def tag_counts(elements: DataFrame) -> DataFrame:
    """Installations per tag and tag column, first row per installation id."""
    first = first_per_installation(elements.select("file_name", "ordinal", "id", *TAG_FIELDS))
    tags = first.select(
        "id",
        F.inline(F.array(*[F.struct(F.lit(t).alias("tag_column"), F.col(t).alias("tags")) for t in TAG_FIELDS])),
    ).select("id", "tag_column", F.explode(F.array_distinct("tags")).alias("tag"))
    return tags.where(F.col("tag").isNotNull()).groupBy("tag_column", "tag").agg(F.count(F.lit(1)).alias("installations"))


def inventory_aging(components: DataFrame, chosen: DataFrame, spans: DataFrame) -> DataFrame:
    """Idle time of every not-installed component in its account's chosen run."""
    inv = components.where(F.col("status") == "not_installed").join(chosen.select("run_id", "started_at"), "run_id")
    last = spans.groupBy("component_id").agg(F.max("removed").alias("last_removed"), F.lit(True).alias("has_rows"))
    j = inv.join(last, inv["id"] == last["component_id"], "left")
    return j.select(
        F.col("id").alias("component_id"),
        "run_id",
        "type",
        "last_removed",
        days_between("started_at", "last_removed").alias("idle_days"),
        F.col("has_rows").isNull().alias("never_installed"),
    )


def replacement_intervals(components: DataFrame) -> DataFrame:
    """Days between consecutive retirements of one type on one bike.

    The window runs per (bike, type), which holds one bike's parts of a type.
    """
    r = components.where((F.col("status") == "retired") & F.col("bike_id").isNotNull()).select(
        "bike_id", "type", F.col("id").alias("component_id"), instant("retired_at").alias("retired")
    )
    r = r.where(F.col("retired").isNotNull())
    w = Window.partitionBy("bike_id", "type").orderBy("retired", "component_id")
    lagged = r.select(
        "bike_id",
        "type",
        "component_id",
        "retired",
        F.lag("component_id").over(w).alias("previous_component_id"),
        F.lag("retired").over(w).alias("previous_retired"),
    )
    return lagged.where(F.col("previous_component_id").isNotNull()).select(
        "bike_id", "type", "component_id", "retired", "previous_component_id", days_between("retired", "previous_retired").alias("gap_days")
    )
