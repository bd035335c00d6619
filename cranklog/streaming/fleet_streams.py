"""The fleet's streaming jobs.

* ``list_counts``: running row counts per run and list, landed copies once.
* ``pair_payloads``: component and installations payloads paired as they
  land, ignoring halves that arrive more than a day after their run started.
* ``missing_halves``: components of which only one of the two payloads came
  within that day.
* ``refresh_upsert``: each complete payload pair applied to the stored detail
  state as soon as both halves landed.
* ``retirement_feed``: one row per retired component, from the earliest
  complete run listing it retired.
* ``fetch_monitor``: hourly fetch counts by payload kind and status.
* ``live_lifetime``: the fleet's lifetime report, brought up to date by each run.

All aggregations are keyed stream aggregations whose state lives in the
checkpoint; none is windowed by arrival, so the final tables do not depend on
how rows are split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.functions import instant
from cranklog.operators import refresh
from cranklog.plans import live_report, storage
from cranklog.schemas import COMPONENT, COMPONENT_PAYLOADS, COMPONENT_RECORDS, FETCH_RUNS, INSTALLATION, INSTALLATION_PAYLOADS
from cranklog.session import checkpoint_dir
from cranklog.streaming import sinks

LATE_AFTER = "24 hours"


def list_counts(spark: SparkSession, component_records_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Final (run_id, list, rows) after all landed list rows were streamed."""
    rows = sinks.source(spark, component_records_path, COMPONENT_RECORDS, files_per_batch)
    counts = rows.dropDuplicates(["run_id", "list", "position"]).groupBy("run_id", "list").agg(F.count(F.lit(1)).alias("rows"))
    out = sinks.run_updates(counts, work, "list_counts")
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("list", T.StringType()), T.StructField("rows", T.LongType())])
    return sinks.latest_per_key(spark, out, ["run_id", "list"], schema)


def payload_stream(spark: SparkSession, component_payloads_path: str, installation_payloads_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Both payload tables as one stream with a ``kind`` column."""
    c = sinks.source(spark, component_payloads_path, COMPONENT_PAYLOADS, files_per_batch).select(
        F.lit("component").alias("kind"),
        "fetch_id",
        "run_id",
        "component_id",
        "received_at",
        "status",
        "body",
        F.lit(None).cast(T.ArrayType(INSTALLATION)).alias("installations"),
    )
    i = sinks.source(spark, installation_payloads_path, INSTALLATION_PAYLOADS, files_per_batch).select(
        F.lit("installations").alias("kind"),
        "fetch_id",
        "run_id",
        "component_id",
        "received_at",
        "status",
        F.lit(None).cast(COMPONENT).alias("body"),
        "installations",
    )
    return c.unionByName(i)


def _best_halves(payloads: DataFrame) -> DataFrame:
    """Keyed stream aggregation: per (run_id, component_id) the latest
    status-200 payload of each kind (ties: larger fetch_id)."""
    ok_c = (F.col("kind") == "component") & (F.col("status") == 200) & F.col("body").isNotNull()
    ok_i = (F.col("kind") == "installations") & (F.col("status") == 200) & F.col("installations").isNotNull()
    order = F.struct("received_at", "fetch_id")
    return payloads.groupBy("run_id", "component_id").agg(
        F.max_by(F.struct("fetch_id", "received_at", "body"), F.when(ok_c, order)).alias("c"),
        F.max_by(F.struct("fetch_id", "received_at", "installations"), F.when(ok_i, order)).alias("i"),
    )


HALVES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("component_id", T.StringType()),
        T.StructField(
            "c",
            T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("body", COMPONENT)]),
        ),
        T.StructField(
            "i",
            T.StructType(
                [
                    T.StructField("fetch_id", T.LongType()),
                    T.StructField("received_at", T.TimestampType()),
                    T.StructField("installations", T.ArrayType(INSTALLATION)),
                ]
            ),
        ),
    ]
)


def _as_pairs(halves: DataFrame) -> DataFrame:
    """Complete pairs in the shape of ``refresh.paired_payloads``."""
    both = halves.where(F.col("c").isNotNull() & F.col("i").isNotNull())
    return both.select(
        "run_id",
        "component_id",
        F.col("c.fetch_id").alias("component_fetch_id"),
        F.col("c.received_at").alias("component_received_at"),
        F.col("c.body").alias("body"),
        F.col("i.fetch_id").alias("installations_fetch_id"),
        F.col("i.received_at").alias("installations_received_at"),
        F.col("i.installations").alias("installations"),
    )


def pair_payloads(
    spark: SparkSession,
    fetch_runs: DataFrame,
    component_payloads_path: str,
    installation_payloads_path: str,
    work: str,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Pair payloads as they land; returns (pairs, late counts per run and kind).

    A row is late when it arrived more than a day after its run started, or
    its run is unknown; late rows are counted and otherwise ignored.  The run
    table is small and static, so the stream joins it without a shuffle of
    the stream.
    """
    runs = fetch_runs.select("run_id", "started_at")
    rows = payload_stream(spark, component_payloads_path, installation_payloads_path, files_per_batch).join(runs, "run_id", "left")
    late = F.col("started_at").isNull() | (F.col("received_at") > F.col("started_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
    on_time = rows.where(~late).drop("started_at")
    late_counts = rows.where(late).groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("late_rows"))
    halves_out = sinks.run_updates(_best_halves(on_time), work, "pair_halves")
    late_out = sinks.run_updates(late_counts, work, "late_rows")
    halves = sinks.latest_per_key(spark, halves_out, ["run_id", "component_id"], HALVES)
    late_schema = T.StructType(
        [T.StructField("run_id", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("late_rows", T.LongType())]
    )
    return refresh.pair_details(_as_pairs(halves)), sinks.latest_per_key(spark, late_out, ["run_id", "kind"], late_schema)


MISSING = "run_id long, component_id string, missing string, fetch_id long, received_at timestamp"


def missing_halves(
    spark: SparkSession,
    fetch_runs: DataFrame,
    component_payloads_path: str,
    installation_payloads_path: str,
    work: str,
    as_of: Column,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Components of which one payload came in time and the other didn't.

    The stream only stores which halves came.  Once all that landed is read, the
    runs whose day was over at ``as_of`` are closed, each once: their missing
    halves are written together with the list of these runs, and a later call
    leaves them out.  Rows may land in any order, which a watermark on
    ``received_at`` would answer by dropping the ones that look old.
    Returns everything reported so far.
    """
    came = (F.col("status") == 200) & (F.col("body").isNotNull() | F.col("installations").isNotNull())
    rows = payload_stream(spark, component_payloads_path, installation_payloads_path, files_per_batch).where(came)
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("component_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("fetch_id", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    )
    halves_out = sinks.run_updates(rows.select(*schema.fieldNames()), work, "halves")
    reported = f"{work}/missing"
    closed = storage.read_parts(spark, reported, "runs", "run_id long")
    end = F.col("started_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    due = fetch_runs.where(end < as_of).select("run_id", end.alias("end")).join(closed, "run_id", "left_anti")
    checkpoint_dir(spark)
    due = due.checkpoint(eager=True)
    if not due.isEmpty() and storage.exists(spark, halves_out):
        halves = spark.read.schema(schema).parquet(halves_out).join(due, "run_id").where("received_at <= end")
        latest = F.max_by(F.struct("fetch_id", "received_at"), F.struct("received_at", "fetch_id"))
        per = halves.groupBy("run_id", "component_id").agg(F.min("kind").alias("first"), F.max("kind").alias("last"), latest.alias("h"))
        other = F.when(F.col("first") == "component", "installations").otherwise("component")
        missing = per.where("first = last").select("run_id", "component_id", other.alias("missing"), "h.*")
        path = f"{reported}/v={storage.next_version(spark, reported)}"
        missing.write.parquet(f"{path}/halves")
        due.select("run_id").write.parquet(f"{path}/runs")
        storage.mark_complete(spark, path)
    return storage.read_parts(spark, reported, "halves", MISSING).drop("v")


def live_lifetime(spark: SparkSession, fetch_runs_path: str, work: str, report, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The fleet's lifetime report, kept up to date while runs land; see
    ``plans.live_report`` for ``report`` and the stored form."""
    checkpoint_dir(spark)
    stored = f"{work}/report"

    def apply(batch: DataFrame, batch_id: int, path: str) -> None:
        live_report.apply_runs(spark, stored, batch.dropDuplicates(["run_id"]), report)

    sinks.run_updates(sinks.source(spark, fetch_runs_path, FETCH_RUNS, files_per_batch), work, "runs", apply)
    return live_report.read_report(spark, stored, schema)


def refresh_upsert(
    spark: SparkSession,
    stored: DataFrame,
    plan: DataFrame,
    component_payloads_path: str,
    installation_payloads_path: str,
    work: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replace stored detail files as payload pairs complete; returns the
    final listing (file_name, component_id, retired, source, run_id).

    Each micro-batch writes the replacement files of the components whose
    best pair changed in it; the current state is the stored files without
    replaced components plus each component's latest replacement.
    """
    fetch_plan = plan.where(F.col("action") != "skip")
    empty = stored.limit(0)

    def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
        pairs = _as_pairs(batch)
        files = refresh.apply_refresh(empty, fetch_plan, pairs)
        files.write.mode("overwrite").parquet(path)

    halves = _best_halves(payload_stream(spark, component_payloads_path, installation_payloads_path, files_per_batch))
    out = sinks.run_updates(halves, work, "replacements", write_batch)
    listing = ["file_name", "stored_at", "body", "component_id", "retired", "source", "run_id"]
    kept = stored.select("file_name", "stored_at", "body", "component_id", "retired", F.lit("stored").alias("source"), F.lit(None).cast("long").alias("run_id"))
    if not storage.exists(spark, out):
        return kept.select("file_name", "component_id", "retired", "source", "run_id")
    replaced = spark.read.parquet(out)
    latest = replaced.groupBy("component_id").agg(F.max_by(F.struct(*[c for c in listing if c != "component_id"]), F.col("batch")).alias("r"))
    new_files = latest.select("r.file_name", "r.stored_at", "r.body", "component_id", "r.retired", "r.source", "r.run_id")
    state = kept.join(new_files.select("component_id"), "component_id", "left_anti").select(*listing).unionByName(new_files.select(*listing))
    return state.select("file_name", "component_id", "retired", "source", "run_id")


def retirement_feed(spark: SparkSession, complete: DataFrame, component_records_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """One row per component listed retired in a complete run: the earliest
    such run (started_at, then smaller run_id) and its lowest-position row.

    The state remembers in which micro-batch its row landed, and only rows of
    the current one are emitted: a component appears when first seen retired
    and again only when an earlier row lands.
    """
    runs = complete.select("run_id", "started_at")
    rows = sinks.source(spark, component_records_path, COMPONENT_RECORDS, files_per_batch).where(F.col("list") == "retired").join(runs, "run_id")
    rows = rows.withColumn("seen", F.current_timestamp())
    first = rows.groupBy(F.col("id").alias("component_id")).agg(
        F.min_by(
            F.struct("run_id", "user_id", "type", "retired_at", "seen"), F.struct("started_at", "run_id", "position", "seen")
        ).alias("f")
    )
    first = first.where(F.col("f.seen") == F.current_timestamp()).withColumn("f", F.col("f").dropFields("seen"))
    out = sinks.run_updates(first, work, "retirement_feed")
    schema = T.StructType(
        [
            T.StructField("component_id", T.StringType()),
            T.StructField(
                "f",
                T.StructType(
                    [
                        T.StructField("run_id", T.LongType()),
                        T.StructField("user_id", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("retired_at", T.StringType()),
                    ]
                ),
            ),
        ]
    )
    feed = sinks.latest_per_key(spark, out, ["component_id"], schema)
    return feed.select("component_id", "f.run_id", "f.user_id", "f.type", instant("f.retired_at").alias("retired"))


def fetch_monitor(
    spark: SparkSession, component_payloads_path: str, installation_payloads_path: str, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Fetches per one-hour UTC window of received_at, payload kind and status.

    No watermark: a late row still counts in its own window.  The state holds
    one row per (hour, kind, status), which grows with time, not with rows.
    """
    rows = payload_stream(spark, component_payloads_path, installation_payloads_path, files_per_batch)
    counts = rows.groupBy(F.window("received_at", "1 hour"), "kind", "status").agg(F.count(F.lit(1)).alias("fetches"))
    flat = counts.select(F.col("window.start").alias("window_start"), "kind", "status", "fetches")
    out = sinks.run_updates(flat, work, "fetch_monitor")
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("kind", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("fetches", T.LongType()),
        ]
    )
    return sinks.latest_per_key(spark, out, ["window_start", "kind", "status"], schema)
