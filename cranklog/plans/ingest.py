"""Validate download runs and publish complete ones as clean snapshots.

Every run gets a report row: whether all four lists arrived, how many rows
each list holds after landed copies are dropped, how many copies were
dropped, and how many ids break the key rules.  Complete runs are written as
snapshots partitioned by run_id; incomplete runs are quarantined.  A log of
written runs makes a rerun skip runs already written, and a run written
again replaces its earlier copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.operators.runs import is_complete
from cranklog.plans import storage
from cranklog.session import checkpoint_dir

LOG_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("batch", T.StringType()), T.StructField("written_at", T.TimestampType())]
)


def run_report(fetch_runs: DataFrame, bike_records: DataFrame, component_records: DataFrame) -> DataFrame:
    """One row per run with completeness, list counts, copies and key violations."""
    bikes_raw = bike_records.groupBy("run_id").agg(F.count(F.lit(1)).alias("b_raw"))
    bikes = bike_records.dropDuplicates(["run_id", "position"]).groupBy("run_id").agg(F.count(F.lit(1)).alias("bikes"))
    comps_raw = component_records.groupBy("run_id").agg(F.count(F.lit(1)).alias("c_raw"))
    distinct = component_records.dropDuplicates(["run_id", "list", "position"])
    comps = distinct.groupBy("run_id").agg(
        F.count_if(F.col("list") == "retired").alias("retired"),
        F.count_if(F.col("list") == "not_installed").alias("not_installed"),
        F.count_if(F.col("list") == "installed").alias("installed"),
        F.count(F.lit(1)).alias("c_all"),
    )
    per_id = distinct.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("list").isin("retired", "not_installed")).alias("inactive")
    )
    kv = per_id.where((F.col("n") >= 2) & (F.col("inactive") >= 1)).groupBy("run_id").agg(F.count(F.lit(1)).alias("key_violations"))
    j = (
        fetch_runs.select("run_id", "user_id", "started_at", is_complete().alias("complete"))
        .join(bikes_raw, "run_id", "left")
        .join(bikes, "run_id", "left")
        .join(comps_raw, "run_id", "left")
        .join(comps, "run_id", "left")
        .join(kv, "run_id", "left")
    )
    z = F.lit(0).cast("long")
    copies = F.coalesce("b_raw", z) + F.coalesce("c_raw", z) - F.coalesce("bikes", z) - F.coalesce("c_all", z)
    return j.select(
        "run_id",
        "user_id",
        "started_at",
        "complete",
        F.coalesce("bikes", z).alias("bikes"),
        F.coalesce("retired", z).alias("retired"),
        F.coalesce("not_installed", z).alias("not_installed"),
        F.coalesce("installed", z).alias("installed"),
        copies.alias("copies"),
        F.coalesce("key_violations", z).alias("key_violations"),
    )


def ingest(spark: SparkSession, root: str, fetch_runs: DataFrame, bike_records: DataFrame, component_records: DataFrame) -> DataFrame:
    """Write snapshots of complete runs not written before and quarantine
    incomplete runs under ``root``; returns the run report.

    New runs are written as one batch folder per table, clustered by run_id,
    and only then recorded in the log with their batch; a batch that was not
    logged (a stopped ingest) is never read, and a run written again in a
    later batch replaces its earlier copy.
    """
    report = run_report(fetch_runs, bike_records, component_records)
    log_path = f"{root}/_ingested_runs"
    done = storage.read_table(spark, log_path, LOG_SCHEMA)
    complete = fetch_runs.where(is_complete()).select("run_id")
    checkpoint_dir(spark)
    new = complete.join(done.select("run_id"), "run_id", "left_anti").checkpoint(eager=True)
    batch = uuid.uuid4().hex
    bikes = bike_records.join(new, "run_id", "left_semi").dropDuplicates(["run_id", "position"])
    comps = component_records.join(new, "run_id", "left_semi").dropDuplicates(["run_id", "list", "position"])
    storage.clustered(bikes).write.mode("errorifexists").parquet(f"{root}/bike_records/batch={batch}")
    storage.clustered(comps).write.mode("errorifexists").parquet(f"{root}/component_records/batch={batch}")
    fetch_runs.where(~is_complete()).write.mode("overwrite").parquet(f"{root}/quarantine")
    new.select("run_id", F.lit(batch).alias("batch"), F.current_timestamp().alias("written_at")).write.mode("append").parquet(log_path)
    return report


def read_snapshot(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The ingested rows of one table: each run's newest logged copy."""
    log = storage.read_table(spark, f"{root}/_ingested_runs", LOG_SCHEMA)
    newest = log.groupBy("run_id").agg(F.max_by("batch", "written_at").alias("batch"))
    rows = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])).parquet(f"{root}/{name}")
    return rows.join(newest, ["run_id", "batch"], "left_semi").drop("batch")
