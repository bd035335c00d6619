"""Convert complete download runs into published tables and reports.

Per complete run the base tables are bikes, bike_usage, bike_strava,
components and component_usage; the installations of all stored detail
documents form one shared table.  A run whose bike or component ids repeat
fails the key audit and publishes nothing, so its earlier output stays.
The component summary is registered as a view over the published tables and
the lifetime report is computed from it and written as a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cranklog.operators import audit, reports
from cranklog.plans import storage
from cranklog.session import checkpoint_dir

BASE_TABLES = ["bikes", "bike_usage", "bike_strava", "components", "component_usage"]


def load_counts(complete: DataFrame, base: dict[str, DataFrame], installations: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows per complete run and base table (0 for an empty table), plus the
    shared installations count and the number of distinct stored details."""
    grid = complete.select("run_id", F.explode(F.array(*[F.lit(t) for t in BASE_TABLES])).alias("table_name"))
    per = None
    for name in BASE_TABLES:
        c = base[name].groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        per = c if per is None else per.unionByName(c)
    runs = grid.join(per, ["run_id", "table_name"], "left").select("run_id", "table_name", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
    inst = installations.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("long").alias("run_id"), F.lit("installations").alias("table_name"), "rows"
    )
    det = documents.agg(F.count_distinct("detail_component_id").alias("rows")).select(
        F.lit(None).cast("long").alias("run_id"), F.lit("details").alias("table_name"), "rows"
    )
    return runs.unionByName(inst).unionByName(det)


@dataclass
class Published:
    """Paths and views of one publication."""

    root: str
    lifetime: DataFrame
    summary: DataFrame
    counts: DataFrame


def publish(
    spark: SparkSession,
    root: str,
    complete: DataFrame,
    base: dict[str, DataFrame],
    installations: DataFrame,
    documents: DataFrame,
    key_audit: DataFrame,
) -> Published:
    """Publish the runs that pass the key audit under ``root``.

    Failing runs are dropped before anything is written.  All tables of the
    passing runs become visible together, when the list of runs is written;
    runs published before are not written again.  Returns the published
    lifetime report, the summary view and the load counts, all read back from
    storage.
    """
    checkpoint_dir(spark)
    passing = complete.join(audit.failing_runs(key_audit), "run_id", "left_anti").select("run_id").checkpoint(eager=True)
    base = {name: df.checkpoint(eager=True) for name, df in base.items()}
    version = storage.next_version(spark, f"{root}/{BASE_TABLES[0]}")

    def write(name: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{name}/v={version}"
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    fresh = {name: write(name, storage.clustered(base[name].join(passing, "run_id", "left_semi"))) for name in BASE_TABLES}
    inst = write("installations", installations)
    counts = write("load_counts", load_counts(complete, base, installations, documents))
    first = reports.first_installed(inst)
    lifetime = reports.lifetime_analysis(reports.summary_rows(fresh["components"], fresh["bikes"], fresh["component_usage"], first))
    write("component_lifetime_analysis", storage.clustered(lifetime))
    write(storage.RUNS, passing)

    tables = {name: storage.published(spark, root, name, base[name].schema) for name in BASE_TABLES}
    summary = reports.component_summary(reports.summary_rows(tables["components"], tables["bikes"], tables["component_usage"], first))
    summary.createOrReplaceTempView("component_summary")
    published = storage.published(spark, root, "component_lifetime_analysis", lifetime.schema)
    cols = ["run_id"] + [c for c in lifetime.columns if c != "run_id"]
    return Published(root, published.select(*cols), summary, counts)
