"""Monthly summaries of the components that the fleet listed.

A Theta sketch of a few kilobytes stands for all distinct components of a month.
Sketches can be united and intersected, so later runs are added without reading
earlier ones again, and any two months are compared by their sketches alone.
Adding a run twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cranklog.plans import storage

#: 2**14 values in each sketch: estimates are within 2 % nearly always.
SIZE = 14


def add_runs(root: str, complete: DataFrame, component_records: DataFrame) -> None:
    """Store the sketches of the months in which these runs started."""
    month = F.trunc(F.to_date("started_at"), "month").alias("month")
    listed = component_records.where(F.col("id").isNotNull()).select("run_id", "id").join(complete.select("run_id", month), "run_id")
    storage.write_version(listed.groupBy("month").agg(F.theta_sketch_agg("id", SIZE).alias("sketch")), root)


def monthly(spark: SparkSession, root: str) -> DataFrame:
    """One sketch per month (month, sketch), over everything added so far."""
    parts = [f"{root}/v={v}" for v in storage.versions(spark, root)]
    return spark.read.parquet(*parts).groupBy("month").agg(F.theta_union_agg("sketch", SIZE).alias("sketch"))


def shared_components(months: DataFrame) -> DataFrame:
    """Estimated distinct components of each two months, and of both together."""
    last = months.agg(F.max("month")).first()[0]
    each = months.withColumn("other_month", F.explode(F.expr(f"sequence(month, DATE'{last}', INTERVAL 1 MONTH)"))) if last else months.withColumn("other_month", F.col("month"))
    pairs = each.join(months.select(F.col("month").alias("other_month"), F.col("sketch").alias("other")), "other_month")
    return pairs.select(
        "month", "other_month",
        F.theta_sketch_estimate("sketch").cast("double").alias("components"),
        F.theta_sketch_estimate("other").cast("double").alias("other_components"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "other")).cast("double").alias("shared"),
    )
