"""Stream sources and idempotent keyed sinks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.plans import storage


def source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming scan of a Parquet table: a folder of files, or one file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # A file source lists folders; a one-alternative glob names exactly
        # this file without matching its neighbours.
        path = f"{posixpath.dirname(path)}/{{{posixpath.basename(path)}}}"
    return reader.parquet(path)


def run_updates(updates: DataFrame, root: str, name: str, batch_writer=None) -> str:
    """Run a streaming query in update mode until all available input is
    processed; each micro-batch's changed rows go to ``<root>/<name>/batch=<id>``.

    ``batch_writer(batch_df, batch_id, out_path)`` can replace the default
    writer.  Returns the folder holding the batches.
    """
    out = f"{root}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch={batch_id}"
        if batch_writer is not None:
            batch_writer(batch, batch_id, path)
        else:
            batch.write.mode("overwrite").parquet(path)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def latest_per_key(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Fold the batch folders of an update stream into the current table:
    per key, the row written by the latest batch."""
    if not storage.exists(spark, out):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])).parquet(out)
    payload = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in payload])
