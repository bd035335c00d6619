"""JSON snapshot folders, as a single-account download tool leaves them.

Such a folder holds ``bikes.json`` and ``components-retired.json``,
``components-notinstalled.json`` and ``components-installed.json`` (JSON
arrays), and ``component_details/*.json`` (one detail document per
component).  These readers turn a folder into the same shapes as the landed
tables, so every job runs unchanged on it.  A missing list file is an empty
list; malformed JSON fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.schemas import BIKE, COMPONENT, DETAIL_FILES

LIST_FILES = {
    "retired": "components-retired.json",
    "not_installed": "components-notinstalled.json",
    "installed": "components-installed.json",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _read_array(spark: SparkSession, path: str, element: T.StructType) -> DataFrame:
    """(position, element struct) rows of one JSON array file, in array order.

    The file is read whole, so one snapshot file is one task; large inputs
    belong in many files or in the Parquet tables.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([T.StructField("position", T.IntegerType()), T.StructField("r", element)]))
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", T.ArrayType(element), {"mode": "FAILFAST"}).alias("a"))
    return parsed.select(F.posexplode("a").alias("position", "r"))


def read_snapshot_folder(spark: SparkSession, folder: str, run_id: int, user_id: str, started_at: str):
    """Landed-table shapes of one snapshot folder taken as run ``run_id``.

    Returns ``(fetch_runs, bike_records, component_records)``.  A missing list
    file is an empty list, so the run always counts as complete.
    """
    folder = folder.rstrip("/")
    bikes = _read_array(spark, f"{folder}/bikes.json", BIKE).select(
        F.lit(run_id).cast("long").alias("run_id"), F.col("position").cast("int").alias("position"), "r.*"
    )
    frames = []
    for list_name, file_name in LIST_FILES.items():
        path = f"{folder}/{file_name}"
        frames.append(
            _read_array(spark, path, COMPONENT).select(
                F.lit(run_id).cast("long").alias("run_id"),
                F.lit(list_name).alias("list"),
                F.col("position").cast("int").alias("position"),
                "r.*",
            )
        )
    components = frames[0].unionByName(frames[1]).unionByName(frames[2])
    runs = spark.range(1).select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(user_id).alias("user_id"),
        F.to_timestamp(F.lit(started_at)).alias("started_at"),
        *[F.lit(200).alias(f"{name}_status") for name in ("bikes", *LIST_FILES)],
    )
    return runs, bikes, components


def read_detail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Detail documents of a folder as ``detail_files`` rows.

    Every file becomes one row with its name, modification time and text;
    the parsing jobs decide which names and bodies are valid.  A missing
    folder gives no rows.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], DETAIL_FILES)
    text = spark.read.text(folder, wholetext=True)
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("stored_at"),
        F.col("value").alias("body"),
    )


def write_snapshot(records: DataFrame, path: str) -> None:
    """Save raw nested records as JSON Lines, replacing an earlier copy.

    Each line keeps its ``position`` so ``read_snapshot`` restores the array
    order; unlike one JSON array per file, JSON Lines split across tasks.
    """
    records.write.mode("overwrite").json(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read records saved by ``write_snapshot`` with their declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


__all__ = ["LIST_FILES", "read_detail_folder", "read_snapshot", "read_snapshot_folder", "write_snapshot"]
