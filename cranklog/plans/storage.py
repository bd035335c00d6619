"""Small storage helpers: numbered versions of a table, and publications of
several per-run tables that become visible together.

A publication writes only the runs it brings, as the same version of every
table, and last of all its list of runs.  Readers take each run from the newest
version whose list is complete, so a stopped publication is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The table that lists the runs of each publication.
RUNS = "published_runs"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def clustered(df: DataFrame) -> DataFrame:
    """Rows grouped and sorted by run_id inside each file.

    The rebalance hint hashes runs to tasks and lets adaptive execution split
    a run too large for one task and merge small ones, so a large account
    never becomes one task; sorting within files gives Parquet row groups
    tight run_id ranges, so a reader asking for one run skips the rest.
    """
    return df.hint("rebalance", "run_id").sortWithinPartitions("run_id")


def published(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """A per-run table: every run as its newest complete publication wrote it."""
    done = versions(spark, f"{root}/{RUNS}")
    if not done:
        return spark.createDataFrame([], schema)

    def parts(table: str) -> list[str]:
        return [f"{root}/{table}/v={v}" for v in done]

    newest = spark.read.option("basePath", f"{root}/{RUNS}").parquet(*parts(RUNS)).groupBy("run_id").agg(F.max("v").alias("v"))
    with_version = T.StructType([*schema.fields, T.StructField("v", T.IntegerType())])
    rows = spark.read.schema(with_version).option("basePath", f"{root}/{name}").parquet(*parts(name))
    return rows.join(newest, ["run_id", "v"], "left_semi").select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published table with its schema; a table never written is empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the versions under root: the complete ones (those with a
    _SUCCESS marker), or all that were ever begun."""
    if not exists(spark, root):
        return []
    p, fs = _fs(spark, root)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and (not complete or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(name[2:]))
    return sorted(found)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a version folder that holds several tables as complete."""
    p, fs = _fs(spark, f"{path}/_SUCCESS")
    fs.create(p, True).close()


def read_parts(spark: SparkSession, root: str, name: str, schema: str | T.StructType) -> DataFrame:
    """A table of which each complete version under root has a part, with the
    number of the version as column ``v``."""
    paths = [f"{root}/v={v}/{name}" for v in versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("v", F.lit(0))
    rows = spark.read.schema(schema).parquet(*paths)
    return rows.withColumn("v", F.regexp_extract(F.input_file_name(), r"/v=(\d+)/[^/]*/[^/]*$", 1).cast("int"))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None."""
    v = versions(spark, root)
    return f"{root}/v={v[-1]}" if v else None


def next_version(spark: SparkSession, root: str) -> int:
    """A number that no version under root has, not even a half-written one."""
    return max(versions(spark, root, complete=False), default=-1) + 1


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under root and return its path.

    The new folder is complete (has _SUCCESS) only after the write finished,
    so readers switch to it atomically.
    """
    path = f"{root}/v={next_version(df.sparkSession, root)}"
    df.write.mode("errorifexists").parquet(path)
    return path
