"""Run a user's SQL over published tables and export the result.

Tables are registered as temporary views under their names; the query runs
through Spark SQL, so filters and projections reach the Parquet scans.  The
result is written as CSV (with a header) or JSON Lines, one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("csv", "json")

#: Quotes inside a value are doubled and values keep their spaces.  An empty
#: text is written as "", a NULL as \\N.
CSV = {
    "header": True, "escape": '"', "nullValue": "\\N", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def register(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def export(spark: SparkSession, sql: str, path: str, fmt: str = "csv") -> DataFrame:
    """Run ``sql`` and write the result to ``path``; returns the result as read back."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    result = spark.sql(sql)
    writer = result.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV).csv(path)
        return spark.read.schema(result.schema).options(multiLine=True, **CSV).csv(path)
    writer.option("ignoreNullFields", False).json(path)
    return spark.read.schema(result.schema).json(path)
