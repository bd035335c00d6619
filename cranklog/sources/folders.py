"""Download folders: the four JSON list files of one account, kept as text.

A folder can also be read from its path.  The lists become the same rows as those of a download run, with the folder's
id as ``run_id``, so every job over complete runs works on folders as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.schemas import BIKE, COMPONENT
from cranklog.session import checkpoint_dir
from cranklog.sources.snapshots import path_exists

#: Column of each list file, and the list that it holds.
FILES = {
    "bikes": "bikes",
    "components_retired": "retired",
    "components_notinstalled": "not_installed",
    "components_installed": "installed",
}


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False))


def _record(value: Column, schema: T.StructType) -> Column:
    """A JSON object as a struct.  Nested objects without a key are NULL; those
    with any key are structs, even if all their fields are NULL."""

    def read(field: T.StructField) -> Column:
        path = f"$.{field.name}"
        if isinstance(field.dataType, T.StructType):
            inner = F.try_variant_get(value, path, "variant")
            filled = _is_object(inner) & (F.schema_of_variant(inner) != "OBJECT<>")
            return F.when(filled, _record(inner, field.dataType))
        if isinstance(field.dataType, T.ArrayType):
            return F.transform(F.try_variant_get(value, path, "array<variant>"), lambda x: _record(x, field.dataType.elementType))
        return F.try_variant_get(value, path, field.dataType.simpleString())

    return F.struct(*[read(f).alias(f.name) for f in schema.fields])


def _incomplete(record: Column, fields: list[str]) -> Column:
    missing = F.lit(False)
    for name in fields:
        missing = missing | record[name].isNull()
    return missing


def folder_items(folders: DataFrame) -> DataFrame:
    """Every element of every list file: (run_id, list, position, item), the item
    as a variant.  A file that is no array leaves one row without a position."""
    checkpoint_dir(folders.sparkSession)
    files = folders.select(
        F.col("folder_id").alias("run_id"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("list"), F.col(c).alias("text")) for c, name in FILES.items()])).alias("f"),
    ).where("f.text IS NOT NULL")
    arrays = files.select("run_id", "f.list", F.try_variant_get(F.try_parse_json("f.text"), "$", "array<variant>").alias("items"))
    items = arrays.where("items IS NULL OR size(items) > 0").select("run_id", "list", F.posexplode_outer("items").alias("position", "item"))
    return items.checkpoint(eager=True)


def folder_records(items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """List rows of all folders: (bike rows, component rows, faults).

    ``items`` are those of ``folder_items``.  ``faults`` names the folders that cannot be
    converted, each with a ``reason``: a file that is not an array of objects,
    or a bike or component without an id, name, user or type.
    """
    good = items.where(_is_object(F.col("item")))
    bikes = good.where("list = 'bikes'").select("run_id", "position", _record(F.col("item"), BIKE).alias("r"))
    parts = good.where("list != 'bikes'").select("run_id", "list", "position", _record(F.col("item"), COMPONENT).alias("r"))
    of_bike, of_part = ["id", "name", "user_id"], ["id", "name", "user_id", "type"]
    embedded = F.coalesce(F.exists("r.components", lambda c: _incomplete(c, of_part)), F.lit(False))
    lacking = bikes.where(_incomplete(F.col("r"), of_bike) | embedded).select("run_id")
    lacking = lacking.union(parts.where(_incomplete(F.col("r"), of_part)).select("run_id"))
    faults = items.where(~_is_object(F.col("item"))).select("run_id", F.lit("not an array of objects").alias("reason"))
    faults = faults.union(lacking.select("run_id", F.lit("an id, name, user or type is missing").alias("reason"))).distinct()
    return bikes.select("run_id", "position", "r.*"), parts.select("run_id", "list", "position", "r.*"), faults


def read_folder(spark: SparkSession, path: str, folder_id: int = 1) -> DataFrame:
    """The list files of one download folder, as a row of text columns; a missing
    file is NULL."""
    names = {column: f"{column.replace('_', '-')}.json" for column in FILES}
    there = [file for name in names.values() if path_exists(spark, file := f"{path.rstrip('/')}/{name}")]
    if there:
        files = spark.read.text(there, wholetext=True).select(F.col("_metadata.file_name").alias("name"), "value")
    else:
        files = spark.createDataFrame([], "name string, value string")
    texts = files.agg(*[F.max(F.when(F.col("name") == name, F.col("value"))).alias(column) for column, name in names.items()])
    return texts.select(F.lit(folder_id).cast("long").alias("folder_id"), *names)


def open_values(items: DataFrame) -> DataFrame:
    """Every key of the usage and linked-account objects, declared or not.

    One row per key: (run_id, table_name, owner_id, usage_type, key, value), the
    value as JSON text.  Of an installed component's copies the first embedded one
    counts, then those of the installed list, each usage type by itself; objects
    without keys are passed over.
    """

    def filled(value: Column) -> Column:
        return F.when(_is_object(value) & (F.schema_of_variant(value) != "OBJECT<>"), F.to_json(value))

    def usages(item: str, order: Column) -> list[Column]:
        kinds = (("current", "usage"), ("initial", "initial_usage"))
        values = [F.struct(F.lit(kind).alias("usage_type"), filled(F.try_variant_get(item, f"$.{key}", "variant")).alias("value")) for kind, key in kinds]
        return ["run_id", F.try_variant_get(item, "$.id", "string").alias("owner_id"), order.alias("order"), F.inline(F.array(*values))]

    bikes, parts = items.where("list = 'bikes'"), items.where("list != 'bikes'")
    embedded = bikes.select("run_id", F.col("position").alias("p"), F.posexplode(F.try_variant_get("item", "$.components", "array<variant>")).alias("o", "part"))
    none = F.lit(0)
    copies = embedded.select(*usages("part", F.struct(none.alias("source"), "p", "o")))
    first = copies.groupBy("run_id", "owner_id").agg(F.min("order").alias("order"))
    copies = copies.join(first, ["run_id", "owner_id", "order"], "left_semi").select("run_id", "owner_id", "order", "usage_type", "value")
    listed = parts.where("list = 'installed'").select(*usages("item", F.struct(F.lit(1).alias("source"), F.col("position").alias("p"), none.alias("o"))))
    installed = copies.union(listed).where("value IS NOT NULL").groupBy("run_id", "owner_id", "usage_type").agg(F.min_by("value", "order").alias("value"))
    others = parts.where("list != 'installed'").select(*usages("item", none)).select("run_id", "owner_id", "usage_type", "value")
    of_parts = installed.union(others).select("run_id", F.lit("component_usage").alias("table_name"), "owner_id", "usage_type", "value")

    tables = [F.struct(F.lit(table).alias("table_name"), filled(F.try_variant_get("item", f"$.{key}", "variant")).alias("value")) for table, key in (("bike_usage", "usage"), ("bike_strava", "strava_bike"))]
    of_bikes = bikes.select("run_id", F.try_variant_get("item", "$.id", "string").alias("owner_id"), F.inline(F.array(*tables)))
    of_bikes = of_bikes.select("run_id", "table_name", "owner_id", F.lit(None).cast("string").alias("usage_type"), "value")
    objects = of_bikes.union(of_parts).where("value IS NOT NULL").withColumn("object", F.parse_json("value")).drop("value")
    opened = objects.lateralJoin(items.sparkSession.tvf.variant_explode(F.col("object").outer()))
    return opened.select("run_id", "table_name", "owner_id", "usage_type", "key", F.to_json("value").alias("value"))
