"""Bikes built alike: equal trees of component types.

Every component gets a label made of its type and the labels of the components
mounted on it, from the leaves up, so that equal labels mean equal trees.  The
labels of siblings are added up as numbers: their order doesn't matter, equal
ones count separately, and a bike with very many components needs no list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cranklog.session import checkpoint_dir

TREE = ["run_id", "bike_id"]

#: A label is 60 hexadecimal digits, added up in four parts of 60 bits each.
PARTS = [f"sum_{i}" for i in range(4)]


def _sums() -> list[Column]:
    digits = [F.conv(F.substring("label", 15 * i + 1, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    return [F.sum(d).alias(name) for d, name in zip(digits, PARTS)]


def _label(own: Column) -> Column:
    below = [F.coalesce(F.col(p), F.lit(0).cast("decimal(38,0)")).cast("string") for p in PARTS]
    return F.sha2(F.concat_ws(" ", *below, own), 256).alias("label")


def _levels(parts: DataFrame) -> list[DataFrame]:
    """Components by their depth below the bike; those of loops are in none."""
    checkpoint_dir(parts.sparkSession)
    levels, level = [], parts.where("parent IS NULL").checkpoint()
    below = parts.where("parent IS NOT NULL")
    while not level.isEmpty():
        levels.append(level)
        above = level.select(*TREE, F.col("id").alias("parent"))
        level = below.join(above, [*TREE, "parent"], "left_semi").select(*parts.columns).checkpoint()
    return levels


def same_builds(bikes: DataFrame, components: DataFrame, parents: DataFrame) -> DataFrame:
    """The build of each bike, and how many bikes share it.

    ``bikes`` (run_id, id, user_id) and ``components`` (run_id, id, type, status,
    bike_id) are those of the runs to compare, with unique ids in each run.
    ``parents`` (component_id, parent_component_id) counts where both are on the
    same bike.  A bike with components that never lead to it is looped and has
    no build.
    """
    checkpoint_dir(bikes.sparkSession)
    own = components.where("status = 'installed' AND bike_id IS NOT NULL").select(*TREE, "id", "type").checkpoint()
    mounted = own.join(parents.select(F.col("component_id").alias("id"), F.col("parent_component_id").alias("parent")), "id")
    mounted = mounted.join(own.select(*TREE, F.col("id").alias("parent")), [*TREE, "parent"], "left_semi")
    parts = own.join(mounted.select(*TREE, "id", "parent"), [*TREE, "id"], "left").checkpoint()

    levels = _levels(parts)
    kind = F.when(F.col("type").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "type"))
    none = parts.limit(0).select(*TREE, F.col("id").alias("parent"), F.lit("").alias("label"))
    sums = none.groupBy(*TREE, "parent").agg(*_sums())
    for level in reversed(levels):
        labelled = level.join(sums.withColumnRenamed("parent", "id"), [*TREE, "id"], "left").select(*TREE, "parent", _label(kind))
        sums = labelled.groupBy(*TREE, "parent").agg(*_sums()).checkpoint()

    placed = reduce(DataFrame.unionByName, [level.select(*TREE, F.lit(1).alias("placed")) for level in levels], parts.limit(0).select(*TREE, F.lit(1).alias("placed")))
    counts = parts.select(*TREE, F.lit(0).alias("placed")).unionByName(placed).groupBy(*TREE)
    counts = counts.agg(F.count_if(F.col("placed") == 0).alias("components"), F.sum("placed").alias("placed"))
    rows = bikes.select("run_id", F.col("id").alias("bike_id"), "user_id").join(counts, TREE, "left").join(sums.drop("parent"), TREE, "left")
    total = F.coalesce("components", F.lit(0))
    looped = total > F.coalesce("placed", F.lit(0))
    rows = rows.select(*TREE, "user_id", total.alias("components"), looped.alias("looped"), F.when(~looped, _label(F.lit("bike"))).alias("label"))
    rows = rows.checkpoint()
    builds = rows.where("label IS NOT NULL").groupBy("label").agg(F.min("bike_id").alias("build_id"), F.count(F.lit(1)).alias("bikes"))
    return rows.join(builds, "label", "left").select(*TREE, "user_id", "components", "looped", "build_id", "bikes")
