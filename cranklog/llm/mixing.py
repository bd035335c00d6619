"""Mixing corpus sources to target weights.

Every source gets a target number of words.  Whole passes over a source
(epochs) come first; what is left of the target is filled with a weighted
sample without replacement after Efraimidis and Spirakis: each document draws
an exponential key divided by its quality weight, and the documents with the
smallest keys are taken until their words reach the budget.

A source is never sorted as a whole.  Keys fall into narrow ranges whose word
counts are added up first; only the range in which the budget runs out is
looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cranklog.llm.shared import WORD, saved

#: Key ranges per doubling of the key.  A range holds at most about
#: 1 / (4 * RANGES) of a source.
RANGES = 1024


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight of a document: the share of its characters that are not
    markup or shouting signs, at least 0.05; 1 for an empty or NULL text."""
    signs = "#*$%&|<>!"
    left = F.try_divide(F.length(F.translate(text, signs, "")), F.length(text))
    return F.greatest(F.coalesce(left, F.lit(1.0)), F.lit(0.05))


def draw_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential key of a document, the same in every run."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: tuple[int, ...], volume: float, epochs: int) -> DataFrame:
    """Targets from (source, source_size): adds ``target``.

    Sources in code-point order, NULL last, take the given weights in turn and
    share ``volume`` times all words.  No target exceeds ``epochs`` times its
    source; the excess is shared among the others by weight until none does.
    Sources that fill up first are those with the least room per weight, so
    one ordered pass over the sources finds the final share per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    ).withColumn("room", F.col("source_size") * epochs)
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(total) * volume - F.coalesce(F.sum("room").over(before), F.lit(0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(total)
    )
    share = F.coalesce(F.col("level") * F.col("weight"), F.col("room").cast("double"))
    return levels.select("source", "source_size", F.least(share, F.col("room").cast("double")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    volume: float = 1.5,
    epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Add the mix's decision to every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  The result has these
    and all other columns of ``docs``, followed by the struct ``mix``
    (in place of a column of that name):
    ``size`` (words), ``source_size``, ``target`` (both of the source) and
    ``taken`` (words the mix takes, repeats counted: a multiple of ``size``).

    A source's taken words differ from its target by at most half a document.
    NULL and empty texts have size 0 and are never taken; NULL is a source of
    its own; rows that repeat a doc_id share one draw and are taken together.
    An empty table gives an empty table.
    """
    drawn = docs.withColumn("mix", F.struct(word_count(F.col("text")).alias("size"), plain_share(F.col("text")).alias("weight")))
    drawn = drawn.withColumn("mix", F.col("mix").withField("key", draw_key(F.col("doc_id"), F.col("mix.weight"), seed)))
    keys = saved(
        drawn.select("source", "doc_id", "mix.size", "mix.key").withColumn("range", F.floor(F.log2("key") * RANGES))
    )
    ranges = saved(keys.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, volume, epochs)
    targets = saved(
        targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
        .withColumn("left", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
    )

    def same_source(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    # Saved, so that the keys of one source are dealt out by range as well.
    last = saved(
        sums.join(targets, same_source(sums, targets))
        .where((F.col("left") > 0) & (F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left")))
        .select(sums["source"], "range", "before", "left")
    )
    inside = (
        keys.join(last, same_source(keys, last) & (keys["range"] == last["range"]))
        .groupBy(keys["source"], "key", "doc_id", "before", "left").agg(F.sum("size").alias("size"))
    )
    order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        inside.withColumn("to", F.col("before") + F.sum("size").over(order))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("to") - F.col("size") / 2 <= F.col("left"), F.struct("key", "doc_id"))).alias("upto"),
            F.min(F.struct("key", "doc_id")).alias("first"),
        )
    )
    plan = targets.join(cut, same_source(targets, cut), "left").select(
        targets["source"].alias("plan_source"), "source_size", "target", "passes", "upto", "first"
    )
    mine = F.struct(F.col("mix.key").alias("key"), F.col("doc_id").alias("doc_id"))
    sampled = F.when(F.col("upto").isNotNull(), mine <= F.col("upto")).otherwise(F.coalesce(mine < F.col("first"), F.lit(False)))
    return drawn.join(plan, drawn["source"].eqNullSafe(F.col("plan_source"))).select(
        *[drawn[c] for c in docs.columns if c != "mix"],
        F.struct(
            F.col("mix.size").alias("size"),
            "source_size",
            "target",
            (F.col("mix.size") * (F.col("passes") + sampled.cast("int"))).cast("long").alias("taken"),
        ).alias("mix"),
    )
