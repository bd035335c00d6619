"""Component types that are probably another type misspelt.

Types at an edit distance of one or two are found through keys that such a pair
must share, so no type is compared with all others.  Short types share a form
with at most two characters deleted.  Long ones, which have too many of these
forms, share one of three segments: two edits can't touch all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.functions import fold_type

FARTHEST = 2

#: Longest type that is compared by its deletion forms.
SHORT = 40


def _without_one(text):
    """Every form of a text with one character deleted."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _deletion_keys(types: DataFrame) -> DataFrame:
    once = _without_one(F.col("type"))
    forms = F.array_distinct(F.concat(F.array("type"), once, F.flatten(F.transform(once, _without_one))))
    short = types.where(F.length("type") <= SHORT + FARTHEST)
    return short.select("type", "rows", F.explode(forms).alias("form"))


def _segments(types: DataFrame) -> DataFrame:
    """The three segments of each long type: (size, part, form, start)."""
    size = F.length("type")
    long = types.where(size > SHORT).select("type", "rows", size.alias("size"), F.explode(F.array(*map(F.lit, range(3)))).alias("part"))
    return long.select("*", *_bounds("size"))


def _bounds(size: str) -> tuple:
    start = F.floor(F.col(size) * F.col("part") / 3).cast("int")
    end = F.floor(F.col(size) * (F.col("part") + 1) / 3).cast("int")
    return start.alias("start"), (end - start).alias("width")


def _segment_pairs(types: DataFrame) -> DataFrame:
    """Long types that contain a segment of another, equally long or shorter by
    at most two characters, at most two characters from its place there."""
    segments = _segments(types).select("type", "rows", "size", "part", F.substring("type", F.col("start") + 1, F.col("width")).alias("form"))
    shorter = F.explode(F.sequence(F.length("type") - FARTHEST, F.length("type"))).alias("size")
    probes = types.where(F.length("type") > SHORT).select("type", "rows", shorter)
    probes = probes.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("part")).select("*", *_bounds("size"))
    shifts = F.explode(F.array(*map(F.lit, range(-FARTHEST, FARTHEST + 1)))).alias("shift")
    probes = probes.select("*", shifts).where("start + shift >= 0")
    probes = probes.select("type", "rows", "size", "part", F.substring("type", F.col("start") + F.col("shift") + 1, F.col("width")).alias("form"))
    return _pairs(segments, probes, ["size", "part", "form"], F.col("a.type") != F.col("b.type"))


def _pairs(left: DataFrame, right: DataFrame, keys: list[str], unequal) -> DataFrame:
    joined = left.alias("a").join(right.alias("b"), keys).where(unequal)
    near = joined.where(F.levenshtein(F.col("a.type"), F.col("b.type"), FARTHEST) >= 0)
    return near.select(F.struct("a.rows", "a.type").alias("a"), F.struct("b.rows", "b.type").alias("b"))


def type_suggestions(component_records: DataFrame) -> DataFrame:
    """Pairs of folded types one or two edits apart; the one with more rows is
    the suggestion, and of equally common ones the smaller.  Rows without a type
    are left out."""
    per = component_records.groupBy("type").agg(F.count(F.lit(1)).alias("rows")).where(F.col("type").isNotNull())
    types = per.groupBy(fold_type("type").alias("type")).agg(F.sum("rows").alias("rows"))
    forms = _deletion_keys(types)
    pairs = _pairs(forms, forms, ["form"], F.col("a.type") < F.col("b.type")).unionByName(_segment_pairs(types))
    first_wins = (F.col("a.rows") > F.col("b.rows")) | ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.type") < F.col("b.type")))
    best, other = F.when(first_wins, F.col("a")).otherwise(F.col("b")), F.when(first_wins, F.col("b")).otherwise(F.col("a"))
    ordered = pairs.select(other.alias("t"), best.alias("s")).distinct()
    return ordered.select(
        F.col("t.type").alias("type"),
        F.col("s.type").alias("suggestion"),
        F.levenshtein("t.type", "s.type").alias("distance"),
        F.col("t.rows").alias("rows"),
        F.col("s.rows").alias("suggestion_rows"),
    )
