"""Allow or block pages by their addresses.

Rules decide the hosts and paths that they name.  For all other addresses,
gradient-boosted trees decide, which learn from the addresses that the rules
decide how wanted and unwanted ones are built.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cranklog.llm.shared import saved, share

ALLOW, BLOCK = "allow", "block"

#: About so many labelled addresses are used for fitting.
FIT_ROWS = 20_000

FEATURES = [
    "length", "host_length", "host_depth", "path_depth", "digit_ratio", "mark_ratio", "entropy", "parameters",
    "suffix_share", "suffix_length", "suffix_digits", "suffix_blocked",
]


class Rule(NamedTuple):
    """What to do with a host, all its subdomains, and paths that start like this."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def lowered(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = F.coalesce(url, F.lit(""))
    return lowered(F.regexp_extract(found, pattern, 1)), F.regexp_extract(found, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """A field of the longest rule that fits, else NULL.  Of equally long ones the
    first counts."""
    out = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.lit(getattr(rule, field))).otherwise(out)
    return out


def entropy(text: Column) -> Column:
    """Bits per character, from how often each character occurs in the text."""
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("total"))

    def bits(run: Column) -> Column:
        return F.when(run > 0, run * F.log2(run)).otherwise(0.0)

    def count(state: Column, char: Column) -> Column:
        same = state["last"] == char
        return F.struct(
            char.alias("last"), F.when(same, state["run"] + 1).otherwise(1.0).alias("run"),
            F.when(same, state["total"]).otherwise(state["total"] + bits(state["run"])).alias("total"),
        )

    size = F.length(text)
    summed = F.aggregate(F.array_sort(F.split(text, "")), start, count, lambda s: s["total"] + bits(s["run"]))
    return F.when(size > 0, F.log2(size) - summed / size).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds what the text of ``url``, ``host`` and ``path`` looks like, and the
    host's last label as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)

    def count(text: Column, kind: str) -> Column:
        return F.length(F.regexp_replace(text, f"(?s)[^{kind}]", "")).cast("double")

    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_depth": count(F.col("host"), "."),
        "path_depth": count(F.col("path"), "/"),
        "digit_ratio": count(url, "0-9") / size,
        "mark_ratio": count(url, "-_%@~") / size,
        "entropy": entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1),
        "suffix": F.substring_index("host", ".", -1),
    })


def suffix_statistics(featured: DataFrame) -> DataFrame:
    """Per suffix: its share of all addresses, what they look like on average, and
    the share of unwanted ones among its labelled addresses, drawn towards that of
    all where there are few."""
    sums = saved(featured.groupBy("suffix").agg(
        F.count("*").alias("n"), F.avg("length").alias("suffix_length"), F.avg("digit_ratio").alias("suffix_digits"),
        F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked"),
    ))
    total, labelled, blocked = sums.agg(F.sum("n"), F.sum("labelled"), F.sum("blocked")).first()
    usual = blocked / labelled if labelled else 0.5
    return sums.select(
        "suffix", (F.col("n") / (total or 1)).alias("suffix_share"), "suffix_length", "suffix_digits",
        ((F.col("blocked") + 10 * usual) / (F.col("labelled") + 10)).alias("suffix_blocked"),
    )


def judge_urls(pages: DataFrame, rules: list[Rule], fit_rows: int = FIT_ROWS) -> DataFrame:
    """Judge the ``url`` of every page: adds ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; its text is in ``rule``.  Where none fits,
    ``rule`` is NULL and the trees decide, fitted on about ``fit_rows`` of the
    addresses that rules decided, always the same ones.  If those are all wanted or
    all unwanted, or there are none, there is nothing to learn and every other
    address gets the verdict that they share, or else is allowed.  A NULL or
    malformed url has an empty host and path and is judged like any other.
    Columns of the pages with the names of added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in added]
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.struct(*kept).alias("page"), "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumns({c: matching_rule(F.col("host"), F.col("path"), rules, f) for c, f in (("rule", "text"), ("ruled", "verdict"))})
    urls = urls.withColumn("label", (F.col("ruled") == BLOCK).cast("double"))
    counts = {r.label: r["count"] for r in urls.where("label IS NOT NULL").groupBy("label").count().collect()}
    if len(counts) < 2:
        other = F.lit(BLOCK if 1.0 in counts else ALLOW)
        return urls.select("page.*", "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"))

    featured = lexical_features(urls)
    statistics = suffix_statistics(featured)
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    part = min(1.0, fit_rows / sum(counts.values()))
    sample = featured.where("label IS NOT NULL").where(share(F.col("url"), part, 12)).drop("page").join(statistics, "suffix")
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, seed=12).fit(inputs.transform(sample).select("features", "label"))
    judged = trees.transform(inputs.transform(featured.join(statistics, "suffix")))
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page.*", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
