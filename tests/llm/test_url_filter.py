"""Rules against a plain version of them; trees on addresses held out from them.

All addresses are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cranklog.llm import jobs
from cranklog.llm.url_filter import Rule, entropy, judge_urls

SCHEMA = "page_id long, url string, verdict string, length string"


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def plain_rule(host, path):
    fits = [r for r in jobs.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.text), default=None)


def test_rules_equal_plain_ones(spark, tmp_path):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "com", "xcom", "a.net", "net", "b.org", "É.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/x?y=/fr/", "/es/1#top", "?/en/", "#://net/fr/", "/fr/://a.org/", "/de/\n/x"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no address", "://a.com/x", "http://a.com/" + "x" * 100_000, "https://a.net/es/"]
    rows = [(i, u, "x", "y") for i, u in enumerate(urls + urls[:5])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    found = jobs.page_verdicts(spark, str(tmp_path))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    found = {r.page_id: r for r in found.collect()}
    assert len(found) == len(rows)
    for i, url, *_ in rows:
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule and rule.text)
        assert found[i].verdict == (rule.verdict if rule else found[i].verdict) and found[i].verdict in ("allow", "block")


def test_trees_judge_unruled_addresses(spark):
    rng = random.Random(3)

    def url(host, bad):
        words = "".join(rng.choice("abcdefgh") for _ in range(8))
        tail = "".join(rng.choice("0123456789") for _ in range(14)) + "?a=1&b=2&c=3" if bad else words
        return f"https://{words}.{host}/{tail}"

    rows = [(i, url(["good.org", "bad.org", "other.org"][i % 3], (i % 3 == 1) or (i % 6 == 2)), "old", "z") for i in range(1800)]
    judged = judge_urls(spark.createDataFrame(rows, SCHEMA), [Rule("allow", "good.org"), Rule("block", "bad.org")])
    assert judged.columns == ["page_id", "url", "length", "host", "path", "rule", "verdict"]
    assert not re.search("Python|Pandas|Arrow", judged._jdf.queryExecution().executedPlan().toString())
    new = [r for r in judged.collect() if r.rule is None]
    right = sum((r.verdict == "block") == (r.page_id % 6 == 2) for r in new)
    assert len(new) == 600 and right / len(new) > 0.95


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "x", "x"), (2, "http://b.net/", "x", "x")], SCHEMA)
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert {r.verdict for r in judge_urls(pages, [Rule("block", "org")]).collect()} == {"block"}
    assert judge_urls(pages.limit(0), jobs.URL_RULES).collect() == []


def test_entropy(spark):
    texts = ["", "a", "abab", "https://example.org/a?b=c"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(entropy(F.col("t"))).collect()]
    for text, bits in zip(texts, found):
        shares = [n / len(text) for n in Counter(text).values()]
        assert math.isclose(bits, -sum(p * math.log2(p) for p in shares), abs_tol=1e-9)
