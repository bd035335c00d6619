"""Groups that span many tasks are numbered and hashed like those in one."""

from __future__ import annotations

from cranklog.llm.ordered_groups import ordered_groups


def test_places_and_hashes_across_tasks(spark):
    groups = [(1, i) for i in range(5000)] + [(g, i) for g in (2, 3) for i in range(3)] + [(4, i) for i in range(4000)]
    rows = spark.createDataFrame([(g, i, i % 11) for g, i in groups], "g long, i long, x long")
    found = {}
    for parts in (1, 13):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found[parts] = sorted(map(tuple, ordered_groups(rows.repartition(3), ["g"], ["i"], ["x"]).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[1] == found[13]
    assert [(r[0], r[1]) for r in found[13]] == sorted(groups)
    assert [r[3] for r in found[13]] == list(range(len(groups)))
    assert all(r[4] == r[1] + 1 for r in found[13])
    # Groups with the same first values have the same running hashes.
    first, last = ({r[1]: r[5:] for r in found[13] if r[0] == g} for g in (1, 4))
    assert all(first[i] == last[i] for i in last) and len(set(first.values())) == len(first)
