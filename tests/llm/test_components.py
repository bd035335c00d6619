"""Components of graphs, found in one task and over many."""

import random

import pytest

from cranklog.llm import shared


def smallest_members(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("few", [0, 5, 1 << 14])
def test_links_added_in_turns_join_components(spark, monkeypatch, few):
    monkeypatch.setattr(shared, "FEW_EDGES", few)
    draw = random.Random(few)
    nodes = draw.sample(range(-500, 500), 60)
    chain = list(zip(nodes[:12], nodes[1:12]))
    turns = [chain + [(nodes[20], nodes[20])], [(draw.choice(nodes), draw.choice(nodes)) for _ in range(25)]]
    roots = spark.createDataFrame([(n, n) for n in nodes], "node long, root long")
    for turn, links in enumerate(turns, 1):
        roots = shared.merged(roots, spark.createDataFrame(links, "a long, b long"))
        assert dict(map(tuple, roots.collect())) == smallest_members(nodes, sum(turns[:turn], []))
        assert roots.count() == len(nodes)
