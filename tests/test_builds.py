"""Bikes of the same build are found by shape and types alone.  All bikes are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from cranklog.operators import builds

COMPONENTS = "run_id long, id string, type string, status string, bike_id string"


def nested(part, below, types):
    """A component's tree as a nested tuple with siblings in a fixed order."""
    return (types.get(part, "bike"), tuple(sorted((nested(p, below, types) for p in below[part]), key=repr)))


def plain_builds(bikes, components, parents):
    trees, found = {}, {}
    for run, bike, user in bikes:
        own = {i: t for r, i, t, s, b in components if (r, b, s) == (run, bike, "installed")}
        above = {i: parents.get(i) if parents.get(i) in own else None for i in own}
        below = defaultdict(list)
        for i, p in above.items():
            below[p].append(i)

        def leads(i):
            for _ in own:
                i = above[i] if i is not None else None
            return i is None

        looped = not all(leads(i) for i in own)
        trees[run, bike] = None if looped else nested(None, below, own)
        found[run, bike] = (user, len(own), looped)
    out = []
    for (run, bike), tree in trees.items():
        alike = [b for (_, b), t in trees.items() if t == tree]
        out.append((run, bike, *found[run, bike], *((None, None) if tree is None else (min(alike), len(alike)))))
    return sorted(out)


def check(spark, bikes, components, parents):
    got = builds.same_builds(
        spark.createDataFrame(bikes, "run_id long, id string, user_id string"),
        spark.createDataFrame(components, COMPONENTS),
        spark.createDataFrame(list(parents.items()), "component_id string, parent_component_id string"),
    )
    found = sorted(map(tuple, got.collect()))
    assert found == plain_builds(bikes, components, parents)
    return {r[1]: r[3:] for r in found}


def test_random_bikes_with_loops(spark):
    rng = random.Random(4)
    bikes = [(i % 3, f"b{i:02}", f"u{i % 3}") for i in range(90)]
    components, parents = [], {}
    for run, bike, _ in bikes:
        ids = [f"{bike}-{rng.random()}" for _ in range(rng.randint(0, 4))]
        for i in ids:
            status = rng.choice(["installed"] * 6 + ["retired"])
            components.append((run, i, rng.choice(["wheel", None]), status, bike))
            parents[i] = rng.choice([*ids, None, None, "elsewhere"])
    found = check(spark, bikes, components, parents)
    assert any(looped for _, looped, _, _ in found.values())
    assert any(alike and alike > 1 and parts > 1 for parts, _, _, alike in found.values())


def test_equal_types_mounted_differently_are_other_builds(spark):
    bikes = [(1, b, "u") for b in "abcd"]
    components = [(1, f"{b}{n}", t, "installed", b) for b in "abc" for n, t in enumerate(["wheel", "wheel", "tire", "tire"])]
    # Bikes a and c have a tire on each wheel, bike b both on one.
    parents = {"a2": "a0", "a3": "a1", "b2": "b0", "b3": "b0", "c2": "c1", "c3": "c0"}
    found = check(spark, bikes, components, parents)
    assert found == {"a": (4, False, "a", 2), "b": (4, False, "b", 1), "c": (4, False, "a", 2), "d": (0, False, "d", 1)}


def test_no_components_at_all(spark):
    assert check(spark, [(1, "a", "u"), (2, "b", "v")], [], {}) == {"a": (0, False, "a", 2), "b": (0, False, "a", 2)}
