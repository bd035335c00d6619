"""Bike resolution, parents, cycles and assemblies against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cranklog.operators import hierarchy

SCHEMA = "file_name string, ordinal int, id string, component_id string, target_type string, target_id string, bike_id string"


def frame(spark, edges):
    """edges: (component, target_type, target, bike_id) in order; each
    component's edges share one file and are numbered in order."""
    rows, seen = [], defaultdict(int)
    for i, (c, t, target, bike) in enumerate(edges):
        rows.append((f"{c}--x.json", seen[c], f"i{i}", c, t, target, bike))
        seen[c] += 1
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(edges):
    by = defaultdict(list)
    for c, t, target, bike in edges:
        by[c].append((t, target, bike))

    def search(c, path):
        if c in path:
            return None
        for t, target, bike in by.get(c, []):
            if t == "bike" and bike:
                return bike, path + [c]
            if t == "component" and target:
                found = search(target, path + [c])
                if found:
                    return found
        return None

    return {c: search(c, []) for c in by}


def resolve(spark, edges):
    inst = frame(spark, edges)
    anc = {r.component_id: (r.bike_id, list(r.path), r.depth) for r in hierarchy.ancestry(inst).collect()}
    res = {r.component_id: r.bike_id for r in hierarchy.resolve_bike(inst).collect()}
    return anc, res


def test_dead_end_then_bike(spark):
    anc, res = resolve(spark, [("A", "component", "Z", ""), ("A", "bike", "b1", "b1")])
    assert res == {"A": "b1"} and anc["A"] == ("b1", ["A"], 0)


def test_depth_first_not_shortest(spark):
    anc, res = resolve(spark, [("A", "component", "B", ""), ("A", "bike", "b1", "b1"), ("B", "bike", "b2", "b2")])
    assert res["A"] == "b2" and anc["A"] == ("b2", ["A", "B"], 1)


def test_looping_pointers(spark):
    edges = [("A", "component", "B", ""), ("A", "bike", "b1", "b1"), ("B", "component", "A", ""), ("B", "bike", "b2", "b2")]
    _, res = resolve(spark, edges)
    assert res == {"A": "b2", "B": "b1"}


def test_empty_bike_id_is_skipped(spark):
    _, res = resolve(spark, [("A", "bike", "b9", ""), ("A", "bike", "b1", None), ("A", "bike", "b2", "b2")])
    assert res == {"A": "b2"}


def test_pure_cycle_resolves_to_nothing(spark):
    anc, res = resolve(spark, [("A", "component", "B", ""), ("B", "component", "A", ""), ("C", "component", "C", "")])
    assert res == {"A": None, "B": None, "C": None} and anc == {}


def random_graph(rng, prefix, n):
    nodes = [f"{prefix}n{i}" for i in range(n)]
    edges = []
    for node in nodes:
        for _ in range(rng.randint(0, 3)):
            roll = rng.random()
            if roll < 0.25:
                edges.append((node, "bike", "x", rng.choice([f"{prefix}b{rng.randint(0, 2)}", "", None])))
            elif roll < 0.95:
                edges.append((node, "component", rng.choice(nodes + [f"{prefix}ghost", ""]), ""))
            else:
                edges.append((node, "component", None, ""))
    return edges


def test_random_cyclic_graphs_match_depth_first_search(spark):
    rng = random.Random(7)
    edges = []
    for g in range(400):
        edges += random_graph(rng, f"g{g}.", rng.randint(2, 7))
    expected = brute_force(edges)
    anc, res = resolve(spark, edges)
    assert set(res) == set(expected)
    for c, want in expected.items():
        if want is None:
            assert res[c] is None and c not in anc, c
        else:
            assert res[c] == want[0], c
            assert anc[c][:2] == (want[0], want[1]), c
            assert anc[c][2] == len(want[1]) - 1


def test_first_parent_takes_first_component_edge(spark):
    inst = frame(spark, [("A", "bike", "b1", "b1"), ("A", "component", "P", ""), ("A", "component", "Q", ""), ("B", "bike", "b1", "b1")])
    got = {r.component_id: r.parent_component_id for r in hierarchy.first_parent(inst).collect()}
    assert got == {"A": "P"}


def components_on_cycles(edges):
    succ = defaultdict(set)
    for c, t, target, _ in edges:
        if t == "component" and target:
            succ[c].add(target)

    def reach(a):
        seen, todo = set(), [a]
        while todo:
            for n in succ.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return seen

    r = {a: reach(a) for a in list(succ)}
    out = {}
    for a in r:
        if a in r[a]:
            part = {b for b in r if b in r[a] and a in r.get(b, set())} | {a}
            out[a] = (min(part), len(part))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_cycles_match_reachability(spark, seed):
    rng = random.Random(seed)
    edges = []
    for g in range(150):
        edges += random_graph(rng, f"s{seed}g{g}.", rng.randint(2, 8))
    got = {r.component_id: (r.cycle_group, r.group_size) for r in hierarchy.installation_cycles(frame(spark, edges)).collect()}
    assert got == components_on_cycles(edges)


def test_assembly_groups_are_connected_parts(spark):
    edges = [("A", "component", "B", ""), ("C", "component", "B", ""), ("D", "component", "E", ""), ("F", "bike", "b", "b"), ("G", "component", "G", "")]
    got = {r.component_id: (r.group_id, r.group_size) for r in hierarchy.assembly_groups(frame(spark, edges)).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}


def test_long_chain_assembly_and_cycle(spark):
    n = 200
    chain = [(f"L{i:04d}", "component", f"L{i + 1:04d}", "") for i in range(n)]
    inst = frame(spark, chain)
    groups = {r.component_id: (r.group_id, r.group_size) for r in hierarchy.assembly_groups(inst).collect()}
    assert len(groups) == n + 1 and groups[f"L{n:04d}"] == ("L0000", n + 1)
    m = 12
    loop = [(f"R{i:04d}", "component", f"R{(i + 1) % m:04d}", "") for i in range(m)]
    cycles = {r.component_id: (r.cycle_group, r.group_size) for r in hierarchy.installation_cycles(frame(spark, loop)).collect()}
    assert cycles == {f"R{i:04d}": ("R0000", m) for i in range(m)}


def test_ladder_of_tangled_components(spark):
    # Two rails with rungs both ways: the number of cycle-free paths doubles with every rung.
    n = 10
    edges = []
    for i in range(n):
        for rail, other in (("A", "B"), ("B", "A")):
            edges.append((f"{rail}{i:02d}", "component", f"{other}{i:02d}", ""))
            if i + 1 < n:
                edges.append((f"{rail}{i:02d}", "component", f"{rail}{i + 1:02d}", ""))
            if i:
                edges.append((f"{rail}{i:02d}", "component", f"{rail}{i - 1:02d}", ""))
    edges.append(("A00", "bike", "b1", "b1"))
    got = {r.component_id: r.bike_id for r in hierarchy.resolve_bike(frame(spark, edges)).collect()}
    assert got == {f"{rail}{i:02d}": "b1" for rail in "AB" for i in range(n)}


def test_few_components_are_sent_to_the_edges(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        useful = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "at string, dst string")
        found = hierarchy.edges_from(spark.createDataFrame([("a",), ("a",)], "at string"), useful)
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        assert sorted(map(tuple, found.collect())) == [("a", "b"), ("a", "c")]
    finally:
        spark.conf.set(threshold, before)
