"""Installation hierarchy: which bike each component ultimately belongs to.

Installations are ordered edges from a component to a bike or to another
component, ordered per component by (file_name, ordinal).  The owning bike
of a component is found by an ordered depth-first search: try the edges in
order; a bike edge with a bike id answers; a component edge answers with the
target's search if that succeeds (never revisiting a component already on
the path); otherwise try the next edge.  Equivalently, among cycle-free
chains from the component ending in a bike edge, the one whose edge
positions are lexicographically smallest wins.  Timestamps play no part.

The search is distributed in three steps, each a few joins per round:

1. ``reach``: the components that can reach a bike edge at all, grown
   backwards from bike edges one level per round.  An edge into any other
   component can never answer, wherever it is tried.
2. ``pointer``: per reaching component, its first edge that is a bike edge
   or leads into ``reach``.  Following pointers is the exact search whenever
   the pointer chain ends at a bike without revisiting a component; pointer
   doubling follows all chains at once in log(depth) rounds.
3. Components whose chains loop are searched exactly, all at once: each
   walks one path by joins with the edges, steps back from dead ends, and
   takes a short cut through any target whose own pointer chain avoids the
   path.

Each round is checkpointed to the session's reliable checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.session import checkpoint_dir

#: So many component ids, about 5 MB, can go to every task.
FEW_IDS = 1 << 17


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def edges(installations: DataFrame) -> DataFrame:
    """Useful ordered edges: (src, pos, bike, dst).

    ``pos`` is (file_name, ordinal).  A bike edge has ``bike`` set (target
    type 'bike' with a non-empty bike id); a component edge has ``dst`` set
    (target type 'component' with a non-empty target other than the source).
    Other installations can never answer and are left out.
    """
    bike = F.when((F.col("target_type") == "bike") & F.col("bike_id").isNotNull() & (F.col("bike_id") != ""), F.col("bike_id"))
    dst = F.when(
        (F.col("target_type") == "component")
        & F.col("target_id").isNotNull()
        & (F.col("target_id") != "")
        & (F.col("target_id") != F.col("component_id")),
        F.col("target_id"),
    )
    e = installations.where(F.col("component_id").isNotNull()).select(
        F.col("component_id").alias("src"),
        F.struct(F.col("file_name"), F.col("ordinal")).alias("pos"),
        bike.alias("bike"),
        dst.alias("dst"),
    )
    return e.where(F.col("bike").isNotNull() | F.col("dst").isNotNull())


def first_parent(installations: DataFrame) -> DataFrame:
    """Target of each component's first installation whose target type is
    'component', even when a bike edge comes first or it was removed."""
    comp = installations.where((F.col("target_type") == "component") & F.col("component_id").isNotNull())
    return comp.groupBy("component_id").agg(
        F.min_by("target_id", F.struct("file_name", "ordinal")).alias("parent_component_id")
    )


def reach(e: DataFrame) -> DataFrame:
    """Components (``node``) from which some chain of edges ends in a bike edge."""
    delta = _checkpoint(e.where(F.col("bike").isNotNull()).select(F.col("src").alias("node")).distinct())
    found = delta
    comp = e.where(F.col("dst").isNotNull()).select("src", "dst")
    while True:
        new = (
            comp.join(delta.withColumnRenamed("node", "dst"), "dst", "left_semi")
            .select(F.col("src").alias("node"))
            .distinct()
            .join(found, "node", "left_anti")
        )
        new = _checkpoint(new)
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        delta = new


def pointers(e: DataFrame, reaching: DataFrame) -> DataFrame:
    """Per reaching component, its first edge that is a bike edge or leads into
    ``reaching``: (node, bike, dst)."""
    into = e.where(F.col("dst").isNotNull()).join(reaching.withColumnRenamed("node", "dst"), "dst", "left_semi")
    cand = e.where(F.col("bike").isNotNull()).unionByName(into.select("src", "pos", "bike", "dst"))
    return cand.groupBy(F.col("src").alias("node")).agg(F.min_by(F.struct("bike", "dst"), F.col("pos")).alias("p")).select(
        "node", "p.bike", "p.dst"
    )


def follow_pointers(ptr: DataFrame) -> DataFrame:
    """Follow every pointer chain by doubling.

    Returns (node, state, bike, path): state 'done' with the bike and the
    chain of components from node to the one whose bike edge answered, or
    'loop' when the chain comes back to a component it already passed.
    """
    state = _checkpoint(
        ptr.select(
            "node",
            F.when(F.col("bike").isNotNull(), F.lit("done")).otherwise(F.lit("walk")).alias("state"),
            "bike",
            F.col("dst").alias("cur"),
            F.array(F.col("node")).alias("path"),
        )
    )
    while True:
        walking = state.where(F.col("state") == "walk")
        if walking.isEmpty():
            return state.select("node", "state", "bike", "path")
        nxt = state.select(
            F.col("node").alias("cur"),
            F.col("state").alias("n_state"),
            F.col("bike").alias("n_bike"),
            F.col("cur").alias("n_cur"),
            F.col("path").alias("n_path"),
        )
        stepped = walking.join(nxt, "cur", "left")
        merged = F.concat(F.col("path"), F.col("n_path"))
        repeats = F.size(F.array_distinct(merged)) < F.size(merged)
        new_state = (
            F.when(F.col("n_state").isNull(), F.lit("loop"))
            .when(F.col("n_state") == "loop", F.lit("loop"))
            .when(repeats, F.lit("loop"))
            .otherwise(F.col("n_state"))
        )
        advanced = stepped.select(
            "node",
            new_state.alias("state"),
            F.when(F.col("n_state") == "done", F.col("n_bike")).alias("bike"),
            F.col("n_cur").alias("cur"),
            merged.alias("path"),
        )
        settled = state.where(F.col("state") != "walk")
        state = _checkpoint(settled.unionByName(advanced))


def edges_from(at: DataFrame, useful: DataFrame) -> DataFrame:
    """The edges that leave the components ``at``.  Few components are sent to
    the edges, so that a round does not move all edges for them."""
    ids = _checkpoint(at.distinct())
    few = ids.count() <= FEW_IDS
    return useful.join(F.broadcast(ids) if few else ids, "at", "left_semi")


def search_loops(e: DataFrame, reaching: DataFrame, chains: DataFrame) -> DataFrame:
    """Exact ordered search for components whose pointer chain loops.

    Returns (node, bike, path).  Each start walks one path, a step per round:
    on to the target of its first edge that is neither on the path nor a dead
    end, or back when there is none, which makes the last component a dead end.
    Dead ends stay dead: a way out of one that opened up after stepping back
    would also have been a way out of the component stepped back from.  So
    every start keeps one row and visits a component at most once, however
    tangled the installations are.
    """
    starts = _checkpoint(chains.where(F.col("state") == "loop").select(F.col("node").alias("start")))
    into = e.where(F.col("dst").isNotNull()).join(reaching.withColumnRenamed("node", "dst"), "dst", "left_semi")
    useful = e.where(F.col("bike").isNotNull()).unionByName(into).withColumnRenamed("src", "at")
    done = chains.where(F.col("state") == "done").select(
        F.col("node").alias("dst"), F.col("bike").alias("d_bike"), F.col("path").alias("d_path")
    )
    walks = starts.select(
        "start", F.array("start").alias("path"), F.array().cast("array<string>").alias("dead"), F.lit(None).cast("string").alias("bike")
    )
    if starts.isEmpty():
        return walks.select(F.col("start").alias("node"), "bike", "path")
    useful = _checkpoint(useful.join(done, "dst", "left"))
    walks = _checkpoint(walks)
    while not walks.where(F.col("bike").isNull()).isEmpty():
        open_ = walks.where(F.col("bike").isNull()).select("start", "path", "dead", F.element_at("path", -1).alias("at"))
        free = ~F.array_contains("path", F.col("dst")) & ~F.array_contains("dead", F.col("dst"))
        step = (
            open_.join(edges_from(open_.select("at"), useful), "at", "left")
            .groupBy("start")
            .agg(
                F.any_value("path").alias("path"),
                F.any_value("dead").alias("dead"),
                F.min_by(F.struct("bike", "dst", "d_bike", "d_path"), F.when(F.col("bike").isNotNull() | free, F.col("pos"))).alias("n"),
            )
        )
        clear = F.col("n.d_bike").isNotNull() & ~F.arrays_overlap("path", "n.d_path")
        back = F.col("n").isNull()
        moved = step.select(
            "start",
            F.when(back, F.slice("path", F.lit(1), F.size("path") - 1))
            .when(F.col("n.bike").isNotNull(), F.col("path"))
            .when(clear, F.concat("path", "n.d_path"))
            .otherwise(F.concat("path", F.array("n.dst")))
            .alias("path"),
            F.when(back, F.concat("dead", F.array(F.element_at("path", -1)))).otherwise(F.col("dead")).alias("dead"),
            F.coalesce("n.bike", F.when(clear, F.col("n.d_bike"))).alias("bike"),
        )
        walks = _checkpoint(walks.where(F.col("bike").isNotNull()).unionByName(moved))
    return walks.select(F.col("start").alias("node"), "bike", "path")


def ancestry(installations: DataFrame) -> DataFrame:
    """Resolved chains: (component_id, bike_id, depth, path) for every
    component whose ordered search ends at a bike."""
    e = _checkpoint(edges(installations))
    reaching = reach(e)
    chains = follow_pointers(pointers(e, reaching))
    direct = chains.where(F.col("state") == "done").select("node", "bike", "path")
    looped = search_loops(e, reaching, chains)
    resolved = direct.unionByName(looped)
    return resolved.select(
        F.col("node").alias("component_id"),
        F.col("bike").alias("bike_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "path",
    )


def resolve_bike(installations: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """One row per component with installations: the bike its ordered search
    ends at, NULL when it reaches none."""
    if resolved is None:
        resolved = ancestry(installations)
    nodes = installations.where(F.col("component_id").isNotNull()).select("component_id").distinct()
    return nodes.join(resolved.select("component_id", "bike_id"), "component_id", "left")


def bike_assembly_counts(resolved: DataFrame) -> DataFrame:
    """Per bike: components resolving to it, directly (depth 0) and nested."""
    return resolved.groupBy("bike_id").agg(
        F.count("*").alias("components"),
        F.count_if(F.col("depth") == 0).alias("direct"),
        F.count_if(F.col("depth") >= 1).alias("nested"),
        F.max("depth").cast("int").alias("max_depth"),
    )


def component_graph(installations: DataFrame) -> DataFrame:
    """Distinct directed component-to-component edges (src, dst), removed
    installations included."""
    valid = (F.col("target_type") == "component") & F.col("target_id").isNotNull() & (F.col("target_id") != "")
    return (
        installations.where(valid & F.col("component_id").isNotNull())
        .select(F.col("component_id").alias("src"), F.col("target_id").alias("dst"))
        .distinct()
    )


def _propagate_min(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Iterate label = min(own label, labels of predecessors) to a fixed point.

    ``graph`` is (src, dst); ``labels`` is (node, label), every label being a
    node that reaches the labelled node.  Each round offers labels along the
    edges, then jumps every label to its own label's label: that node also
    reaches the labelled node, so the fixed point is unchanged while long
    chains converge in about log(length) rounds instead of length rounds.
    """
    labels = _checkpoint(labels)
    while True:
        offered = graph.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("offer")
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"), F.col("label").alias("before")
        )
        lookup = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(lookup, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label"), "before"
        )
        updated = _checkpoint(jumped.withColumn("changed", F.col("label") < F.col("before")).drop("before"))
        if updated.where(F.col("changed")).isEmpty():
            return updated.select("node", "label")
        labels = updated.select("node", "label")


def assembly_groups(installations: DataFrame) -> DataFrame:
    """Connected parts of the undirected component graph with two or more
    nodes: group_id is the smallest id in the part."""
    g = component_graph(installations).where(F.col("src") != F.col("dst"))
    both = g.unionByName(g.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    nodes = both.select(F.col("src").alias("node")).distinct()
    labels = _propagate_min(both, nodes.select("node", F.col("node").alias("label")))
    sized = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sized, "label").select(
        F.col("node").alias("component_id"), F.col("label").alias("group_id"), "group_size"
    )


def _trim(graph: DataFrame) -> DataFrame:
    """Drop edges touching nodes with no incoming or no outgoing edge, until
    none is left; such nodes lie on no cycle."""
    graph = _checkpoint(graph)
    while True:
        outs = graph.select(F.col("src").alias("n")).distinct()
        ins = graph.select(F.col("dst").alias("n")).distinct()
        both = outs.join(ins, "n", "left_semi")
        kept = graph.join(both.withColumnRenamed("n", "src"), "src", "left_semi").join(
            both.withColumnRenamed("n", "dst"), "dst", "left_semi"
        )
        kept = _checkpoint(kept.select("src", "dst"))
        if kept.count() == graph.count():
            return kept
        graph = kept


def installation_cycles(installations: DataFrame) -> DataFrame:
    """Components on directed cycles of component-on-component installations.

    Strongly connected parts are found by colouring: after trimming nodes
    that cannot lie on a cycle, each node takes the smallest id that reaches
    it; a node whose colour is its own id is a root, and its part is the
    nodes of that colour from which the root is reachable within the colour.
    Parts found are removed and the rest is coloured again.
    """
    g = component_graph(installations)
    selfloops = g.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    remaining = _trim(g.where(F.col("src") != F.col("dst")))
    parts = None
    while not remaining.isEmpty():
        nodes = remaining.select(F.col("src").alias("node")).union(remaining.select(F.col("dst").alias("node"))).distinct()
        colour = _propagate_min(remaining, nodes.select("node", F.col("node").alias("label")))
        same = (
            remaining.join(colour.select(F.col("node").alias("src"), F.col("label").alias("ls")), "src")
            .join(colour.select(F.col("node").alias("dst"), F.col("label").alias("ld")), "dst")
            .where(F.col("ls") == F.col("ld"))
            .select("src", "dst", F.col("ls").alias("label"))
        )
        found = _checkpoint(colour.where(F.col("node") == F.col("label")).select("node", "label"))
        frontier = found
        while True:
            back = (
                same.join(frontier.select(F.col("node").alias("dst"), "label"), ["dst", "label"])
                .select(F.col("src").alias("node"), "label")
                .distinct()
                .join(found, ["node", "label"], "left_anti")
            )
            back = _checkpoint(back)
            if back.isEmpty():
                break
            found = _checkpoint(found.unionByName(back))
            frontier = back
        parts = found if parts is None else _checkpoint(parts.unionByName(found))
        done_nodes = found.select("node")
        remaining = _trim(
            remaining.join(done_nodes.withColumnRenamed("node", "src"), "src", "left_anti").join(
                done_nodes.withColumnRenamed("node", "dst"), "dst", "left_anti"
            )
        )
    spark = installations.sparkSession
    if parts is None:
        parts = spark.createDataFrame([], "node string, label string")
    sized = parts.groupBy("label").agg(F.count("*").alias("group_size"))
    cyclic = parts.join(sized, "label").where(F.col("group_size") >= 2).select("node", "label", "group_size")
    singles = selfloops.join(cyclic.select("node"), "node", "left_anti").select(
        "node", F.col("node").alias("label"), F.lit(1).cast("long").alias("group_size")
    )
    return cyclic.unionByName(singles).select(
        F.col("node").alias("component_id"), F.col("label").alias("cycle_group"), "group_size"
    )
