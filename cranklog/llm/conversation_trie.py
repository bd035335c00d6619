"""What conversations share at their start: the trie of their prefixes.

A node of the trie is a sequence of turns with which at least one conversation
starts.  Texts stay where they are: a node is known by a 128-bit hash of its
turns.

Totals over whole subtrees come from an Euler tour, which enters and leaves
every node once, children between.  The tour is a linked list of arcs; ranking
that list gives, for every arc, the sums of all arcs up to it, and a subtree's
total is what its tour adds between entering and leaving its top.  Neither the
depth of the trie nor the number of a node's children matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cranklog.llm.ordered_groups import ordered_groups
from cranklog.llm.shared import saved

#: A list of at most so many links is ranked in one task.
SHORT_LIST = 1 << 14

#: Ids joined in one piece of text before hashing.
PIECE = 4096


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns without their texts: (conv_id, place, a, b, chars).

    ``place`` counts from 1 by turn, NULL first; turns with one number follow
    each other by role and the start of their text.  ``a`` and ``b`` are hashes
    of role and text, ``chars`` the text's length.  NULL roles and texts count as
    empty; rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    thin = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("chars"),
    )
    return ordered_groups(thin, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "start", "a"]).select("conv_id", "place", "a", "b", "chars")


def branched(turns: DataFrame, origin: Column, shared: Column, most: int) -> DataFrame:
    """Conversations that begin with the first turns of another one.

    The first ``shared`` turns (at most ``most``) of every conversation are
    replaced by those of the conversation ``origin``, or by all it has, if fewer.
    Both are expressions over ``conv_id``.
    """
    branches = turns.where("place = 1").select("conv_id", origin.alias("origin"), shared.alias("shared"))
    heads = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "origin")
    opening = branches.join(heads, "origin").where("place <= shared").select("conv_id", "place", "a", "b", "chars")
    return opening.union(turns.where(F.col("place") > shared).withColumn("place", F.col("place") + most))


def _link_sums(links: DataFrame) -> DataFrame:
    """For every link of a list, the sums of ``leaves`` and ``saved`` from the
    list's start up to it: (id, leaves, saved).

    ``links`` has ``id``, ``previous``, ``next`` (-1 at the ends) and the two
    values.  Every round takes out the links whose hash is smaller than those of
    both neighbours, about a third, and hands their values on; the short list
    that remains is added up, and the links return in reverse order.
    """
    columns, taken = ["id", "previous", "next", "leaves", "saved"], []
    links = saved(links.select(columns))
    while links.count() > SHORT_LIST:
        own, *others = (F.xxhash64(F.col(c), F.lit(len(taken))) for c in ("id", "previous", "next"))
        least = (F.col("previous") >= 0) & (own < others[0]) & ((own < others[1]) | (F.col("next") < 0))
        out, none = links.where(least), F.lit(None).cast("long")
        taken.append(out)
        rest = links.where(~least).select(*columns, none.alias("new_previous"), none.alias("new_next"))
        to_previous = out.select(F.col("previous").alias("id"), none, none, F.lit(0), F.lit(0), none, "next")
        to_next = out.where("next >= 0").select(F.col("next").alias("id"), none, none, "leaves", "saved", "previous", none)
        links = saved(
            rest.union(to_previous).union(to_next).groupBy("id").agg(
                F.coalesce(F.max("new_previous"), F.max("previous")).alias("previous"),
                F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
                F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
            )
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, following, *values = (table.column(c).to_numpy() for c in ("id", "next", "leaves", "saved"))
        at = {int(x): i for i, x in enumerate(ids)}
        order, here = [], int(np.flatnonzero(table.column("previous").to_numpy() < 0)[0])
        while here is not None:
            order.append(here)
            here = at.get(int(following[here]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[order], *(np.cumsum(v[order]) for v in values))], ["id", "leaves", "saved"])

    sums = saved(links.repartition(1).mapInArrow(add_up, "id long, leaves long, saved long"))
    for out in reversed(taken):
        before = sums.select(F.col("id").alias("previous"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        back = out.join(before, "previous").select("id", (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("s")).alias("saved"))
        sums = saved(sums.union(back))
    return sums


def _digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each node's members, joined by commas.

    Ids are joined in pieces, each by its own task, and the pieces of a node are
    hashed one after the other.
    """
    placed = ordered_groups(members, ["a", "b"], ["conv_id"])
    pieces = placed.groupBy("a", "b", F.floor((F.col("place") - 1) / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(*node, state.hexdigest())])

    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def prefix_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The prefix trie of conversations, one row per node.

    ``turns`` are those of ``ordered_turns`` or ``branched``; ``ids`` has the
    conv_id of every conversation once, also of those without turns.  Columns:
    ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the same of
    the parent (NULL for the root); ``n_convs``, the members; ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, the characters
    that need not be processed again in the subtree if each node's last turn is
    processed once; ``ends_sha256``, which conversations end at the node.  Without
    conversations there is no node, not even the root.
    """
    path = saved(ordered_groups(turns.withColumnRenamed("place", "at"), ["conv_id"], ["at"], ["a", "b"]).select(
        "conv_id", F.col("place").alias("depth"), F.col("a_with").alias("a"), F.col("b_with").alias("b"),
        F.col("a_without").alias("up_a"), F.col("b_without").alias("up_b"), "chars",
    ))
    zero = F.lit(0).cast("long")
    # The root is the only child of a node that doesn't exist.
    path = path.union(ids.select("conv_id", zero, zero, zero, F.lit(-1).cast("long"), F.lit(-1).cast("long"), zero))
    nodes = path.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "chars"))
    )
    if nodes.isEmpty():
        return nodes.select("conv_id", "depth", F.lit(0).cast("long").alias("parent_conv_id"), "n_convs", *(zero.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")), F.lit("").alias("ends_sha256"))

    # Siblings are numbered one after the other.
    nodes = saved(ordered_groups(nodes, ["up_a", "up_b"], ["conv_id"]))
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.min("row").alias("first"), F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]))
    parents = nodes.select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("row").alias("up"), F.col("conv_id").alias("parent_conv_id"),
        (F.col("first") + F.col("n_children") - 1).alias("youngest"),
    )
    nodes = saved(nodes.join(parents, ["up_a", "up_b"], "left"))

    def entering(row: Column) -> Column:
        return row * 2

    def leaving(row: Column) -> Column:
        return row * 2 + 1

    row, up, first, parted, root = F.col("row"), F.col("up"), F.col("first"), F.col("n_children") > 0, F.col("depth") == 0
    enter = F.struct(
        entering(row).alias("id"),
        F.when(root, -1).when(F.col("place") == 1, entering(up)).otherwise(leaving(row - 1)).alias("previous"),
        F.when(parted, entering(first)).otherwise(leaving(row)).alias("next"),
        (~parted).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    leave = F.struct(
        leaving(row).alias("id"),
        F.when(parted, leaving(first + F.col("n_children") - 1)).otherwise(entering(row)).alias("previous"),
        F.when(root, -1).when(row < F.col("youngest"), entering(row + 1)).otherwise(leaving(up)).alias("next"),
        zero.alias("leaves"), zero.alias("saved"),
    )
    sums = _link_sums(nodes.select(F.inline(F.array(enter, leave))))
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    totals = sums.groupBy(F.floor(F.col("id") / 2).alias("row")).agg(*(F.sum(F.col(c) * sign).alias(c) for c in ("leaves", "saved")))
    ends = path.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("end.a", "end.b", "conv_id")
    return nodes.join(totals, "row").join(_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + (~parted).cast("long")).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
