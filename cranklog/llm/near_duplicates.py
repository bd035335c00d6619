"""Near-duplicate texts by an exact n-gram Jaccard join.

A text is the set of its word 5-grams.  Two texts link when the Jaccard
similarity of their sets reaches a threshold; texts joined by links form a
group.  Comparing all pairs is avoided by prefix filtering: grams are put in
one global order, rare ones first, and two similar sets must share a gram
within a short prefix of each.  Pairs found that way are thinned out by length
and by the gram's position, and the rest are compared once, first by a bound
over hash ranges (suffix filter), then in full.

Texts with equal sets are one class and take part once.  A family of thousands
of near copies shares most prefix grams, so its pairs are not listed either:
every text is first compared with one centre of each gram it shares, the text
that has the least of its own.  Texts whose groups are still apart meet a few
more centres if they are many, and then each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cranklog.llm.shared import merged, probably_in, saved, saved_table
from cranklog.llm.textscan import Block, RangeHash, blocks, mix, signed, terminated, windows

#: Hashed counters that rank grams by rarity; 4 MB, whatever the corpus size.
#: Grams that share a counter rank alike, which costs time but no result.
COUNTERS = 1 << 20
SLICES = 16
#: Texts of a gram that are still apart are compared with each other once that
#: takes at most so many pairs per entry, or after so many common centres.
FEW = 64
CENTRES = 3


def gram_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct gram hashes of each text; a text with fewer words than
    ``size`` is one gram, a text without words none."""
    block = block.lowered()
    starts, ends = block.words()
    words = RangeHash(block.data)(starts, ends)
    grams = windows(words, size)
    at = block.bounds(starts)
    for lo, hi in zip(at[:-1], at[1:]):
        if hi - lo >= size:
            yield np.unique(grams[lo : hi - size + 1])
        else:
            yield windows(words[lo:hi], hi - lo) if hi > lo else words[:0]


def class_of(grams: np.ndarray) -> int:
    """Signed 64-bit hash of a gram set."""
    return int(mix(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", terminated(F.col("text")).alias("text"))


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per text (doc_id, grams, class), and per task its gram counters as rows
    with a ``slice`` number instead."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int32)
        names = ["doc_id", "grams", "class", "slice", "counts"]
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = list(gram_sets(block, size))
                counters += np.bincount(slot(np.concatenate(sets)), minlength=COUNTERS).astype(np.int32)
                ids = batch.column(0).slice(block.first, block.texts)
                n = len(ids)
                sizes, classes = pa.array([len(s) for s in sets], pa.int64()), pa.array([class_of(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, sizes, classes, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        if counters.any():
            parts = [c.tobytes() for c in np.split(counters, SLICES)]
            empty = pa.nulls(SLICES, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [empty.cast(ids.type), empty, empty, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(compute, f"doc_id {kind}, grams long, class long, slice int, counts binary")


def _gram_counters(described: DataFrame) -> np.ndarray:
    """Sum the counters of all tasks, slice by slice."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(counts.as_buffer(), np.int32)
                sums[number] = sums[number] + part if number in sums else part.astype(np.int64)
        if sums:
            values = [np.minimum(s, 2**31 - 1).astype(np.int32).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(values, pa.binary())], ["slice", "counts"])

    rows = described.where("slice IS NOT NULL").select("slice", "counts").repartition(SLICES, "slice")
    found = dict(rows.mapInArrow(add, "slice int, counts binary").collect())
    blank = bytes(4 * COUNTERS // SLICES)
    return np.frombuffer(b"".join(found.get(i, blank) for i in range(SLICES)), np.int32)


def _prefixes(docs: DataFrame, size: int, percent: int, counters: np.ndarray) -> DataFrame:
    """The rarest grams of every class: (gram, class, n, pos)."""
    ranks = docs.sparkSession.sparkContext.broadcast(counters)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ranks.value
        for batch in batches:
            seen = set()
            for block in blocks(batch.column(0)):
                grams, classes, sizes, places = [], [], [], []
                for s in gram_sets(block, size):
                    n, key = len(s), class_of(s)
                    if not n or key in seen:
                        continue
                    seen.add(key)
                    length = n + (-percent * n // 100) + 1
                    grams.append(s[np.lexsort((s, counts[slot(s)]))[:length]])
                    classes.append(np.full(length, key))
                    sizes.append(np.full(length, n, np.int32))
                    places.append(np.arange(length, dtype=np.int32))
                if grams:
                    yield pa.RecordBatch.from_arrays(
                        [signed(np.concatenate(grams)), *(pa.array(np.concatenate(x)) for x in (classes, sizes, places))],
                        ["gram", "class", "n", "pos"],
                    )

    return _texts(docs).select("text").mapInArrow(compute, "gram long, class long, n int, pos int")


def _may_link(percent: int, a: str, b: str) -> Column:
    """Length and positional filters for two entries of one gram's list.

    Similar sets always pass at the first gram that they share.
    """
    n, m, i, j = (F.col(x) for x in (f"{a}.n", f"{b}.n", f"{a}.pos", f"{b}.pos"))
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & ((100 + percent) * F.least(n - i, m - j).cast("long") >= percent * (n + m))
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                needed = percent * (len(x) + len(y))
                spread = [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=16) for s in (x, y)]
                bound = int(np.minimum(*spread).sum())
                linked.append(
                    (100 + percent) * bound >= needed
                    and (100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= needed
                )
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(linked, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return joined.mapInArrow(compute, "a long, b long")


def _sets_of(classes: DataFrame, pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Gram sets (class, grams) of the classes in ``pairs``, from one text each."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                sets = list(gram_sets(block, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([class_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["class", "grams"],
                )

    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class"))
    likely = _texts(docs.where(probably_in(F.col("doc_id"), wanted.select("doc_id"))))
    texts = likely.join(wanted, "doc_id", "left_semi").select("text")
    # Another text may have the same id.
    sets = texts.mapInArrow(compute, "class long, grams binary").join(wanted, "class", "left_semi")
    return saved_table(sets.dropDuplicates(["class"]))


def _still_apart(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries of the grams whose texts are not all in one group, with their
    group and the gram's largest group: (gram, e, root, main)."""
    placed = lists.join(roots, F.col("e.class") == F.col("node")).select("gram", "e", "root")
    split = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.mode("root", True).alias("main"))
    return saved_table(placed.join(split.where("low < high").select("gram", "main"), "gram"))


def _with_centres(apart: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b) of one entry per gram with those of other groups.

    The entry with the fewest rarer grams before this one has the least text of
    its own, so it is the likeliest to link with all others.  Later turns take
    one from outside the largest group.
    """
    settled = F.lit(turn > 0) & (F.col("root") == F.col("main"))
    order = F.struct(settled, F.col("e.pos") / F.col("e.n"), F.col("e.class"))
    centre = apart.groupBy("gram").agg(F.min(F.struct(order.alias("order"), "e", "root")).alias("c"))
    near = apart.join(centre, "gram").where("root != c.root").select("e", F.col("c.e").alias("c")).where(_may_link(percent, "e", "c"))
    return near.select(F.least("e.class", "c.class").alias("a"), F.greatest("e.class", "c.class").alias("b"))


def _with_each_other(apart: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of entries of a gram that are in different groups."""
    left, right = apart.where("root != main").alias("l"), apart.alias("r")
    joined = left.join(
        right,
        (F.col("l.gram") == F.col("r.gram"))
        & (F.col("l.root") != F.col("r.root"))
        & ((F.col("r.root") == F.col("r.main")) | (F.col("l.e.class") < F.col("r.e.class")))
        & _may_link(percent, "l.e", "r.e"),
    )
    return joined.select(F.least("l.e.class", "r.e.class").alias("a"), F.greatest("l.e.class", "r.e.class").alias("b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group texts whose gram sets have a Jaccard similarity of ``percent``.

    Reads ``doc_id`` and ``text``.  One row per row of ``docs``: ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id``, the smallest doc_id
    reachable by links.  Case of A-Z is ignored.  A text with fewer words than
    ``size`` is one gram; NULL texts and texts without words link with nothing
    and are their own component.  Rows that repeat a doc_id each get a row.
    Rows with a NULL doc_id belong to the component of an equal text that has
    one, and link nothing themselves.
    """
    described = saved(_describe(docs, size))
    documents = described.where("slice IS NULL").select("doc_id", "grams", "class")
    classes = saved(documents.where("grams > 0 AND doc_id IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id")))

    # Most grams lead to one class only; those go where all of a gram's entries meet.
    entries, meeting = _prefixes(docs, size, percent, _gram_counters(described)), Window.partitionBy("gram")
    entries = entries.withColumn("low", F.min("class").over(meeting)).withColumn("high", F.max("class").over(meeting)).where("low < high")
    lists = saved_table(entries.select("gram", F.struct("class", "n", "pos").alias("e")).distinct())

    roots = classes.select(F.col("class").alias("node"), F.col("class").alias("root"))
    tried, turn, more = roots.toDF("a", "b").limit(0), 0, True
    while more:
        apart = _still_apart(lists, roots)
        rows, left = apart.groupBy("gram").agg(F.count("*").alias("n"), F.count_if(F.col("root") != F.col("main")).alias("m")).agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0))
        ).first()
        more = turn == 0 or (turn < CENTRES and left > FEW * rows)
        pairs = _with_centres(apart, turn, percent) if more else _with_each_other(apart, percent)
        pairs = saved(pairs.distinct().join(tried, ["a", "b"], "left_anti"))
        new = saved(_verify(pairs, _sets_of(classes, pairs, docs, size), percent))
        found, turn = new.count(), turn + 1
        tried = tried.union(pairs)
        if found:
            roots = merged(roots, new)

    grouped = classes.join(roots, classes["class"] == roots["node"]).select("class", "root", "doc_id")
    named = grouped.join(grouped.groupBy("root").agg(F.min("doc_id").alias("component")), "root").select("class", "component")
    return documents.join(named, "class", "left").select(
        "doc_id",
        F.col("grams").alias("n_shingles"),
        F.when(F.col("grams") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
