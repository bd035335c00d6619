"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cranklog.session import checkpoint_dir, fresh_path

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Whether Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: 4 MB.
FILTER_BITS = 1 << 25
#: So many edges of a graph fit any task.
FEW_EDGES = 1 << 14


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries made inside go as soon as their query ends,
    not when the driver next collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and read on from there,
    so that it is computed once and survives the loss of executors."""
    checkpoint_dir(df.sparkSession)
    with _shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def saved_table(df: DataFrame) -> DataFrame:
    """As ``saved``, for larger results: compressed Parquet in the shared folder."""
    path = fresh_path(df.sparkSession, "corpus")
    with _shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column) -> Column:
    """One of five fixed folds of a document, from its id; a NULL id is in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def in_fold(doc_id: Column, number: int) -> Column:
    return F.coalesce(fold(doc_id) == number, F.lit(False))


def share(name: Column, part: float, seed: int) -> Column:
    """True for about ``part`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(1 << 30)) < F.lit(int(part * (1 << 30)))


def probably_in(key: Column, keys: DataFrame) -> Column:
    """True for every key in the one column of ``keys`` and for few others.

    Keeps most other rows from being moved before an exact join.  All keys are
    noted in a table of ``FILTER_BITS`` bits, which has one size whatever their
    number; the more keys, the more others pass.
    """
    wanted = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS))
    rows = keys.select(F.bitmap_bucket_number(wanted).alias("bucket"), F.bitmap_bit_position(wanted).alias("bit"))
    table = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for bucket, bits in rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        table[bucket - 1] = np.frombuffer(bits, np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def noted(buckets: pa.Array, bits: pa.Array) -> pa.Array:
        bit = bits.to_numpy()
        return pa.array(sent.value[buckets.to_numpy() - 1, bit >> 3] >> (bit & 7) & 1 == 1)

    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    return noted(F.bitmap_bucket_number(place), F.bitmap_bit_position(place))


def _smallest_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(old, new) for every node of all the edges of a task."""
    edges = np.concatenate([np.stack([c.to_numpy() for c in batch.columns]) for batch in batches], axis=1)
    nodes, ends = np.unique(edges, return_inverse=True)
    (a, b), root = ends.reshape(edges.shape), np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["old", "new"])


def connected(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph of long nodes given as (a, b): (node, root).

    ``root`` is the smallest node of the component.  In each round every node
    merges into its smallest neighbour, which at least halves the nodes left;
    minima combine before the shuffle, so hubs do no harm.  The last
    ``FEW_EDGES`` edges are followed to their ends in one task.
    """
    edges = saved(edges.select("a", "b").where("a != b").distinct())
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    while left := edges.count():
        if left <= FEW_EDGES:
            parent = edges.coalesce(1).mapInArrow(_smallest_reachable, "old long, new long")
        else:
            both = edges.union(edges.select("b", "a"))
            parent = both.groupBy(F.col("a").alias("old")).agg(F.least(F.first("a"), F.min("b")).alias("new"))
        parent = saved(parent)
        roots = saved(
            roots.join(parent, roots["root"] == parent["old"], "left").select("node", F.coalesce("new", "root").alias("root"))
        )
        if left <= FEW_EDGES:
            break
        edges = saved(
            edges.join(parent.toDF("a", "c"), "a").join(parent.toDF("b", "d"), "b")
            .where("c != d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct()
        )
    return roots


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, root) of all nodes after adding ``links`` (a, b)."""
    between = links.join(roots.toDF("a", "c"), "a").join(roots.toDF("b", "d"), "b").select(F.col("c").alias("a"), F.col("d").alias("b"))
    found = connected(between).toDF("old", "new")
    return saved(roots.join(found, roots["root"] == found["old"], "left").select("node", F.coalesce("new", "root").alias("root")))
