"""Approximate nearest neighbours by inner product, with adaptive scans.

Vectors are put into lists around centres fitted on a bounded sample; a query
looks into the lists nearest to it.  Inside a list, vectors lie rotated and by
blocks of dimensions.  After each block the distance so far, scaled up to all
dimensions, is tested against the best distances known; candidates that are
almost surely too far are dropped without reading their other dimensions.
What is left is scored exactly on the original vectors.

The largest inner product becomes the smallest distance once every vector gets
one more dimension that brings all of them to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cranklog.llm.shared import saved_table, share

#: About so many vectors are sampled for fitting centres, whatever the table's size.
SAMPLE = 10_000
#: Vectors in a packed block, queries in a pack, dimensions read between tests.
BLOCK, PACK, STEP = 1024, 256, 16
#: Margin of the test in standard errors; larger keeps more candidates.
MARGIN = 2.1


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) without vectors that are NULL, zero, of another length than
    most, or hold NULL or non-finite components, and without those that have no
    vec_id."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").alias("v")).where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    width = rows.agg(F.mode(F.size("v"))).first()[0]
    return rows.where(F.size("v") == F.lit(width or 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


class Index:
    """Rotation, centres and sample of an inner-product index."""

    def __init__(self, sample: np.ndarray, length: float, lists: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.length = length
        self.turn = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0].astype(np.float32)
        self.sample = self.rotated(sample)
        self.centres = self.sample[random.permutation(len(sample))[:lists]]
        for _ in range(10):
            nearest = self.near(self.sample, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, self.sample)
            sizes = np.bincount(nearest, minlength=len(self.centres))
            self.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], self.centres)
        self.home = self.near(self.sample, 1)[:, 0]

    def rotated(self, rows: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.length**2 - (rows.astype(np.float64) ** 2).sum(1), 0)).astype(np.float32)
        return np.column_stack([rows, missing]) @ self.turn

    def near(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The lists nearest to each rotated row."""
        apart = (self.centres**2).sum(1) - 2 * rows @ self.centres.T
        return np.argpartition(apart, min(count, apart.shape[1]) - 1, axis=1)[:, :count]

    def reach(self, queries: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
        """A squared distance within which each query has more than ``k``
        others in its lists, going by the sample; infinite if it has fewer."""
        apart = (self.sample**2).sum(1) + (queries**2).sum(1)[:, None] - 2 * queries @ self.sample.T
        looked = np.zeros((len(queries), len(self.centres)), bool)
        np.put_along_axis(looked, lists, True, axis=1)
        apart[~looked[:, self.home]] = np.inf
        k += k // 2 + 1
        return np.partition(apart, k, axis=1)[:, k] if apart.shape[1] > k else np.full(len(queries), np.inf, np.float32)


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows (list, id, reach, v, r) of each list into blocks of up to
    ``size``.  A list with many rows fills many blocks, in several tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(numbers)]):
                for at in range(lo, hi, size):
                    part = batch.slice(at, min(size, hi - at))
                    data = [part.column(1).to_numpy(), part.column(2).to_numpy(), _matrix(part.column(3)), np.ascontiguousarray(_matrix(part.column(4)).T)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([numbers[lo]]), *(pa.array([d.tobytes()], pa.binary()) for d in data)], ["list", "ids", "reach", "v", "r"]
                    )

    placed = rows.repartitionByRange("list", "id").sortWithinPartitions("list", "id")
    return placed.mapInArrow(pack, "list int, ids binary, reach binary, v binary, r binary")


def scan(query: np.ndarray, reach: float, columns: np.ndarray) -> np.ndarray:
    """Rows of a block that may lie within ``reach`` of a rotated query."""
    width = len(columns)
    alive, apart = np.arange(columns.shape[1]), np.zeros(columns.shape[1], np.float32)
    for at in range(0, width, STEP):
        block = columns[at : at + STEP]
        block = block if len(alive) == columns.shape[1] else block[:, alive]
        apart = apart + ((block - query[at : at + STEP, None]) ** 2).sum(0)
        seen = min(at + STEP, width)
        slack = 1.0001 if seen == width else seen / width * (1 + MARGIN / np.sqrt(seen)) ** 2
        stays = apart <= reach * slack + 1e-6
        alive, apart = alive[stays], apart[stays]
        if not len(alive):
            break
    return alive


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, probe: float = 0.75) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each
    row of ``queries``: (query_id, rank, vec_id, score), nearest first, ties to
    the smaller vec_id.

    Both have ``vec_id`` and ``embedding``.  A row is no neighbour of a query
    with its own vec_id.  Vectors that ``usable`` leaves out take no part.
    Each query looks into the share ``probe`` of all lists, and if it finds fewer
    than ``k`` rows there, into all lists without leaving any row out; ``score`` is
    the inner product in double precision.  Rows that repeat a vec_id count once.
    """
    spark = vectors.sparkSession
    rows = saved_table(usable(vectors).dropDuplicates(["vec_id"]))
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, longest = rows.agg(F.count("*"), F.max(squares)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sampled = rows.where(share(F.col("vec_id"), min(1.0, SAMPLE / count), 3) | F.lit(count <= SAMPLE)).select("v").toArrow()
    lists = int(np.clip(np.sqrt(count) / 2, 1, 1024))
    index = spark.sparkContext.broadcast(Index(_matrix(sampled.column(0).combine_chunks()), float(np.sqrt(longest)), lists))

    def place(asked: bool, probes: int = 1):
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = index.value
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    if part.num_rows:
                        plain = _matrix(part.column(1))
                        # a query has no missing length of its own
                        turned = np.column_stack([plain, np.zeros(len(plain), np.float32)]) @ model.turn if asked else model.rotated(plain)
                        near = model.near(turned, probes)
                        reach = model.reach(turned, near, k) if asked and probes < lists else np.full(len(plain), np.inf, np.float32)
                        row = pa.array(np.repeat(np.arange(len(plain)), near.shape[1]))
                        wide = pa.ListArray.from_arrays(np.arange(0, turned.size + 1, turned.shape[1], dtype=np.int32), pa.array(turned.ravel()))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(near.ravel().astype(np.int32)), part.column(0).take(row), pa.array(reach.astype(np.float32)).take(row), part.column(1).take(row), wide.take(row)],
                            ["list", "id", "reach", "v", "r"],
                        )

        return compute

    schema = "list int, id long, reach float, v array<float>, r array<float>"
    asked = usable(queries).dropDuplicates(["vec_id"])
    blocks = _packed(rows.select("vec_id", F.col("v").cast("array<float>")).mapInArrow(place(False), schema), BLOCK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                ids, queries_ = np.frombuffer(row[0], np.int64), np.frombuffer(row[3], np.int64)
                plain, columns = np.frombuffer(row[1], np.float32).reshape(len(ids), -1), np.frombuffer(row[2], np.float32).reshape(-1, len(ids))
                reach, asked_v = np.frombuffer(row[4], np.float32), np.frombuffer(row[5], np.float32).reshape(len(queries_), -1)
                turned = np.frombuffer(row[6], np.float32).reshape(-1, len(queries_)).T
                plain = plain.astype(np.float64)
                found = []
                for q, number in enumerate(queries_):
                    alive = scan(turned[q], reach[q], columns)
                    alive = alive[ids[alive] != number]
                    scores = (plain[alive] * asked_v[q].astype(np.float64)).sum(1)
                    best = np.lexsort((ids[alive], -scores))[:k]
                    found.append((np.full(len(best), number), ids[alive][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    def best(asked: DataFrame, probes: int) -> DataFrame:
        packs = _packed(asked.select("vec_id", F.col("v").cast("array<float>")).mapInArrow(place(True, probes), schema), PACK)
        pairs = blocks.join(packs.toDF("list", "q_ids", "q_reach", "q_v", "q_r"), "list").select("ids", "v", "r", "q_ids", "q_reach", "q_v", "q_r")
        found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    first = saved_table(best(asked, max(1, round(probe * lists))))
    enough = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = saved_table(asked.join(enough, "vec_id", "left_anti"))
    if short.isEmpty():
        return first
    return first.join(enough.toDF("query_id"), "query_id", "left_semi").union(best(short, lists))
