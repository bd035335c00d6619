"""Centroid clustering of vectors, exact in every round.

Comparing every vector with every centroid in each round is mostly wasted,
because few vectors change their cluster.  Each vector therefore keeps a lower
bound of its distance to all centroids but its own.  As long as its own centroid
is nearer than that, it stays without a look at the others.

When centroids move, the bounds have to be loosened.  The full drift of a
centroid is more than needed: the vectors of a cluster lie in a sphere around
its old centroid, and in the plane through this centroid and the line along
which the other one moved, the sphere is seen from the middle of the move under
an angle that limits how much nearer the other one can have come.  Vectors that
the bounds leave undecided are compared with all centroids in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.llm.shared import saved, saved_table

#: Components beyond this count as this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27

#: Bounds must decide by more than rounding errors.
MARGIN = 1e-9


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector): vectors of ``size`` finite components, times ``scale``
    and rounded down to whole numbers."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where((F.size(x) == size) & ~bad).select("vec_id", whole.alias("vector"))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much other centroids can have come nearer to a cluster's vectors.

    Cluster i lies within ``radius[i]`` of ``old[i]``.  A centroid that moves from
    p to q gains at most |pq| * cos(angle) on a point, the angle being that
    between q and the point, seen from the middle of p and q.
    """
    old, new = old.astype(float), new.astype(float)
    most = np.zeros(len(old))
    for j, (p, q) in enumerate(zip(old, new)):
        drift = np.linalg.norm(q - p)
        if drift == 0:
            continue
        sight = old - (p + q) / 2
        far = np.linalg.norm(sight, axis=1)
        outside = far > radius
        angle = np.zeros(len(old))
        apart = far[outside]
        angle[outside] = np.arccos(np.clip(sight[outside] @ (q - p) / (apart * drift), -1, 1)) - np.arcsin(radius[outside] / apart)
        gain = drift * np.cos(np.clip(angle, 0, np.pi / 2))
        gain[j] = 0
        most = np.maximum(most, gain)
    return most * (1 + MARGIN) + MARGIN


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors packed a few thousand to a row, dealt out by ``block``, so that
    each round only has to move the bounds and not the vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(b for b in batches if b.num_rows):
            data = batch.column(1).flatten().to_numpy().astype(np.int32)
            block = (TaskContext.get().partitionId() << 32) + number
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([block]), ids, pa.array([data.tobytes()])], ["block", "ids", "data"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    packed = vectors.mapInArrow(pack, f"block long, ids array<{kind}>, data binary")
    conf = packed.sparkSession.conf
    parts = max(packed.sparkSession.sparkContext.defaultParallelism, int(conf.get("spark.sql.shuffle.partitions")))
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # else the checkpoint forgets how its rows are dealt out
    try:
        return saved(packed.repartition(parts, "block").sortWithinPartitions("block"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def nearest_centroids(data: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number), its squared distance, and
    that of the next one."""
    distances = np.stack([np.square(data - c).sum(axis=1) for c in centroids])
    nearest = distances.argmin(axis=0)
    own = np.take_along_axis(distances, nearest[None], 0)[0]
    np.put_along_axis(distances, nearest[None], np.iinfo(np.int64).max, 0)
    return nearest, own, distances.min(axis=0)


def _assign(data: np.ndarray, state: tuple[np.ndarray, np.ndarray] | None, centroids: np.ndarray, loose: np.ndarray):
    """Cluster, squared distance and lower bound of every vector of a block."""
    if state is None:
        cluster, bound = np.zeros(len(data), np.int64), np.full(len(data), -1.0)
    else:
        cluster, bound = state[0].astype(np.int64), state[1] - loose[state[0]]
    own = np.square(data - centroids[cluster]).sum(axis=1)
    open_ = np.flatnonzero(np.sqrt(own) * (1 + MARGIN) >= bound)
    cluster[open_], own[open_], other = nearest_centroids(data[open_], centroids)
    bound[open_] = np.sqrt(other) * (1 - MARGIN)
    return cluster, own, bound


def _round(blocks: DataFrame, state: DataFrame | None, centroids: np.ndarray, loose: np.ndarray, last: bool) -> DataFrame:
    """Assign all vectors.  The last round returns them, others the new bounds and,
    in one more row per task, what the centroids move by."""
    k, width = centroids.shape
    joined = blocks.withColumn("state", F.lit(None).cast("binary")) if state is None else blocks.join(state.select("block", "state"), "block")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, radius = np.zeros((k, width), np.int64), np.zeros(k, np.int64), np.zeros(k)
        for batch in batches:
            for block, ids, packed, before in zip(*(batch.column(c) for c in ("block", "ids", "data", "state"))):
                data = np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, width).astype(np.int64)
                if before.is_valid:
                    raw = before.as_buffer()
                    before = np.frombuffer(raw, np.int32, len(data)), np.frombuffer(raw, np.float64, len(data), 4 * len(data))
                cluster, own, bound = _assign(data, before if isinstance(before, tuple) else None, centroids, loose)
                if last:
                    yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster.astype(np.int32)), pa.array(own)], ["vec_id", "cluster", "distance"])
                    continue
                for c in range(k):
                    members = cluster == c
                    sums[c] += data[members].sum(axis=0)
                    counts[c] += members.sum()
                    radius[c] = max(radius[c], np.sqrt(own[members].max(initial=0)))
                after = cluster.astype(np.int32).tobytes() + bound.tobytes()
                yield _bounds([block.as_py()], [after], [None], [None])
        if not last and counts.any():
            yield _bounds([None], [None], [[*sums.ravel().tolist(), *counts.tolist()]], [radius.tolist()])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long" if last else "block long, state binary, sums array<long>, radius array<double>"
    return joined.select("block", "ids", "data", "state").mapInArrow(compute, schema)


def _bounds(*columns: list) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "state": pa.binary(), "sums": pa.list_(pa.int64()), "radius": pa.list_(pa.float64())}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _per_place(rows: DataFrame, column: str, combine: Callable) -> list:
    """Combine arrays of equal length place by place."""
    places = rows.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(combine("value").alias("value"))
    return [r.value for r in sorted(places.collect(), key=lambda r: r.place)]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: int = 1024) -> DataFrame:
    """Cluster ``embedding`` vectors around ``k`` centroids.

    Works on ``whole_vectors``; all others are left out.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, fewer if there are
    fewer vectors.  Each round assigns every vector to its nearest centroid (ties:
    the smaller number) and moves every centroid with vectors to their mean,
    rounded down.  Rows that repeat a vec_id are vectors of their own; those
    without one are never a first centroid unless too few others exist.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sums over the cluster and over all) and ``centroid_sha256``, of
    the centroid's components joined by commas.  Without vectors, no rows.
    """
    whole = whole_vectors(vectors, size, scale)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(chance.asc_nulls_last(), "vector").limit(k).collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r.vector for r in first], np.int64)
    blocks, state, loose = _blocks(whole), None, np.zeros(len(centroids))
    for _ in range(rounds):
        state = saved(_round(blocks, state, centroids, loose, last=False))
        # Exact sums: one number per centroid and component, and the counts.
        totals = list(map(int, _per_place(state, "sums", lambda c: F.sum(F.col(c).cast("decimal(20,0)")))))
        radius = np.array(_per_place(state, "radius", F.max)) * (1 + MARGIN)
        sums, counts = totals[: -len(centroids)], totals[-len(centroids) :]
        moved = [[s // n for s in sums[c * size : (c + 1) * size]] if n else centroids[c] for c, n in enumerate(counts)]
        moved = np.array(moved, np.int64)
        loose, centroids = loosening(centroids, moved, radius), moved

    found = saved_table(_round(blocks, state, centroids, loose, last=True))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, i, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, i in inertia.items()]
    about = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
