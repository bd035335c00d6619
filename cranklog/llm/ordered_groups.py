"""Places and running hashes within ordered groups of any size.

Rows are sorted over the whole cluster and scanned once in that order.  A group
may span many tasks: each task continues from what its predecessors counted, so
no group has to fit into one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cranklog.llm.shared import saved

_MULTIPLIER = 0xD6E8FEB86659FD93
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


class Reached(NamedTuple):
    """The last group scanned, its rows so far, and their running hashes."""

    key: tuple[int, ...] | None
    place: int
    hashes: tuple[int, ...]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _scan(
    batch: pa.RecordBatch, group: list[str], hashed: list[str], before: Reached
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], Reached]:
    """Places of the rows, their running hashes (without and with each row), and
    what has been reached.

    The hash of values x0, x1, ... is the sum of xi * M**i, so the hash of a
    group's later part can be added to that of its earlier part.
    """
    keys, rows = [batch.column(c).to_numpy() for c in group], np.arange(batch.num_rows)
    new = np.zeros(len(rows), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    new[0] = before.key != tuple(int(k[0]) for k in keys)
    continued = np.cumsum(new) == 0
    start = np.maximum.accumulate(np.where(new, rows, 0))
    place = rows - start + 1 + np.where(continued, before.place, 0)
    up, down, out = _powers(_MULTIPLIER, len(rows)), _powers(_INVERSE, len(rows)), []
    shift = np.full(1, pow(_MULTIPLIER, before.place, 1 << 64), np.uint64)
    for name, earlier in zip(hashed, before.hashes):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(batch.column(name).to_numpy().view(np.uint64) * up)))
        own = (sums[1:] - sums[start]) * down[start]
        own = np.where(continued, own * shift + np.full(1, earlier, np.uint64), own)
        without = np.concatenate((np.full(1, earlier, np.uint64), own[:-1]))
        without[new] = 0
        out.append((without, own))
    return place, out, Reached(tuple(int(k[-1]) for k in keys), int(place[-1]), tuple(int(own[-1]) for _, own in out))


def _joined(before: Reached, ends: T.Row) -> Reached:
    """What is reached after a task, from its own summary and what came before."""
    own = Reached(tuple(ends.key), ends.place, tuple(h % (1 << 64) for h in ends.hashes))
    if not ends.single or own.key != before.key:
        return own
    shift = pow(_MULTIPLIER, before.place, 1 << 64)
    return Reached(own.key, before.place + own.place, tuple((a + b * shift) % (1 << 64) for a, b in zip(before.hashes, own.hashes)))


def ordered_groups(rows: DataFrame, group: list[str], order: list, hashed: list[str] | None = None) -> DataFrame:
    """Number the rows of every group in the given order.

    ``group`` and ``hashed`` name columns of long integers without NULLs.  Adds
    ``row``, the place in the whole order from 0, ``place``, that in the group
    from 1, and for every column c in ``hashed`` two hashes of the group's values
    in order: ``c_with`` including this row and ``c_without``, those before it
    (0 for none).  Rows that are equal in group and order come in any order.
    """
    hashed = hashed or []
    ordered = saved(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order))
    nothing = Reached(None, 0, (0,) * len(hashed))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, reached, first = 0, nothing, None
        for batch in batches:
            if batch.num_rows:
                first = first or tuple(batch.column(c)[0].as_py() for c in group)
                reached = _scan(batch, group, hashed, reached)[2]
                rows += batch.num_rows
        if rows:
            hashes = np.array(reached.hashes, np.uint64).view(np.int64).tolist()
            row = {"part": TaskContext.get().partitionId(), "rows": rows, "single": first == reached.key, "key": reached.key, "place": reached.place, "hashes": hashes}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("rows", pa.int64()), ("single", pa.bool_()), ("key", pa.list_(pa.int64())), ("place", pa.int64()), ("hashes", pa.list_(pa.int64()))]))

    # One short row for each task of the sort.
    ends = ordered.select(*group, *hashed).mapInArrow(summary, "part int, rows long, single boolean, key array<long>, place long, hashes array<long>")
    begin, reached, total = {}, nothing, 0
    for end in sorted(ends.collect(), key=lambda r: r.part):
        begin[end.part] = total, reached
        total, reached = total + end.rows, _joined(reached, end)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, reached = begin.get(TaskContext.get().partitionId(), (0, nothing))
        for batch in batches:
            if batch.num_rows:
                place, hashes, reached = _scan(batch, group, hashed, reached)
                columns = [np.arange(row, row + len(place)), place, *(h.view(np.int64) for pair in hashes for h in pair)]
                row += len(place)
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names)

    added = ["row", "place", *(f"{c}_{kind}" for c in hashed for kind in ("without", "with"))]
    names = [*ordered.columns, *added]
    return ordered.mapInArrow(number, T.StructType([*ordered.schema.fields, *(T.StructField(c, T.LongType()) for c in added)]))
