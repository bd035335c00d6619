"""Vectorised scanning of text batches inside Spark tasks.

Spark hands a task Arrow batches; the functions here turn the text of a batch
into numpy arrays: where words start and end, and 64-bit hashes of any byte
ranges.  A word is a maximal run of bytes other than the ASCII separators
space, tab, newline, vertical tab, form feed and carriage return.

Every text is expected to end with one separator (``terminated`` appends it),
so that neighbouring texts of a batch never run into each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes scanned at a time; a longer text is scanned alone.
BLOCK_BYTES = 1 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def terminated(text: Column) -> Column:
    """The text followed by a newline; NULL counts as the empty text."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\n"))


class Block:
    """The bytes of consecutive texts, with the offsets where they start."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data = data
        self.offsets = offsets
        self.first = first

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        return Block(LOWER[self.data], self.offsets, self.first)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        inside = np.concatenate(([False], ~SEPARATORS[self.data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges) % 2:
            edges = np.append(edges, len(self.data))
        return edges[0::2], edges[1::2]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index within the block of the text that holds each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """Where each text's items begin in a sorted list of item starts."""
        return np.searchsorted(starts, self.offsets)


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow text column without NULLs into blocks of about ``limit`` bytes."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        wide = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        kind = np.int64 if wide else np.int32
        offsets = np.frombuffer(chunk.buffers()[1], kind)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        buffer = chunk.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield Block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
            at = to


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = 1 << (length - 1).bit_length()
        for name, factor in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class RangeHash:
    """64-bit hashes of any ranges of one buffer of bytes, or of one sequence
    of hashes.

    Equal ranges have equal hashes wherever they lie; two different ranges
    agree with a probability of about 2**-64.
    """

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def windows(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive item hashes."""
    count = max(0, len(items) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out *= np.uint64(_MULTIPLIER)
        out += items[i : i + count]
    return mix(out)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
