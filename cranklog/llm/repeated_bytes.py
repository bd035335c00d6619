"""Removing byte strings that repeat anywhere in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere
is removed.  Comparing all suffixes of a corpus at once does not scale, so the
texts are first cut into short strings around anchors: the anchor of a window
of LENGTH bytes is the short gram with the smallest hash in it, which depends
on the window's content only.  Equal windows therefore share an anchor, and
only strings around the same anchor need comparing.

Those strings are compared by building their sorted order column by column,
as for the Burrows-Wheeler transform of a collection: each round inserts one
more byte of every string, lined up at the anchors, updates the order of all
strings by what they have read so far, and with it how much each has in common
with its neighbour.  Columns are read one after the other from a file, so
memory holds one column at a time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.llm.shared import saved_table
from cranklog.llm.textscan import Block, RangeHash, blocks, signed

LENGTH = 400
GRAM = 32
#: Grams in a window, and columns of a string lined up at its anchor.
PLACES = LENGTH - GRAM + 1
COLUMNS = PLACES - 1 + LENGTH
#: Bytes scanned at a time, and enough bits to number them.
SLICE = 512 << 10
PLACE_BITS = np.uint64(20)
#: Strings written to the column file at a time.
ROWS = 4096


def anchored(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of a block: (place, first window, last window,
    text).  Ties go to the leftmost gram."""
    n = len(block.data) - GRAM + 1
    nothing = np.zeros(0, np.int64)
    if n < PLACES:
        return nothing, nothing, nothing, nothing
    bits = PLACE_BITS
    starts = np.arange(n)
    keys = RangeHash(block.data)(starts, starts + GRAM) >> bits << bits | starts.astype(np.uint64)
    padded = np.full(-(-n // PLACES) * PLACES, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keys
    rows = padded.reshape(-1, PLACES)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(block.data) - LENGTH + 1
    least = np.minimum(behind[:windows], ahead[PLACES - 1 : PLACES - 1 + windows])
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    room = np.repeat(block.offsets[1:], np.diff(block.offsets))[:windows]
    inside = np.flatnonzero(np.arange(windows) + LENGTH <= room)
    if not len(inside):
        return nothing, nothing, nothing, nothing
    text = block.text_of(inside)
    new = np.concatenate(([True], (places[inside[1:]] != places[inside[:-1]]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    return places[inside[first]], inside[first], inside[last], text[first]


def _slices(block: Block) -> Iterator[tuple[Block, int, tuple[np.ndarray, ...]]]:
    """The anchors of a block, part by part if it is one long text: (part, where
    it begins, anchors).

    Only the last anchor of a part can have more windows behind the part's end, so
    the next part begins with the first of them.
    """
    at, size = 0, len(block.data)
    while size - at > SLICE:
        part = Block(block.data[at : at + SLICE], np.array([0, SLICE]), block.first)
        found = anchored(part)
        yield part, at, tuple(x[:-1] for x in found)
        at += int(found[1][-1])
    part = Block(block.data[at:], np.array([0, size - at]), block.first) if at else block
    yield part, at, anchored(part)


def _anchors(docs: DataFrame) -> DataFrame:
    """Every anchored string: its anchor's hash, its own hash, and where it is."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, at, (place, first, last, text) in (s for block in blocks(batch.column(1), SLICE) for s in _slices(block)):
                hashes, begin = RangeHash(part.data), part.offsets[text] - at
                same = hashes(first, last + LENGTH) ^ (place - first).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        signed(hashes(place, place + GRAM)),
                        signed(same),
                        batch.column(0).take(pa.array(text + part.first)),
                        *(pa.array(x - begin) for x in (place, first, last)),
                    ],
                    ["anchor", "same", "doc_id", "place", "first", "last"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(compute, f"anchor long, same long, doc_id {kind}, place long, first long, last long")


class ColumnFile:
    """Strings lined up at their anchors, stored so that one column of all of
    them can be read at a time."""

    def __init__(self):
        self.file, self.sizes = tempfile.TemporaryFile(), []

    def append(self, strings: list[bytes], shifts: np.ndarray) -> None:
        """Add strings whose first byte belongs in the given columns."""
        table = np.zeros((len(strings), COLUMNS), np.uint8)
        for row, string, shift in zip(table, strings, shifts):
            row[shift : shift + len(string)] = np.frombuffer(string, np.uint8)
        self.file.write(np.ascontiguousarray(table.T).tobytes())
        self.sizes.append(len(strings))

    def column(self, number: int) -> np.ndarray:
        parts, at = [], 0
        for size in self.sizes:
            self.file.seek(at + number * size)
            parts.append(np.frombuffer(self.file.read(size), np.uint8))
            at += size * COLUMNS
        return np.concatenate(parts)


def repeated_windows(table: ColumnFile, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in more than one string: (string, column of the
    window's first byte).  A string fills the columns ``begin`` to ``end``.

    ``order`` sorts the strings by what they have read, last byte first;
    ``since`` is the column from which each agrees with the one before it.
    """
    n = len(begin)
    order, since = np.arange(n), np.zeros(n, np.int64)
    strings, columns = [], []
    for column in range(COLUMNS):
        outside = (column < begin) | (column >= end)
        symbols = np.where(outside, 256, table.column(column).astype(np.int16))[order]
        fresh = np.full(n, column + 1)
        place = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols[place], np.arange(257))
        later = np.append(since[1:], 0)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo > 1:
                fresh[lo + 1 : hi] = np.maximum.reduceat(later, place[lo:hi])[:-1]
        order, since = order[place], fresh
        if column >= LENGTH - 1:
            agrees = since <= column - LENGTH + 1
            agrees[:-1] |= agrees[1:].copy()
            found = order[agrees]
            strings.append(found)
            columns.append(np.full(len(found), column - LENGTH + 1))
    return np.concatenate(strings), np.concatenate(columns)


def _compare(strings: DataFrame) -> DataFrame:
    """Per string (anchor, same), the stretches of repeated windows in it, as
    offsets from its first byte."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, keys, shifts, sizes = ColumnFile(), [], [], []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                text, shift = part.column(2).to_pylist(), part.column(3).to_numpy()
                table.append(text, shift)
                keys.append(part.select(["anchor", "same"]))
                shifts.append(shift)
                sizes.append(np.array([len(t) for t in text]))
        if not keys:
            return
        begin = np.concatenate(shifts)
        string, column = repeated_windows(table, begin, begin + np.concatenate(sizes))
        order = np.lexsort((column, string))
        string, start = string[order], (column - begin[string])[order]
        new = np.flatnonzero(np.concatenate(([True], (string[1:] != string[:-1]) | (start[1:] != start[:-1] + 1)))) if len(string) else order
        last = np.append(new[1:], len(string))[: len(new)] - 1
        names = pa.Table.from_batches(keys).take(pa.array(string[new]))
        yield from pa.table(
            [*names.columns, pa.array(start[new].astype(np.int64)), pa.array(start[last].astype(np.int64))], ["anchor", "same", "low", "high"]
        ).to_batches()

    return strings.repartition("anchor").mapInArrow(compute, "anchor long, same long, low long, high long")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut repeated byte strings from every text.

    Reads ``doc_id`` and ``text``; one row per row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes
    left, joined.  A cut may fall inside a character.  All copies of a string
    go, the first one too.  NULL counts as the empty text.  Texts without a
    doc_id stay whole and are not compared; rows that repeat a doc_id repeat
    each other's text, and are cut alike.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    anchors = saved_table(_anchors(texts.where("doc_id IS NOT NULL")))
    # Saved, so that the join can split the strings around a very common anchor.
    shared = saved_table(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
    repeated = saved_table(anchors.join(shared, "anchor"))

    kinds = repeated.groupBy("anchor", "same").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "place", "first", "last")).alias("example")
    )
    kinds = saved_table(kinds)
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = kinds.join(mixed, "anchor").select("example.doc_id", F.struct("anchor", "same", "example.place", "example.first", "example.last").alias("cut"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("cut").alias("cuts"))
    sources = texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select(F.encode("text", "UTF-8").alias("data"), F.explode("cuts").alias("cut"))
    strings = sources.select(
        "cut.anchor",
        "cut.same",
        F.expr("substring(data, CAST(cut.first + 1 AS INT), CAST(cut.last - cut.first AS INT) + " + str(LENGTH) + ")").alias("string"),
        (PLACES - 1 - (F.col("cut.place") - F.col("cut.first"))).alias("shift"),
    )
    found = _compare(strings)

    whole = kinds.where("copies > 1").select("anchor", "same", F.lit(0).cast("long").alias("low"), (F.col("example.last") - F.col("example.first")).alias("high"))
    spans = (
        repeated.join(saved_table(found.union(whole)), ["anchor", "same"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + LENGTH).alias("end"))).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, listed in zip(batch.column(1), batch.column(2).to_pylist()):
                data = text.as_buffer().to_pybytes()
                kept, at, removed, runs = [], 0, 0, 0
                for span in sorted((s["start"], s["end"]) for s in listed or []):
                    if span[0] > at or not runs:
                        kept.append(data[at : span[0]])
                        runs += 1
                        at = span[0]
                    removed += max(0, span[1] - at)
                    at = max(at, span[1])
                kept.append(data[at:])
                rows.append((len(data), removed, runs, b"".join(kept)))
            kinds_ = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds_)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
