"""Removing passages that repeat across a corpus.

Runs of consecutive sentences are hashed, and equal runs are found across all
texts.  The first occurrence stays; sentences covered by any later occurrence
are removed from their text.

A run has at least ``RUN`` sentences and ``LEAST_WORDS`` words.  The shortest
such run is taken from every sentence on, and up to every sentence, so that
together they cover every repeated passage of that size completely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.llm.shared import saved_table
from cranklog.llm.textscan import LOWER, SEPARATORS, Block, RangeHash, blocks, signed, terminated

#: Sentences in a run, at least.
RUN = 3
#: Fewer words say too little to count as a repeated passage; a run of short
#: sentences goes on until it has as many.
LEAST_WORDS = 12
#: Characters that count as one word in scripts written without spaces.
WORD_CHARACTERS = 2
#: A sentence with more words counts as several.  It is cut before every word
#: whose hash is the smallest among the NEAR words on either side, so that equal
#: passages are cut alike wherever they start.
LONGEST = 16
NEAR = 3


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where the characters of scripts written without spaces start: Thai, Lao,
    Burmese, Khmer, kana, Chinese characters and full-width signs, which all
    take three bytes."""
    at = np.flatnonzero((data[:-2] >= 0xE0) & (data[:-2] <= 0xEF))
    lead, second, third = data[at], data[at + 1], data[at + 2]
    found = (lead >= 0xE3) & (lead <= 0xE9)
    found |= (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    found |= (lead == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F))
    found |= (lead == 0xEF) & ((second == 0xBC) | (second == 0xBD))
    return at[found & (second & 0xC0 == 0x80) & (third & 0xC0 == 0x80)]


class Sentences:
    """The sentences of a block of texts, in order.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?`` or their
    full-width forms, or at a line break.  Each character of a script written
    without spaces is a word here.  ``first`` and ``last`` are word numbers,
    ``starts`` byte positions, and ``bounds`` tells where each text's sentences
    begin.
    """

    def __init__(self, block: Block):
        self.word_starts, self.word_ends = block.words()
        single = unspaced(block.data)
        if len(single):
            after = single[~SEPARATORS[block.data[single + 3]]] + 3
            starts = np.unique(np.concatenate((self.word_starts, single, after)))
            ends = self.word_ends[np.searchsorted(self.word_starts, starts, side="right") - 1]
            self.word_starts, self.word_ends = starts, np.minimum(ends, np.append(starts[1:], len(block.data)))
        n = len(self.word_starts)
        alone = np.isin(self.word_starts, single)
        #: Size of everything before each word; a whole word adds WORD_CHARACTERS.
        self.size = np.concatenate(([0], np.cumsum(np.where(alone, 1, WORD_CHARACTERS))))
        text = block.text_of(self.word_starts)
        lines = np.concatenate(([0], np.cumsum(block.data == 10)))
        closes = np.isin(block.data[self.word_ends - 1], np.frombuffer(b".!?", np.uint8))
        for sign in "。！？":
            marks = np.frombuffer(sign.encode(), np.uint8)
            at = np.flatnonzero(alone)
            closes[at] |= (block.data[self.word_starts[at, None] + np.arange(3)] == marks).all(1)
        opens = np.ones(n, bool)
        opens[1:] = closes[:-1] | (lines[self.word_starts[1:]] > lines[self.word_ends[:-1]]) | (text[1:] != text[:-1])
        begins = np.flatnonzero(opens)
        lengths = np.diff(np.append(begins, n))
        sentence = np.repeat(np.arange(len(begins)), lengths)
        self.hashes = RangeHash(LOWER[block.data])(self.word_starts, self.word_ends)
        lowest = np.repeat(lengths > LONGEST, lengths)
        for i in range(1, NEAR + 1):
            apart = sentence[i:] != sentence[:-i]
            lowest[i:] &= apart | (self.hashes[i:] <= self.hashes[:-i])
            lowest[:-i] &= apart | (self.hashes[:-i] <= self.hashes[i:])
        self.first = np.flatnonzero(opens | lowest)
        self.last = np.append(self.first[1:], n) if n else self.first
        self.starts = self.word_starts[self.first]
        self.text = text[self.first]
        self.bounds = np.searchsorted(self.text, np.arange(block.texts + 1))

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every run, the number of its first sentence, and how many
        sentences it has."""
        n, least = len(self.first), WORD_CHARACTERS * LEAST_WORDS
        every = np.arange(n)
        begin, end = self.size[self.first], self.size[self.last]
        to = np.maximum(every + RUN - 1, np.searchsorted(end, begin + least))
        back = np.minimum(every - RUN + 1, np.searchsorted(begin, end - least, side="right") - 1)
        at, to = np.concatenate((every, back)), np.concatenate((to, every))
        inside = (at >= 0) & (to < n)
        at, to = at[inside], to[inside]
        whole = self.text[at] == self.text[to]
        at, to = np.divmod(np.unique(at[whole] * (n + 1) + to[whole]), n + 1)
        return RangeHash(self.hashes)(self.first[at], self.last[to]), at, to - at + 1


def _runs(docs: DataFrame) -> DataFrame:
    """Every run of every text: (run, doc_id, at, size)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sentences = Sentences(block)
                hashes, at, size = sentences.runs()
                text = sentences.text[at]
                ids = batch.column(0).take(pa.array(text + block.first))
                at = at - sentences.bounds[text]
                columns = [signed(hashes), ids, pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["run", "doc_id", "at", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", terminated(F.col("text")).alias("text"))
    return texts.mapInArrow(compute, f"run long, doc_id {kind}, at int, size int")


def _without(block: Block, cuts: list[list[dict] | None]) -> list[tuple[str, int, int]]:
    """Each text without its cut runs, its sentences, and how many were cut."""
    sentences = Sentences(block)
    out = []
    for i, runs in enumerate(cuts):
        lo, hi = sentences.bounds[i : i + 2]
        begin, end = block.offsets[i], block.offsets[i + 1] - 1
        keep = np.ones(end - begin, bool)
        gone = sorted({s for run in runs or [] for s in range(run["at"], run["at"] + run["size"])})
        edges = np.append(sentences.starts[lo:hi], end) - begin
        for s in gone:
            keep[edges[s] : edges[s + 1]] = False
        out.append((block.data[begin:end][keep].tobytes().decode(), int(hi - lo), len(gone)))
    return out


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from the texts of ``docs``.

    The result has the columns and rows of ``docs`` with ``text`` cut,
    followed by the struct ``spans``: ``sentences`` (in the text given) and
    ``removed``.  Of equal runs that with the smallest doc_id, then the
    earliest in its text, is the first and stays.  Case of A-Z and spacing do
    not matter.  A NULL text stays NULL, a text that repeats as a whole
    becomes empty.  Rows that repeat a doc_id count as one text and are cut
    alike; texts without a doc_id are neither compared nor cut.
    """
    runs = saved_table(_runs(docs))
    # Saved, so that the joins can split the rows of a very common run.
    repeated = saved_table(runs.groupBy("run").count().where("count > 1").select("run"))
    repeats = saved_table(runs.join(repeated, "run"))
    first = saved_table(repeats.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first")))
    cuts = (
        repeats.join(first, "run")
        .where(F.struct("doc_id", "at") != F.col("first"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("at", "size")).alias("cuts"))
    )
    places = [f"c{i}" for i in range(len(docs.columns))]
    text, key = places[docs.columns.index("text")], places[docs.columns.index("doc_id")]
    rows = docs.toDF(*places).withColumn("missing", F.col(text).isNull()).withColumn(text, terminated(F.col(text)))
    rows = rows.join(cuts, rows[key] == cuts["doc_id"], "left").select(*places, "missing", "cuts")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text)):
                part = batch.slice(block.first, block.texts)
                done = _without(block, part.column("cuts").to_pylist())
                missing = part.column("missing").to_pylist()
                texts = pa.array([None if gone else d[0] for gone, d in zip(missing, done)], part.schema.field(text).type)
                spans = pa.StructArray.from_arrays([pa.array([d[i] for d in done], pa.int64()) for i in (1, 2)], ["sentences", "removed"])
                columns = [texts if c == text else part.column(c) for c in places]
                yield pa.RecordBatch.from_arrays([*columns, spans], [*places, "spans"])

    counts = T.StructType([T.StructField("sentences", T.LongType()), T.StructField("removed", T.LongType())])
    schema = T.StructType([*(T.StructField(p, f.dataType) for p, f in zip(places, docs.schema)), T.StructField("spans", counts)])
    return rows.mapInArrow(compute, schema).toDF(*docs.columns, "spans")
