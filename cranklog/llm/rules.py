"""Rules that tell usable texts from noise.

Plain counts catch texts that are too short or repeat themselves.  The rest is
judged by a log-likelihood ratio: how much likelier a text's byte n-grams are
under a multinomial of trusted texts than under one of the whole corpus,
averaged over its n-grams so that length does not matter.  Every text is held
against the same fixed threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cranklog.llm.shared import probably_in, saved
from cranklog.llm.textscan import Block, RangeHash, blocks, mix, terminated, windows

#: Bytes in an n-gram, and the number of cells that n-grams are hashed to.
GRAM = 4
CELLS = 1 << 16
#: Words in a window whose repetition counts.
WINDOW = 8
#: A text is kept from this mean log-likelihood ratio on.  Trusted-like texts
#: lie around zero, as they make up most of a corpus; noise lies far below.
THRESHOLD = -0.4

MARKS = np.zeros(256, bool)
MARKS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cells(block: Block) -> np.ndarray:
    """Hashed cell of the n-gram that starts at each byte."""
    data = block.data.astype(np.uint32)
    code = data[: max(0, len(data) - GRAM + 1)].copy()
    for i in range(1, GRAM):
        code = code << np.uint32(8) | data[i : i + len(code)]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of every cell over all texts, summed in each task first.
    N-grams that reach into the next text don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CELLS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = cells(block)
                across = (block.offsets[1:, None] - np.arange(1, GRAM)).ravel()
                inside = np.ones(len(found), bool)
                inside[across[(across >= 0) & (across < len(found))]] = False
                sums += np.bincount(found[inside], minlength=CELLS)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(sums[seen])], ["cell", "n"])

    rows = texts.select(terminated(F.col("text")).alias("text")).mapInArrow(count, "cell int, n long")
    found = rows.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CELLS)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out


def gram_counts_among(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Occurrences of every cell over the texts whose ``doc_id`` is in ``ids``.

    Texts stay where they are: those that are probably meant are counted, and
    those that wrongly were, found by their ids, are taken off again.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    likely = docs.where(probably_in(F.col("doc_id"), ids))
    wrong = saved(likely.select("doc_id").join(ids, "doc_id", "left_anti").distinct())
    return gram_counts(likely) - gram_counts(docs.where(probably_in(F.col("doc_id"), wrong)).join(wrong, "doc_id", "left_semi"))


def log_ratio(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every cell; half an occurrence is added to each."""
    p, q = ((c + 0.5) / (c.sum() + 0.5 * CELLS) for c in (trusted, corpus))
    return np.log(p / q)


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their text, and which are not the
    first of their kind there."""
    _, first, which, count = np.unique(
        keys ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True
    )
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[which] > 1, later


def measure(block: Block, ratio: np.ndarray) -> list[np.ndarray]:
    """The counts of ``COUNTS`` and the mean log ratio, for each text."""
    n, data = block.texts, block.data
    starts, ends = block.words()
    text = block.text_of(starts)

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, block.offsets))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], breaks[:-1] + 1))
    filled = np.searchsorted(starts, breaks) > np.searchsorted(starts, line_starts)
    line_starts, breaks = line_starts[filled], breaks[filled]
    hashes = RangeHash(data)
    again = _repeats(hashes(line_starts, breaks), block.text_of(line_starts))[1]

    runs = windows(hashes(starts, ends), WINDOW)
    inside = np.flatnonzero(text[: len(runs)] == text[WINDOW - 1 :][: len(runs)])
    often = inside[_repeats(runs[inside], text[inside])[0]]
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, often, 1)
    np.add.at(steps, often + WINDOW, -1)
    covered = np.flatnonzero(np.cumsum(steps[:-1]) > 0)

    letters = ~np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8)) & ((data & 0xC0) != 0x80)
    sums = np.concatenate(([0.0], np.cumsum(ratio[cells(block)])))
    first, last = np.minimum(block.offsets[:-1], len(sums) - 1), np.minimum(np.maximum(block.offsets[1:] - GRAM + 1, block.offsets[:-1]), len(sums) - 1)
    return [
        np.bincount(text, minlength=n),
        per_text(np.flatnonzero(letters)),
        per_text(np.flatnonzero(MARKS[data])),
        per_text(line_starts[again]),
        np.bincount(text[covered], minlength=n),
        (sums[last] - sums[first]) / np.maximum(last - first, 1),
    ]


def text_measures(text: Column, ratio: np.ndarray) -> Column:
    """Struct of the counts and the ``log_ratio`` of a text.

    ``n_words`` words hold ``word_chars`` characters; ``n_symbols`` characters
    are markup signs; ``n_dup_lines`` lines with a word equal an earlier line;
    ``n_repeat_words`` words lie in windows of eight words that occur more
    than once in the text.  A NULL text counts as empty: all are 0.
    """

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", log_ratio double")
    def compute(texts: pa.Array) -> pa.Array:
        parts = [measure(block, ratio) for block in blocks(texts)]
        columns = [pa.array(np.concatenate(c).astype(np.int64 if i < len(COUNTS) else np.float64)) for i, c in enumerate(zip(*parts))]
        return pa.StructArray.from_arrays(columns, [*COUNTS, "log_ratio"])

    return compute(terminated(text))
