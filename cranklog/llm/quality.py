"""Quality classifier learned from positive and unlabelled texts.

Only trusted good texts are known; everything else on the web is unlabelled,
good and bad mixed.  A linear model is fitted by minimising the non-negative
unbiased risk of Kiryo et al.: with the share ``prior`` of good texts among
the unlabelled ones, the loss on unseen bad texts is the unlabelled loss less
``prior`` times the loss of the good texts counted as bad, never below zero.

A text is described by how often pairs of neighbouring character classes occur
in it, and by how much it repeats its own words.  That tells running prose from
shouting, symbol noise, lists and stuttering in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cranklog.llm.shared import share
from cranklog.llm.textscan import Block, RangeHash, blocks, mix, terminated

#: Trusted and unlabelled texts used for fitting, at most about this many each.
FIT_ROWS = 4000


def _classes() -> np.ndarray:
    """Character classes: letters by case, digits, spaces, lines, the ASCII
    signs one by one, and bytes of other alphabets."""
    table = np.full(256, 4, np.uint8)
    table[0:33] = 2
    table[10] = 3
    table[97:123] = 0
    table[65:91] = 1
    table[48:58] = 5
    signs = [c for c in range(33, 127) if table[c] == 4]
    table[signs] = np.arange(6, 6 + len(signs))
    return table


CLASSES = _classes()
KINDS = int(CLASSES.max()) + 1
WIDTH = KINDS**2 + 2


def repetition(block: Block) -> np.ndarray:
    """Per text, the share of words equal to the word before, and the share of
    words that occurred before in the text."""
    starts, ends = block.words()
    words, text = RangeHash(block.data)(starts, ends), block.text_of(starts)
    count = np.maximum(np.bincount(text, minlength=block.texts), 1)
    stutter = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    first = np.unique(words ^ mix(text.astype(np.uint64)), return_index=True)[1]
    fresh = np.bincount(text[first], minlength=block.texts)
    return np.stack([np.bincount(text[stutter], minlength=block.texts) / count, 1 - np.minimum(fresh / count, 1)], 1)


def features(block: Block) -> np.ndarray:
    """One row per text: square roots of the shares of its class pairs, and
    its repetition."""
    kinds = CLASSES[block.data].astype(np.int64)
    pairs = kinds[:-1] * KINDS + kinds[1:]
    lengths = np.diff(block.offsets)
    row = np.repeat(np.arange(block.texts), lengths)[:-1]
    inside = row == np.repeat(np.arange(block.texts), lengths)[1:]
    counts = np.bincount(row[inside] * KINDS**2 + pairs[inside], minlength=block.texts * KINDS**2)
    counts = counts.reshape(block.texts, KINDS**2)
    pairs = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return np.concatenate([pairs, repetition(block)], 1).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30).astype(np.float64)))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 300, rate: float = 0.02) -> QualityModel:
    """Adam on the non-negative risk over centred and scaled features; without
    a prior, plainly tell ``good`` from ``mixed``."""
    centre, scale = mixed.mean(0), 1 / (mixed.std(0) + 0.02)
    good, mixed = (good - centre) * scale, (mixed - centre) * scale
    x = np.zeros(good.shape[1] + 1)
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(good @ x[:-1].astype(np.float32) + x[-1], -30, 30)))
        u = 1 / (1 + np.exp(-np.clip(mixed @ x[:-1].astype(np.float32) + x[-1], -30, 30)))
        missed = np.append((p - 1) @ good / len(good), (p - 1).mean())
        as_bad = np.append(p @ good / len(good), p.mean())
        unlabelled = np.append(u @ mixed / len(mixed), u.mean())
        if prior is None:
            slope = missed + unlabelled
        else:
            bad_risk = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
            slope = prior * missed + (unlabelled - prior * as_bad) if bad_risk >= 0 else prior * as_bad - unlabelled
        slope = slope + 1e-3 * np.append(x[:-1], 0)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        x = x - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = x[:-1] * scale
    return QualityModel(weights.astype(np.float32), float(x[-1] - weights @ centre), 1.0 if prior is None else prior)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among ``mixed``.

    Above a high enough score of any separating model only good texts are
    left, and there the unlabelled tail is ``prior`` times the good tail.  The
    smallest ratio of the two tails is taken, over tails that hold at least a
    third of the good texts, less one standard error: an estimate too high
    would let rare kinds of bad texts pass as good.
    """
    half = _descend(good[::2], mixed[::2], None)
    p, u = np.sort(half.score(good[1::2])), np.sort(half.score(mixed[1::2]))
    at = p[: max(1, 2 * len(p) // 3)]
    good_tail = 1 - np.searchsorted(p, at, side="left") / len(p)
    mixed_tail = 1 - np.searchsorted(u, at, side="left") / len(u)
    ratio = min(1.0, (mixed_tail / good_tail).min())
    return float(np.clip(ratio - np.sqrt(ratio * (1 - ratio) / len(u)), 0.05, 0.99))


def _feature_rows(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample of texts, shuffled, on the driver."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                rows = features(block).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["f"])

    table = texts.select(terminated(F.col("text")).alias("text")).mapInArrow(compute, "f binary").toArrow()
    raw = b"".join(table.column(0).to_pylist())
    rows = np.frombuffer(raw, np.float16).reshape(-1, WIDTH).astype(np.float32)
    return rows[np.random.default_rng(0).permutation(len(rows))]


def fit_quality(good: DataFrame, unlabelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit the model from two tables with ``doc_id`` and ``text``.

    About ``fit_rows`` rows of each are used, chosen by a hash of the id.
    Returns None if either table is empty.
    """
    samples = []
    for table in (good, unlabelled):
        rows = table.select("doc_id").count()
        part = min(1.0, fit_rows / max(rows, 1))
        samples.append(_feature_rows(table if part == 1 else table.where(share(F.col("doc_id"), part, 5))))
    good_rows, mixed_rows = samples
    if len(good_rows) < 2 or len(mixed_rows) < 2:
        return None
    return _descend(good_rows, mixed_rows, estimate_prior(good_rows, mixed_rows))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is good.

    NULL and empty texts are scored as a text without any characters, equal
    texts alike; without a model every text scores 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(features(block)) for block in blocks(texts)] or [np.zeros(0)]))

    return score(terminated(text))
