"""Language-model scores from a probabilistic suffix tree.

The tree predicts the next character from the longest context that it keeps,
of up to ``DEPTH`` characters.  A context that occurs at least ``LEAST_COUNT``
times is kept when what follows it diverges clearly from what follows the next
shorter context.  Predictions of a context are smoothed with those of the
shorter one.

The tree grows with the corpus and is never in one place.  Contexts that agree
in their nearest three characters form a branch, and whole branches are spread
over the tasks.  Only contexts of one or two characters, of which there are
few in any corpus, go to every task.  Texts are packed, and each pack asks the
branches once for every different gram that it holds.

A text is read as its words in lower case (A-Z only), one space between two,
and an end sign, all as bytes; texts are independent of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.llm.shared import saved_table
from cranklog.llm.textscan import Block, RangeHash, blocks, mix, signed, terminated

DEPTH = 6
#: A context seen only once says nothing about what usually follows it.
LEAST_COUNT = 2
#: Characters of context that every task knows.
TOP = 2
#: Least log-likelihood gain (nats, over the whole corpus) of a kept context.
LEAST_GAIN = 5.0
#: A context weighs its own counts against the shorter context's prediction,
#: which counts as so many characters per different character seen.
SMOOTHING = 5.0
#: Words with at least this share of all tokens have their counts sent to
#: every task (a million at most); counts of rarer words are joined.
COMMON_SHARE = 1e-6

#: Bytes of text in a pack: the larger, the fewer grams are asked for twice.
PACK_BYTES = 4 << 20

END = 10
#: Stands for the end of a text among the word hashes.
END_WORD = np.uint64(0x2545F4914F6CDD1D)
CHARACTER = np.uint64(255)
#: The bytes of a gram that hold its nearest 0, 1, 2... characters of context.
NEAREST = [np.uint64((1 << 64) - (1 << 8 * (8 - i))) for i in range(DEPTH + 1)]


def characters(block: Block) -> np.ndarray:
    """The normalised characters of a lowered block."""
    starts, ends = block.words()
    data = np.maximum(block.data, 1)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    keep = np.cumsum(inside[:-1]).astype(bool)
    at = block.bounds(starts)
    last = np.where(at[1:] > at[:-1], np.append(ends, 0)[at[1:] - 1], block.offsets[1:] - 1)
    data[ends] = 32
    data[last] = END
    keep[ends] = True
    keep[last] = True
    return data[keep]


def grams(chars: np.ndarray) -> np.ndarray:
    """Every character with up to DEPTH before it, in one integer each: the
    nearest character in the highest byte, the character itself in the lowest.
    Contexts stop at the end sign of the text before."""
    context = np.append(np.uint8(END), chars[:-1]).astype(np.uint64) << np.uint64(56)
    for known in (1, 2, 4):
        context[known:] |= context[:-known] >> np.uint64(8 * known)
    starts = np.append(0, np.flatnonzero(chars[:-1] == END) + 1)
    for i in range(DEPTH):
        context[starts[starts < len(chars) - i] + i] &= NEAREST[i + 1]
    return context & NEAREST[DEPTH] | chars


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different ones in ascending order.  For millions of integers this is
    many times faster than ``np.unique``, which hashes them."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _packed(values: np.ndarray) -> bytes:
    """Numbers in one compressed string: the last bytes of all, then the next
    ones, and so on, as those of sorted integers are much alike."""
    size = values.dtype.itemsize
    data = values.view(np.uint8).reshape(-1, size).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_buffer()
    size = int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(numbers.T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending numbers as differences, which are small."""
    return _packed(np.diff(keys, prepend=keys[:1] * 0))


def _unpacked_keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _branches(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal sorted grams out by their nearest three characters: the order that
    puts each branch's together, the branches, and where they begin and end."""
    branch = (mix(keys >> np.uint64(40)) % np.uint64(count)).astype(np.int32)
    order = np.argsort(branch, kind="stable")
    found, first = np.unique(branch[order], return_index=True)
    return order, found, np.append(first, len(keys))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often every word occurs in all texts of ``docs``: (word, n)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                lowered = block.lowered()
                words, n = np.unique(RangeHash(lowered.data)(*lowered.words()), return_counts=True)
                columns = [signed(np.append(words, END_WORD)), pa.array(np.append(n, block.texts))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    rows = docs.select(terminated(F.col("text")).alias("text")).mapInArrow(compute, "word long, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(docs: DataFrame, count: int) -> DataFrame:
    """How often every gram occurs in all texts of ``docs``, packed by branch:
    (branch, grams, n), one row per branch.  Each task adds up its own texts first."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, n = _add_up(parts)
            parts.clear()
            order, found, at = _branches(keys, count)
            keys, n = keys[order], n[order]
            pieces = [[pack(x[a:b]) for a, b in zip(at[:-1], at[1:])] for x, pack in ((keys, _packed_keys), (n, _packed))]
            return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(x, pa.binary()) for x in pieces)], ["branch", "grams", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                parts.append(np.unique(grams(characters(block.lowered())), return_counts=True))
                if sum(len(k) for k, _ in parts) > 6_000_000:
                    yield flush()
        if parts:
            yield flush()

    def add(parts: pa.Table) -> pa.Table:
        keys, n = _add_up([(_unpacked_keys(g), _unpacked(n, np.int64)) for g, n in zip(parts["grams"], parts["n"])])
        return pa.table({"branch": parts["branch"][:1], "grams": pa.array([_packed_keys(keys)], pa.binary()), "n": pa.array([_packed(n)], pa.binary())})

    kind = "branch int, grams binary, n binary"
    return docs.select(terminated(F.col("text")).alias("text")).mapInArrow(compute, kind).groupBy("branch").applyInArrow(add, kind)


class Level(NamedTuple):
    """The kept contexts of one length, and the grams that they begin."""

    contexts: np.ndarray
    total: np.ndarray
    weight: np.ndarray
    grams: np.ndarray
    n: np.ndarray


class Top(NamedTuple):
    """What every task knows: the chance of each character without context, and
    the shortest contexts."""

    chance: np.ndarray
    levels: list[Level]


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted are among the sorted values, and where."""
    at = np.searchsorted(values, wanted)
    hit = np.flatnonzero(values[np.minimum(at, len(values) - 1)] == wanted) if len(values) else np.zeros(0, np.int64)
    return hit, at[hit]


def predict(chance: np.ndarray, keys: np.ndarray, levels: list[Level], depth: int) -> np.ndarray:
    """Chance of each gram's character after its context, given that under the
    contexts shorter than ``depth``, the length of the first level's."""
    chance = chance.copy()
    for i, level in enumerate(levels, depth):
        hit, at = _find(level.contexts, keys & NEAREST[i])
        n = np.zeros(len(hit))
        seen, place = _find(level.grams, keys[hit] & (NEAREST[i] | CHARACTER))
        n[seen] = level.n[place]
        chance[hit] = (n + level.weight[at] * chance[hit]) / (level.total[at] + level.weight[at])
    return chance


def grow(keys: np.ndarray, n: np.ndarray, top: Top, depths: range) -> list[Level]:
    """The levels of the given context lengths, from all grams that belong to them."""
    levels: list[Level] = []
    before = chance = None
    for depth in depths:
        reaches = (keys >> np.uint64(8 * (8 - depth))) & CHARACTER != 0
        found, counts = _add_up([(keys[reaches] & (NEAREST[depth] | CHARACTER), n[reaches])])
        if not len(found):
            break
        if before is None:
            base = predict(top.chance[(found & CHARACTER).astype(np.int64)], found, top.levels, 1)
        else:
            base = chance[np.searchsorted(before, found & (NEAREST[depth - 1] | CHARACTER))]
        contexts = found & NEAREST[depth]
        first = np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1])))
        kinds = np.diff(np.append(first, len(found)))
        total, weight = np.add.reduceat(counts, first), SMOOTHING * kinds
        mine = (counts + np.repeat(weight, kinds) * base) / np.repeat(total + weight, kinds)
        kept = (np.add.reduceat(counts * np.log(mine / base), first) >= LEAST_GAIN) & (total >= LEAST_COUNT)
        inside = np.repeat(kept, kinds)
        levels.append(Level(contexts[first[kept]], total[kept], weight[kept], found[inside], counts[inside]))
        before, chance = found, np.where(inside, mine, base)
    return levels


def fit_top(counts: DataFrame) -> Top:
    """The part of the tree that every task knows."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                (_unpacked_keys(g) & (NEAREST[TOP] | CHARACTER), _unpacked(n, np.int64))
                for g, n in zip(batch.column(0), batch.column(1))
            ]
            if parts:
                keys, n = _add_up(parts)
                yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], ["gram", "n"])

    found = counts.select("grams", "n").mapInArrow(compute, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    keys, n = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    single = np.bincount((keys & CHARACTER).astype(np.int64), n, 256)
    top = Top((single + 0.5) / (single.sum() + 128), [])
    return Top(top.chance, grow(keys, n, top, range(1, TOP + 1)))


def packed_texts(block: Block, rows: np.ndarray) -> list:
    """The characters of a block's texts, with the texts' row numbers: a pack."""
    return [int(rows[0]), rows.tobytes(), _packed(characters(block.lowered()))]


def tree_scores(packs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of each text in ``packs`` (pack, rows, chars) under the tree
    learned from ``training``: (row, score)."""
    spark = packs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = saved_table(gram_counts(training, count))
    sent = spark.sparkContext.broadcast(fit_top(counts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, chars in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = distinct(grams(_unpacked(chars, np.uint8)))
                order, found, at = _branches(keys, count)
                keys = keys[order]
                asked = pa.array([_packed_keys(keys[a:b]) for a, b in zip(at[:-1], at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found), asked], ["pack", "branch", "asked"])

    def answer(known: pa.Table, wanted: pa.Table) -> pa.Table:
        top = sent.value
        parts = [(_unpacked_keys(g), _unpacked(n, np.int64)) for g, n in zip(known["grams"], known["n"])]
        levels = grow(*_add_up(parts), top, range(TOP + 1, DEPTH + 1)) if parts and wanted.num_rows else []
        logs = []
        for asked in wanted["asked"]:
            keys = _unpacked_keys(asked)
            chance = predict(top.chance[(keys & CHARACTER).astype(np.int64)], keys, top.levels, 1)
            logs.append(_packed(np.log10(predict(chance, keys, levels, TOP + 1)).astype(np.float32)))
        return pa.table({"pack": wanted["pack"], "branch": wanted["branch"], "logs": pa.array(logs, pa.binary())})

    def add(packs: pa.Table, answers: pa.Table) -> pa.Table:
        chars = _unpacked(packs["chars"][0], np.uint8)
        keys = grams(chars)
        place = np.argsort(keys)
        keys = keys[place]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        order, _, _ = _branches(keys[new], count)
        logs = np.empty(len(order))
        logs[order] = np.concatenate([_unpacked(x, np.float32) for x in answers.sort_by("branch")["logs"]])
        each = np.empty(len(keys))
        each[place] = logs[np.cumsum(new) - 1]
        starts = np.concatenate(([0], np.flatnonzero(chars == END)[:-1] + 1))
        return pa.table({"row": np.frombuffer(packs["rows"][0].as_buffer(), np.int64), "score": np.add.reduceat(each, starts)})

    asked = packs.select("pack", "chars").mapInArrow(ask, "pack long, branch int, asked binary")
    answers = counts.groupBy("branch").cogroup(asked.groupBy("branch")).applyInArrow(answer, "pack long, branch int, logs binary")
    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(add, "row long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a tree learned from ``training``.

    Both have ``text``.  The result has the columns of ``docs`` without
    ``text``, and the struct ``scored``: ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` and ``score``, log10 probabilities of the text under single
    token counts and under the tree.  NULL counts as the empty text, which has
    the end as its only token.  With nothing to learn from, every character is
    equally likely.
    """
    words = saved_table(word_counts(training))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= max(1, COMMON_SHARE * tokens)).orderBy("word").toArrow() if tokens else None
    spread = float(np.log10(tokens + 0.5 * (distinct + 1)))
    sent = docs.sparkSession.sparkContext.broadcast(
        tuple(c.to_numpy() for c in common.columns) if common else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    )

    others = [c for c in docs.columns if c != "text"]
    places = [f"c{i}" for i in range(len(others))]
    counted = ["row", "n_tokens", "known", "base", "rare"]
    packed = ["pack", "rows", "chars"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's counts, and after those of a block its pack."""
        keys, often = sent.value
        logs = np.log10(np.append(often, 0) + 0.5)
        number = TaskContext.get().partitionId() << 33
        for batch, block in ((batch, block) for batch in batches for block in blocks(batch.column("text"), PACK_BYTES)):
            numbers = np.arange(number, number + block.texts)
            number += block.texts
            starts, ends = block.words()
            hashes = RangeHash(block.lowered().data)(starts, ends)
            at = block.bounds(starts)
            size = np.diff(at)
            hashes = np.insert(hashes, at[1:], END_WORD).view(np.int64)
            text = np.repeat(np.arange(block.texts), size + 1)
            place = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            known = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
            rare = np.concatenate(([0], np.cumsum(np.bincount(text[~known], minlength=block.texts)))).astype(np.int32)
            own = batch.slice(block.first, block.texts).select(places)
            counts = [
                pa.array(numbers),
                pa.array(size + 1),
                pa.array(np.bincount(text[known], minlength=block.texts)),
                pa.array(np.bincount(text[known], logs[place[known]], block.texts)),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known])),
            ]
            kinds = [pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([*own.columns, *counts, *(pa.nulls(block.texts, k) for k in kinds)], [*places, *counted, *packed])
            empty = [pa.nulls(1, c.type) for c in [*own.columns, *counts]]
            pack = [pa.array([value], kind) for value, kind in zip(packed_texts(block, numbers), kinds)]
            yield pa.RecordBatch.from_arrays([*empty, *pack], [*places, *counted, *packed])

    rows = docs.select(*(F.col(c).alias(p) for c, p in zip(others, places)), terminated(F.col("text")).alias("text"))
    fields = [T.StructField(p, docs.schema[c].dataType) for c, p in zip(others, places)]
    added = T.StructType.fromDDL("row long, n_tokens long, known long, base double, rare array<long>, pack long, rows binary, chars binary")
    read = saved_table(rows.mapInArrow(compute, T.StructType([*fields, *added.fields])))
    rows = read.where("row IS NOT NULL").drop(*packed)
    # Saved, so that what the tree was asked and answered is gone before the rows move.
    scores = saved_table(tree_scores(read.where("pack IS NOT NULL").select(packed), training))
    rare = (
        rows.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base"), F.count("n").alias("known"))
    )
    scored = F.struct(
        rows["n_tokens"],
        (rows["known"] + F.coalesce(rare["known"], F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (rows["base"] + F.coalesce(rare["base"], F.lit(0.0)) - rows["n_tokens"] * spread).alias("base_score"),
        scores["score"].alias("score"),
    )
    return rows.join(scores, "row").join(rare, "row", "left").select(*places, scored.alias("scored")).toDF(*others, "scored")
