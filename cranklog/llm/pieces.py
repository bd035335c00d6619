"""Sampled SentencePiece segmentations, and decoding them again.

All ways to write a text as vocabulary pieces form a lattice.  A forward pass
adds up the probability of every prefix (forward filtering); walking back from
the end, each piece is drawn in proportion to its share (backward sampling).
The draws depend only on the row's key, the seed and the place in the text, so
a segmentation is the same in every run and on every partitioning.

Pieces never reach across a space or line break into the next word, so the
lattice of a text falls apart into those of its words; equal words of a batch
share one forward pass.  Long words and lines without spaces fall apart further,
but only at places that no piece spans.  Everything works on bytes: a space stands for the
vocabulary's word mark, and bytes that no piece covers use the byte pieces.
Decoding therefore gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cranklog.llm.textscan import RangeHash, blocks, mix

#: In words of more bytes, places that no piece spans are looked for.
LONG_WORD = 32
#: Bytes that are segmented at a time, in longer texts up to the next space.
BLOCK_BYTES = 512 << 10
WORD_MARK = "▁"


class Vocabulary:
    """The pieces of a SentencePiece model, as bytes with log weights.

    Unigram models carry log probabilities.  BPE models carry merge ranks;
    there a piece's weight follows Zipf's law over the ranks.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(spm.get_piece_size())
        self.bytes = [
            bytes([int(spm.id_to_piece(i)[3:5], 16)]) if spm.is_byte(i)
            else b"" if spm.is_control(i) or spm.is_unknown(i)
            else spm.id_to_piece(i).replace(WORD_MARK, " ").encode()
            for i in ids
        ]
        scores = np.array([spm.get_score(i) for i in ids])
        weights = scores if scores.min() > -100 else -np.log(2 - scores)
        single = [i for i in ids if spm.is_byte(i)]
        if len(single) != 256:
            raise ValueError("the model needs byte pieces to write every text without loss")
        self.byte_ids = np.zeros(256, np.int32)
        self.byte_ids[[self.bytes[i][0] for i in single]] = single
        #: Low enough to lose against any piece.
        self.byte_weight = -20.0

        usable = [
            i for i in ids
            if self.bytes[i] and not spm.is_byte(i)
            and b"\n" not in self.bytes[i] and b" " not in self.bytes[i].lstrip(b" ")
        ]
        tails = {self.bytes[i][k:]: -1 for i in usable for k in range(1, len(self.bytes[i]))}
        tails |= {self.bytes[i]: i for i in usable}
        data = np.frombuffer(b"".join(tails), np.uint8)
        ends = np.cumsum([len(x) for x in tails])
        keys = RangeHash(data)(np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(keys)
        found = np.array(list(tails.values()), np.int32)[order]
        self.longest = max(map(len, tails))
        self.keys = np.append(keys[order], np.zeros(16, np.uint64))
        self.ids = np.append(found, np.full(16, -1, np.int32))
        self.weights = np.maximum(weights, -19)[self.ids]
        slots = self.keys[: len(order)] >> np.uint64(44)
        self.slots = np.searchsorted(slots, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.crowd = np.bincount(slots.astype(np.int64), minlength=1 << 20).astype(np.int8)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place in ``ids`` and ``weights`` of each hashed string that is a
        piece or the tail of one (id -1), or -1."""
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        at = self.slots[slot]
        found = np.where(self.keys[at] == hashes, at, -1)
        rest, i = np.flatnonzero((found < 0) & (self.crowd[slot] > 1)), 1
        while len(rest):
            hit = self.keys[at[rest] + i] == hashes[rest]
            found[rest[hit]] = at[rest[hit]] + i
            i += 1
            rest = rest[~hit & (self.crowd[slot[rest]] > i)]
        return found


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    return Vocabulary(model)


def _words(data: np.ndarray, offsets: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Where the independent stretches of a block start."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    lengths = np.diff(np.append(starts, len(data)))
    long = lengths > LONG_WORD
    if not long.any():
        return starts
    place = np.flatnonzero(np.repeat(long, lengths))
    room = place - np.repeat(starts[long], lengths[long]) + 1
    hashes, ends, longest = RangeHash(data), place + 1, np.ones(len(place), np.int64)
    open_ = np.arange(len(place))
    for size in range(1, words.longest + 1):
        open_ = open_[room[open_] >= size]
        found = words.find(hashes(ends[open_] - size, ends[open_]))
        longest[open_[(found >= 0) & (words.ids[found] >= 0)]] = size
        open_ = open_[found >= 0]
        if not len(open_):
            break
    spans = np.bincount(ends - longest + 1, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    free = np.cumsum(spans)[place] == 0
    cut[place[free]] = True
    return np.flatnonzero(cut[:-1])


class Lattice(NamedTuple):
    """Weighted pieces of distinct words, grouped by where they end.

    The prefix of length t of word r is number ``level[t - 1] + r``.  ``reach``
    is its weight, in units of its heaviest last piece's part; its last pieces
    are entries ``first[number]`` up to the next number's, each with its part of
    that weight.
    """

    level: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    weight: np.ndarray
    piece: np.ndarray
    size: np.ndarray


def _forward(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: Vocabulary) -> Lattice:
    """Forward filtering over distinct words, longest first.

    Weights of prefixes are kept as logarithms, so that they do not vanish in
    long words.
    """
    hashes = RangeHash(data)
    logs, reach, counts, entries = [np.zeros(len(starts))], [], [], []
    for t in range(1, int(lengths.max(initial=0)) + 1):
        n = int(np.searchsorted(-lengths, -t, side="right"))
        ends, open_ = starts[:n] + t, np.arange(n)
        hits = []
        for size in range(1, min(t, words.longest) + 1):
            found = words.find(hashes(ends[open_] - size, ends[open_]))
            if size == 1:
                lone = np.flatnonzero((found < 0) | (words.ids[found] < 0))
                hits.append((lone, words.byte_weight + logs[t - 1][lone], words.byte_ids[data[ends[lone] - 1]], 1))
            going = found >= 0
            open_, found = open_[going], found[going]
            real = words.ids[found] >= 0
            hit, found = open_[real], found[real]
            hits.append((hit, words.weights[found] + logs[t - size][hit], words.ids[found], size))
            if not len(open_):
                break
        most, whole, count = np.full(n, -np.inf), np.zeros(n), np.zeros(n, np.int64)
        for rows, weight, _, _ in hits:
            most[rows] = np.maximum(most[rows], weight)
        for rows, weight, _, _ in hits:
            np.exp(weight - most[rows], out=weight)
            whole[rows] += weight
            count[rows] += 1
        free = np.cumsum(count) - count
        total = int(count.sum())
        level = np.empty(total), np.empty(total, np.int32), np.empty(total, np.int16)
        for rows, *values in hits:
            for column, value in zip(level, values):
                column[free[rows]] = value
            free[rows] += 1
        logs.append(most + np.log(whole))
        reach.append(whole)
        counts.append(count)
        entries.append(level)
    weight, piece, size = (np.concatenate(x) for x in zip(*entries))
    levels = np.cumsum([0, *map(len, counts)])
    first = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    return Lattice(levels, np.concatenate(reach), first, weight, piece, size)


def sample_pieces(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a block in order, and where each text's begin."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = _words(data, offsets, words)
    lengths = np.diff(np.append(starts, len(data)))
    _, first, which = np.unique(RangeHash(data)(starts, starts + lengths), return_index=True, return_inverse=True)
    order = np.argsort(-lengths[first], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    lattice = _forward(data, starts[first[order]], lengths[first[order]], words)

    out = np.full(len(data), -1, np.int32)
    word, length = rank[which], lengths
    text = np.searchsorted(offsets, starts, side="right") - 1
    seed = keys[text] - (offsets[text].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    while len(length):
        end = starts + length
        draw = (mix(seed + end.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) / float(1 << 24)
        at = lattice.level[length - 1] + word
        entry, last = lattice.first[at], lattice.first[at + 1] - 1
        left = np.flatnonzero(entry < last)
        rest = draw[left] * lattice.reach[at[left]]
        while len(left):
            rest = rest - lattice.weight[entry[left]]
            on = (rest >= 0) & (entry[left] < last[left])
            left, rest = left[on], rest[on]
            entry[left] += 1
        out[end - 1] = lattice.piece[entry]
        length = length - lattice.size[entry]
        more = length > 0
        starts, length, word, seed = starts[more], length[more], word[more], seed[more]
    places = np.flatnonzero(out >= 0)
    return out[places], np.searchsorted(places, offsets)


def _slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text where words begin, so that it needs no more memory than
    short ones."""
    at = 0
    while at < len(data):
        to, ahead = at + BLOCK_BYTES, 0
        while to < len(data):
            near = data[to - 1 : to + BLOCK_BYTES]
            free = np.flatnonzero(((near[1:] == 32) & (near[:-1] != 32)) | (near[1:] == 10) | (near[:-1] == 10))
            if len(free):
                ahead = int(free[0])
                break
            to += BLOCK_BYTES
        to = min(len(data), to + ahead)
        yield at, to
        at = to


def sample_text(data: np.ndarray, key: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Piece ids of one text of any length."""
    parts = [
        sample_pieces(data[a:b], np.array([0, b - a]), key + np.full(1, a, np.uint64) * np.uint64(0x9E3779B97F4A7C15), words)[0]
        for a, b in _slices(data)
    ]
    return np.concatenate(parts)


def sampled_pieces(key: Column, text: Column, model: bytes, seed: int = 0) -> Column:
    """Piece ids of one sampled segmentation per row.

    ``model`` is the content of a SentencePiece model file with byte pieces.
    Equal texts under different keys get different samples; rows that repeat
    key and text get the same.  A NULL text has NULL pieces, an empty one none.
    """

    @F.arrow_udf("array<int>")
    def encode(keys: pa.Array, texts: pa.Array) -> pa.Array:
        words, seeds = vocabulary(model), mix(keys.to_numpy().view(np.uint64))
        done = []
        for block in blocks(texts, BLOCK_BYTES):
            own = seeds[block.first : block.first + block.texts]
            if len(block.data) > BLOCK_BYTES:
                ids = sample_text(block.data, own, words)
                done.append((ids, np.array([0, len(ids)])))
            else:
                done.append(sample_pieces(block.data, block.offsets, own, words))
        return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)) for ids, at in done])

    marked = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
    return F.when(text.isNotNull(), encode(F.xxhash64(key, F.lit(seed)), marked))


def spelled_text(pieces: Column, model: bytes) -> Column:
    """The text that piece ids spell; NULL for NULL."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        spelled = pa.array(vocabulary(model).bytes, pa.binary())
        out = []
        for at in range(0, len(lists), 256):
            part = lists.slice(at, 256)
            flat = spelled.take(part.flatten())
            _, offsets, data = flat.buffers()
            ends = np.frombuffer(offsets, np.int32)[: len(flat) + 1]
            bounds = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(part).to_numpy())))].tolist()
            data = memoryview(data or b"")
            out += [str(data[a + 1 : b], "utf-8") for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.string())

    return F.when(pieces.isNotNull(), decode(F.coalesce(pieces, F.array().cast("array<int>"))))
