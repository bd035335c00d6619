"""Texts longer than what is scanned at a time give the same results as in one
piece.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cranklog.llm import jobs, pieces, repeated_bytes, rules, shared
from cranklog.llm.nearest import nearest_neighbours
from cranklog.llm.near_duplicates import near_duplicates


def letters(seed: int, size: int, spaces: bool = True) -> str:
    draw = random.Random(seed)
    return "".join(draw.choices("abcdefghij  \n" if spaces else "abcdefghij", k=size))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("spaces", [True, False])
def test_pieces_of_a_long_text(monkeypatch, spaces):
    words = pieces.vocabulary(jobs.piece_model())
    data = np.frombuffer((" " + letters(1, 20_000, spaces)).encode(), np.uint8)
    key = np.array([77], np.uint64)
    whole = pieces.sample_pieces(data, np.array([0, len(data)]), key, words)[0]
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 3000)
    assert np.array_equal(pieces.sample_text(data, key, words), whole)


def plain_removal(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = {}
    for doc, t in texts.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        out[doc] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest())
    return out


def test_repeated_bytes_in_texts_of_several_slices(spark, tmp_path):
    size = repeated_bytes.SLICE
    shared_part = letters(9, 3000)
    long = letters(2, size - 1200) + shared_part + letters(3, size + 500) + shared_part[:700] + letters(4, 90)
    texts = {1: long, 2: letters(5, 50) + shared_part[100:1500] + "x", 3: letters(6, 3000), 4: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.documents_without_repeated_bytes(spark, str(tmp_path))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_removal({k: v.encode() for k, v in texts.items()}, 400)


def test_every_query_gets_its_neighbours(spark):
    rng = np.random.default_rng(0)
    centres = np.eye(3, 16) * 50
    rows = [(i, (centres[i % 3] + rng.normal(size=16)).tolist()) for i in range(50)]
    vectors = spark.createDataFrame([*rows, (None, [1.0] * 16)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors).collect()
    data = np.array([r[1] for r in rows], np.float32).astype(float)
    for i in range(50):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == i)
        assert [r[0] for r in own] == list(range(1, 21))
        assert all(np.isclose(score, data[i] @ data[other]) for _, other, score in own)
    assert {r.query_id for r in found} == set(range(50))


def test_texts_under_one_id_keep_their_links(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, a), (1, b), (2, a + " new"), (3, b + " new")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {1}


def test_filter_passes_every_key_and_few_others(spark):
    keys = spark.range(0, 200_000, 2)
    passed = spark.range(100_000).where(shared.probably_in(F.col("id"), keys))
    assert passed.where("id % 2 = 0").count() == 50_000
    assert passed.where("id % 2 = 1").count() < 1000


def test_counts_among_ids_are_exact(spark, monkeypatch):
    monkeypatch.setattr(shared, "FILTER_BITS", 1 << 16)  # so that many others pass
    texts = [(i, letters(i, 30), None) for i in range(3000)] + [(1, "again", None), (None, "nobody's", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, note string")
    ids = spark.range(0, 200_000, 2).withColumnRenamed("id", "doc_id")
    assert np.array_equal(rules.gram_counts_among(docs, ids), rules.gram_counts(docs.where("doc_id % 2 = 0")))
