"""Corpus operators against brute force, on small tables made up for the tests:
NULLs, empty and very long texts, repeated rows, clashing column names."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cranklog.llm import jobs
from cranklog.llm import near_duplicates as near_duplicates_module
from cranklog.llm.archives import archive_pages
from cranklog.llm.mixing import mix_sources
from cranklog.llm.near_duplicates import near_duplicates
from cranklog.llm.nearest import nearest_neighbours
from cranklog.llm.pieces import sample_pieces, sampled_pieces, spelled_text, vocabulary
from cranklog.llm.quality import fit_quality, quality_score
from cranklog.llm.repeated_bytes import remove_repeated_bytes
from cranklog.llm.repeated_spans import remove_repeated_spans
from cranklog.llm.rules import CELLS, text_measures
from cranklog.llm.suffix_tree import score_texts

SCHEMA = "doc_id long, text string, source string, cuts int, e string"


def prose(seed: int, words: int) -> str:
    """Made-up text: random words in short sentences."""
    draw = random.Random(seed)
    out = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(out))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base, passage = prose(1, 300), prose(2, 90)
    words = base.split(" ")
    texts = [None, "", " \n\t", "one two", "one two", base, base, base.upper(), " ".join(words[:280]), " ".join([*words[:150], "new", *words[151:]])]
    texts += [prose(3, 60) + ".\n" + passage + ".\n" + prose(4, 50), prose(5, 40) + ".\n" + passage + ".\n" + prose(6, 30)]
    texts += [prose(7, 20_000), "x" * 5000, "é漢▁ \x00 #*$ a|b " * 30] + [prose(100 + i, 80) for i in range(20)]
    out = [(i, t, [None, "a", "b", "ß"][i % 4], i, "kept") for i, t in enumerate(texts)]
    return [*out, out[5], out[0], (None, base, "a", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(docs).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(rows) - 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_find_a_large_family(spark):
    words = prose(9, 200).split(" ")
    family = [(i, " ".join(words[: i % 90] + [f"w{i}"] + words[i % 90 + 1 :])) for i in range(150)]
    got = near_duplicates(spark.createDataFrame(family, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_near_copies_of_one_text_are_compared_with_that_text(spark, monkeypatch):
    """Made-up copies with two new words each, which link with the original only."""
    words = [f"w{i}" for i in range(100)]
    copies = [(i, " ".join(f"new{i}" if j in (i % 45, 50 + i % 44) else w for j, w in enumerate(words))) for i in range(1, 300)]
    compared, verify = [], near_duplicates_module._verify

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "_verify", counted)
    table = spark.createDataFrame([*copies, (300, " ".join(words))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(table).collect()} == {1}
    assert sum(compared) < 3 * 300


def test_repeated_bytes_equal_brute_force(docs, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    listed = [(r[0], (r[1] or "").encode()) for r in rows if r[0] is not None]
    count: dict[bytes, int] = {}
    for _, data in listed:
        for i in range(len(data) - 399):
            count[data[i : i + 400]] = count.get(data[i : i + 400], 0) + 1
    for row in remove_repeated_bytes(docs).where("doc_id IS NOT NULL").collect():
        data = texts[row.doc_id]
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if count[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g), row.doc_id
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_repeated_passage_stays_once(docs, rows):
    cut = {r.doc_id: r for r in remove_repeated_spans(docs).collect()}
    passage = rows[10][1].split(".\n")[1]
    assert passage in cut[10].text and cut[10].text == rows[10][1]
    assert passage not in cut[11].text and cut[11].spans.removed >= 9
    assert rows[11][1].startswith(cut[11].text[:200]) and cut[0].text is None and cut[20].e == "kept"
    assert cut[None].text == rows[5][1]


@pytest.mark.parametrize("ends, letters", [("\n", "abcdefghij"), ("!! ", "abcdefghij"), ("\n", "山川田中人日月火水木"), ("。", "山川田中人日月火水木")])
def test_repeated_short_sentences_go(spark, ends, letters):
    """Made-up lists, shouts and lines without spaces."""
    draw = random.Random(8)

    def lines(count: int) -> str:
        return "".join("".join(draw.choices(letters, k=5)) + ends for _ in range(count))

    passage = lines(30)
    texts = [lines(7) + passage + lines(4), lines(9) + passage + lines(5)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in remove_repeated_spans(table).collect()}
    assert cut == {0: texts[0], 1: texts[1].replace(passage, "")}


def test_repeated_passage_goes_behind_any_lead_in(spark):
    """Made-up passages without sentence ends, which start mid-sentence."""
    passage = prose(20, 120).replace(".", "")
    texts = [prose(30 + i, 40 + i).replace(".", "") + " " + passage for i in range(17)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in remove_repeated_spans(table).collect()}
    middle = " ".join(passage.split(" ")[30:90])
    assert cut[0] == texts[0]
    assert all(middle in texts[i] and len(cut[i]) < len(texts[i]) - len(middle) for i in range(1, 17))


def test_mix_reaches_every_target(docs):
    got = mix_sources(docs).select("source", "cuts", "mix.*").collect()
    assert len(got) == docs.count()
    total, longest = sum(r.size for r in got), max(r.size for r in got)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        mine = [r for r in got if r.source == source]
        assert sum(r.size for r in mine) == size and target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in mine) - target) <= longest
        assert all(r.taken in (0, r.size, 2 * r.size) for r in mine)


def test_pieces_spell_every_text(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = docs.withColumn("pieces", sampled_pieces(F.col("doc_id"), F.col("text"), model))
    got = encoded.withColumn("again", spelled_text(F.col("pieces"), model)).collect()
    assert all(r.again == r.text for r in got)
    again = {(r.doc_id, r.text): r.pieces for r in encoded.repartition(7).collect()}
    assert all(again[r.doc_id, r.text] == r.pieces for r in got)
    assert again[5, got_text(got, 5)] != again[6, got_text(got, 6)]


def test_pieces_of_long_words_are_whole():
    """Made-up lines without spaces: no character that has a piece falls apart
    into bytes, and texts without any piece still are spelled."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = vocabulary(file.read())
    draw = random.Random(3)
    for text in (" " + "".join(draw.choices("山川田中人日月火水木", k=400)), " " + "\x01" * 300, " " + "x" * 900):
        data = np.frombuffer(text.encode(), np.uint8)
        pieces, _ = sample_pieces(data, np.array([0, len(data)]), np.ones(1, np.uint64), words)
        spelled = [words.bytes[i] for i in pieces]
        assert b"".join(spelled) == text.encode()
        assert all(piece.decode() for piece in spelled)


def got_text(got: list, doc_id: int) -> str:
    return next(r.text for r in got if r.doc_id == doc_id)


def test_rule_counts_of_a_known_text(spark):
    line = "a b c d e f g h"
    text = f"{line}\n{line}\n\n#é| z"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(text_measures(F.col("text"), np.zeros(CELLS)).alias("m")).select("m.*").collect()
    assert tuple(row[0]) == (18, 20, 2, 1, 16, 0.0) and tuple(row[1]) == (0, 0, 0, 0, 0, 0.0)


def test_rules_trust_every_good_document(spark, tmp_path):
    """Made-up documents, all marked as good."""
    made = spark.range(12_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "1 AS quality")
    made.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    made.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.quality_rules(spark, str(tmp_path))
    # Trusted texts and corpus are the same, so no n-gram is likelier in either.
    assert found.count() == found.where("log_ratio = 0").count() == 12_000


def test_tree_uses_the_words_before(spark):
    """Made-up texts in which a word starts with the last letter of the one
    before, which word counts cannot know."""
    draw = random.Random(4)

    def chain() -> str:
        letters = draw.choices("abcdefgh", k=61)
        return " ".join(a + b for a, b in zip(letters, letters[1:]))

    texts = [(i, chain()) for i in range(300)]
    table = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    got = score_texts(table, table.where("doc_id < 200")).select("doc_id", "scored.*").collect()
    unseen = [r for r in got if 200 <= r.doc_id < 300]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.train_tokens == 200 * 61 and r.n_tokens == (1 if r.doc_id >= 1000 else 61) for r in got)
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)


def test_tree_keeps_rare_contexts_of_a_large_corpus(spark):
    """Made-up texts: a name seen 20 times among millions of characters."""
    name = "zq" * 3 + "xvkwy"
    texts = [(i, prose(i, 10_000)) for i in range(200)] + [(1000 + i, name) for i in range(20)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = score_texts(spark.createDataFrame([(1, name)], "doc_id long, text string"), table).select("scored.*").first()
    assert got.score > -5


def test_tree_uses_six_characters(spark):
    """Made-up texts whose last letter depends on the letter six before."""
    texts = [(i, f"{'ab'[i % 2]}ccccc{'xy'[i % 2]}") for i in range(400)]
    table = spark.createDataFrame([*texts, (1000, "acccccy")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(table, table.where("doc_id < 400")).select("doc_id", "scored.score").collect()}
    assert got[0] > got[1000] + 1


def test_classifier_learns_from_good_and_unlabelled(spark):
    texts = [(i, prose(i, 60) if i % 4 else " ".join(w.upper() + "!!" for w in prose(i, 60).split(" "))) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    model = fit_quality(table.where("doc_id % 4 = 1 AND doc_id < 400"), table.where("doc_id < 400"))
    got = table.where("doc_id >= 400").select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == (r.doc_id % 4 > 0) for r in got]) > 0.95
    assert fit_quality(table.limit(0), table) is None


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, None), (3, "u", "same"), (4, "u", "same"), (5, "u", "same"), (6, "x\n", "")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 6), 3: ("revisit", 5), 4: ("revisit", 5), 5: ("response", None), 6: ("response", None)
    }
    assert all(got[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)
    assert got[3].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()


def test_neighbours_have_high_recall(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(800, 16)).astype(np.float32)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 800, 20):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(800), -scores)) if i != q][:20]
        assert len(got[q]) == 20
        hits += len(set(best) & set(got[q]))
    assert len(got) == 40 and hits >= 0.9 * 800


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_bytes, remove_repeated_spans, mix_sources])
def test_empty_tables_stay_empty(docs, operator):
    assert operator(docs.limit(0)).count() == 0
