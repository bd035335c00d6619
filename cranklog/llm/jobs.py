"""Corpus jobs: each reads tables of a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cranklog.llm.archives import archive_pages
from cranklog.llm.centroids import cluster_vectors
from cranklog.llm.conversation_trie import branched, ordered_turns, prefix_trie
from cranklog.llm.mixing import mix_sources
from cranklog.llm.near_duplicates import near_duplicates
from cranklog.llm.nearest import nearest_neighbours
from cranklog.llm.pieces import sampled_pieces, spelled_text
from cranklog.llm.quality import QualityModel, fit_quality, quality_score
from cranklog.llm.repeated_bytes import remove_repeated_bytes
from cranklog.llm.repeated_spans import remove_repeated_spans
from cranklog.llm.rules import COUNTS, THRESHOLD, gram_counts, gram_counts_among, log_ratio, text_measures
from cranklog.llm.shared import in_fold, saved
from cranklog.llm.suffix_tree import score_texts
from cranklog.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from cranklog.session import fresh_path

PIECE_MODEL = "piece_bpe_32k.model"

#: Texts scored below this are not good enough to keep.
GOOD = 0.3

#: Hosts and paths whose pages are wanted, or not.
URL_RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]

#: Conversations come in families of so many ids; the first one's opening is shared.
FAMILY = 100
LONGEST_OPENING = 5


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default the one
    that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def labelled_good(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Texts that people marked as good, among the usable labels."""
    good = labels.where((F.col("quality") == 1) & usable).select("doc_id").distinct()
    return docs.select("doc_id", "text").join(good, "doc_id", "left_semi")


def quality_model(spark: SparkSession, root: str) -> QualityModel | None:
    """The classifier, fitted without the documents held out for testing it."""
    docs = table(spark, root, "documents")
    usable = ~in_fold(F.col("doc_id"), 0)
    return fit_quality(labelled_good(docs, table(spark, root, "labels"), usable), docs.where(usable))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one of five folds is held out from learning."""
    score = quality_score(F.col("text"), quality_model(spark, root))
    scored = table(spark, root, "documents").select("doc_id", score.alias("score"))
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a suffix tree and under plain
    word counts, both learned from four of five folds."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 1)
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "scored.*")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document.

    The corpus side of the log ratio is counted over all documents, the
    trusted side over all of those marked as good.
    """
    docs = table(spark, root, "documents")
    good = table(spark, root, "labels").where("quality = 1").select("doc_id")
    ratio = log_ratio(gram_counts_among(docs, good), gram_counts(docs))
    measured = docs.select("doc_id", text_measures(F.col("text"), ratio).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("log_ratio") >= THRESHOLD)).alias("kept"), "log_ratio"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose word 5-grams overlap by three quarters."""
    return near_duplicates(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that occur earlier in the corpus."""
    return remove_repeated_spans(table(spark, root, "documents")).select(
        "doc_id", "text", F.col("spans.sentences").alias("n_sentences"), F.col("spans.removed").alias("n_removed")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a training mix takes of every document."""
    return mix_sources(table(spark, root, "documents").select("doc_id", "text", "source")).select("doc_id", "mix.*")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sampled pieces of every document, with the text they decode to."""
    model = piece_model()
    encoded = table(spark, root, "documents").select("doc_id", sampled_pieces(F.col("doc_id"), F.col("text"), model).alias("pieces"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", spelled_text(F.col("pieces"), model).alias("text"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth embedding."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and list what they hold."""
    return archive_pages(table(spark, root, "pages"), fresh_path(spark, "archives"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What repeated strings of 400 bytes take from every document, and the
    SHA-256 of what is left."""
    cut = remove_repeated_bytes(table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their addresses."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """What conversations share at their start, and what processing each shared
    start only once would save.

    Each family of conversations begins with turns of its first member; how many
    is fixed by a conversation's id.
    """
    turns = saved(ordered_turns(table(spark, root, "conversations")))
    conv = F.col("conv_id")
    opening = F.crc32(conv.cast("string").cast("binary")) % (LONGEST_OPENING + 1)
    shared = branched(turns, conv - conv % FAMILY, opening, LONGEST_OPENING)
    return prefix_trie(shared, turns.where("place = 1").select("conv_id"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return cluster_vectors(table(spark, root, "embeddings"))
