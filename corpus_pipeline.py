"""From raw documents to sampled training pieces.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns of ``docs``; the last returns the encoded texts.  Columns that the
stages do not know pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cranklog.llm import jobs
from cranklog.llm.mixing import mix_sources
from cranklog.llm.near_duplicates import near_duplicates
from cranklog.llm.pieces import sampled_pieces
from cranklog.llm.quality import quality_score
from cranklog.llm.repeated_spans import remove_repeated_spans
from cranklog.llm.shared import saved_table


def _aside(docs: DataFrame, name: str) -> DataFrame:
    """Rename a column that has the name of one that a stage adds."""
    return docs.withColumnRenamed(name, f"{name} of the documents")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(F.col("text"), jobs.quality_model(spark, sf_dir)) >= jobs.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat id and text one stays; documents without an id all stay.
    """
    groups = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    rest = docs.where("doc_id IS NOT NULL").join(groups, "doc_id", "left_anti").select(docs.columns)
    return rest.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; a document that had words
    and loses all of them goes."""
    cut = remove_repeated_spans(_aside(docs, "spans")).where("spans.removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    cut = cut.drop("spans").toDF(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its target share."""
    mixed = mix_sources(_aside(docs, "mix"))
    copies = F.when(F.col("mix.size") > 0, F.col("mix.taken") / F.col("mix.size")).otherwise(0).cast("int")
    kept = [c for c in mixed.columns if c != "mix"]
    return mixed.select(*kept, F.explode(F.array_repeat(F.lit(0), copies)).alias("copy of the row")).drop("copy of the row").toDF(*docs.columns)


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled pieces of every document."""
    pieces = sampled_pieces(F.col("doc_id"), F.col("text"), jobs.piece_model())
    return docs.select("doc_id", "source", pieces.alias("pieces"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("source mix", mixed_sources),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before kept."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir))
    return docs
