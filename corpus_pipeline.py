"""From raw documents to token ids: the corpus jobs in the order in which a corpus needs them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.benchmark_leaks import find_leaks, question_and_answer
from roadstat.llm.byte_bpe import RANK_FILE, decode_documents, encode_documents
from roadstat.llm.near_duplicates import near_duplicates
from roadstat.llm.quality_classifier import fit, is_held_out, score_quality
from roadstat.llm.site_lines import remove_spread_lines
from roadstat.llm.tables import stored
from roadstat.sources.tables import table_location

ALIKE = 80  # per cent of common shingles from which on one of two documents is enough


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; null and empty texts go."""
    labels = spark.read.parquet(table_location(folder, "labels"))
    model = fit(spark.read.parquet(table_location(folder, "documents")), labels.where(~is_held_out()))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand on many sites, and documents that had no others."""
    cleaned = remove_spread_lines(docs).where(r"n_removed = 0 or text rlike '\\S'")
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of equal texts with the same or no id."""
    copies = stored(near_duplicates(docs, percent=ALIKE).where("not kept").select("doc_id"), "copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    again = kept.join(repeated, "doc_id", "left_semi").unionByName(kept.where("doc_id is null"))
    return kept.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns) \
        .unionByName(again.dropDuplicates(["doc_id", "text"]).select(docs.columns))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents that hold an item of a benchmark."""
    items = question_and_answer(spark.read.parquet(table_location(folder, "benchmark")))
    leaks = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, text``: token ids, and the text that they decode to."""
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return decode_documents(encode_documents(docs, rank_path), rank_path).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), "tokens",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_copies),
    ("benchmark decontamination", without_leaks),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before it has written."""
    docs = spark.read.parquet(table_location(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
