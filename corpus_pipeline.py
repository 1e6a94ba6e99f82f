"""Corpus preprocessing: quality and language filters, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
Its result is written to shared storage and read back, so losing an executor recomputes at most
one stage's tasks. This module is part of ``tillbook.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import language, pieces, quality
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.queries import PIECE_MODEL, piece_digests, read_table, tokenizer_file
from tillbook.llm.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the standard quality policy. Null and empty texts are dropped."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, then filter by score, not label."""
    return language.filter_by_language_score(docs, language.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, with digests of the IDs and decoded text."""
    encoded_df = pieces.encode(docs, tokenizer_file(PIECE_MODEL), with_decoded=True)
    return encoded_df.select("doc_id", *piece_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
