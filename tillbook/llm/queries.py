"""Queries that run each operator with its production settings on a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to
the ``TOKENIZER_DIR`` environment variable. Output files are written to ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillbook.llm import chat, language, pieces, quality, token_files, url_filter, warc
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.url_filter import ALLOW, BLOCK
from tillbook.support.scratch import create_scratch_folder

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, make them seekable, then read back and describe each record."""
    output_path = output_dir or create_scratch_folder(spark, "warc")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{output_path}/monolithic"
    )
    corrupt_archive = (
        warc.normalise(spark, f"{output_path}/monolithic", f"{output_path}/seekable")
        .dropna()
        .first()
    )
    if corrupt_archive:
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}")
    return warc.describe_captures(
        warc.read_records(warc.read_index(spark, f"{output_path}/seekable"))
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write Huffman-coded token files and return each document's offset, length and checksum."""
    output_path = output_dir or create_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    tokenized = token_files.tokenize(
        documents, tokenizer_path, END_OF_DOCUMENT, by_words=True
    )
    token_files.write_tokens(tokenized, output_path)
    return token_files.read_documents(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, propagating blocks to its aliases."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using an 85% similarity threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train(documents.filter("NOT held_out"))
    return language.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failed rules, then apply the standard policy."""
    output_path = output_dir or create_scratch_folder(spark, "quality")
    ledger = quality.write_ledger(
        read_table(spark, data_dir, "documents"), f"{output_path}/ledger"
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        *leading_cols,
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "policy_version",
        *(name for name in ledger.columns if name not in leading_cols),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 512-token context window."""
    documents = read_table(spark, data_dir, "documents")
    with_counts = count_tokens(
        documents, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), limit=512
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_leaks(documents, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of both results."""
    documents = read_table(spark, data_dir, "documents")
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return pieces.encode(documents, model_file, with_decoded=True).select(
        "doc_id", *piece_digests()
    )


def piece_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 of comma-joined ``ids`` and of ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def chat_digests(turns: DataFrame, segment_turns: int = 256) -> DataFrame:
    """Format conversations, parse them back, and return digests of their turns and loss text.

    Each digest covers a whole conversation, so unlike formatting, this check aggregates all of a
    conversation's segments into one row.
    """
    formatted = col("formatted")
    segment_struct = struct(
        "segment",
        "formatted",
        chat.extract_loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    conversations = (
        chat.format_conversations(turns, segment_turns=segment_turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(segment_struct)).alias("segments"),
            F.sum(length(formatted)).alias("formatted_chars"),
        )
        .withColumn("turns", chat.parse_turns(array_join("segments.formatted", "")))
    )
    parsed_turns = col("turns")
    loss_text = array_join("segments.loss", "")
    lines = transform(
        parsed_turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    return conversations.select(
        "conv_id",
        size(parsed_turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
