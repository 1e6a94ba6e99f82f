"""End-to-end corpus pipeline tests, using synthetic documents that each fail at most one stage."""

from __future__ import annotations

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparing import sorted_tuples
from tests.llm.corpus import apply_random_edits, generate_text, table
from tillbook.llm import queries

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input(data_dir, document_rows, benchmark_rows):
    padded_rows = [(*row, None, None) for row in document_rows]
    pq.write_table(table(padded_rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        table(benchmark_rows, "item_id long, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    syllables = {
        "en": "th ing er wh ou ly",
        "de": "sch ei ung ge tz",
        "es": "ña do que os",
        "fr": "eau oi é ç",
    }
    clean_rows = [
        (
            100 * n + seed,
            generate_text(seed, 120, syllables[lang]),
            lang if seed else None,
        )
        for n, lang in enumerate(syllables)
        for seed in range(8)
    ]
    benchmark_item = generate_text(50, 30, syllables["en"])
    rejects_by_stage = {
        "quality_rules": [
            (1000, None, "en"),
            (1001, "", None),
            (1002, "buy now " * 40, "en"),
        ],
        "language_id": [(1003, generate_text(51, 80, "ሀለ ሐመ ሠረ ሰቀ በተ ኀነ"), None)],
        "near_duplicates": [
            (1004, clean_rows[1][1], "en"),
            (1005, apply_random_edits(clean_rows[2][1], 1, 2), "en"),
            clean_rows[3],
        ],
        "decontamination": [
            (1006, f"{generate_text(52, 90, syllables['en'])} {benchmark_item}", "en")
        ],
        "sentencepiece": [],
    }
    data_dir = write_input(
        tmp_path, clean_rows + sum(rejects_by_stage.values(), []), [(1, benchmark_item)]
    )

    docs_df = queries.read_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        del rejects_by_stage[name]
        assert sorted_tuples(docs_df, "doc_id") == sorted(
            row[:1] for row in clean_rows + sum(rejects_by_stage.values(), [])
        )

    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    assert sorted_tuples(docs_df, "doc_id", "ids") == [
        (doc_id, tokenizer.encode(text)) for doc_id, text, _ in clean_rows
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input(tmp_path, [], [])).isEmpty()
