"""Tests for the quality rule ledger. The low-quality texts are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql.functions import count_if

from tests.comparing import assert_rows_equal, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    physical_plan,
    generate_text,
    run_sql,
    table,
)
from tillbook.llm import quality, queries, statements

CLEAN_TEXT = generate_text(1, 60)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 9),
    "repeated_phrases": f"{generate_text(3, 20)} {generate_text(4, 20)} {generate_text(3, 20)}",
    "symbols": CLEAN_TEXT.replace(". ", ".## "),
    "repeated_lines": "\n".join(f"Answer{digit}." for digit in "123451352414253"),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))) + ".",
}


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e x a b c d e",
        "é é é é é é",
        "#1 <b>\n \n \n#1 <b>\n#1 <b>\r",
        None,
        "🙂",
    ]
    ledger_df = quality.build_ledger(create_df(spark, list(enumerate(texts))))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert sorted_tuples(ledger_df, *columns) == [
        (0, 11, 11, 0, 0, 10),
        (1, 6, 6, 0, 0, 6),
        (2, 6, 15, 9, 1, 0),
        (3, 0, 0, 0, 0, 0),
        (4, 1, 1, 0, 0, 0),
    ]


def test_each_low_quality_text_sets_its_rule_bit(spark):
    ledger_df = quality.build_ledger(
        create_df(spark, list(LOW_QUALITY_TEXTS.items()), "rule string, text string"),
        ["rule"],
    )
    for rule_name, failures in sorted_tuples(ledger_df, "rule", "failures"):
        assert failures & quality.STANDARD_POLICY.fatal == quality.rule_mask(rule_name)


def test_filter_returns_passing_rows_unchanged_and_computes_metrics_once(spark):
    valid_rows = [
        (None, CLEAN_TEXT, "a", None),
        (1, CLEAN_TEXT.upper(), "b", "c"),
        (1, CLEAN_TEXT.upper(), "b", "c"),
    ]
    invalid_rows = [
        (2, text, "", "")
        for text in (*LOW_QUALITY_TEXTS.values(), None, CLEAN_TEXT.upper().rstrip("."))
    ]
    docs_df = create_df(
        spark,
        valid_rows + invalid_rows,
        "doc_id long, text string, kept string, words string",
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert sorted_tuples(filtered_df) == valid_rows
    assert quality.filter_by_policy(docs_df.limit(0)).isEmpty()
    plan = physical_plan(filtered_df)
    assert plan.count("xxhash64") == 1 and not re.search("Python|Arrow|Exchange", plan)


def test_ablations_match_applying_each_policy_without_the_rule(
    spark, sample_dir, tmp_path
):
    docs_df = queries.read_table(spark, sample_dir("sf0.001"), "documents")
    ledger_df = quality.write_ledger(docs_df, str(tmp_path / "ledger"))
    cases = [(policy, rule) for policy in quality.POLICIES for rule in quality.RULES]

    def count_regained(policy, rule):
        other_rules_mask = ~(1 << rule.bit)
        ablated_policy = replace(
            policy,
            fatal=policy.fatal & other_rules_mask,
            warning=policy.warning & other_rules_mask,
        )
        ablated_count, baseline_count = (
            count_if(variant.keeps(ledger_df.failures))
            for variant in (ablated_policy, policy)
        )
        return ablated_count - baseline_count

    counts = ledger_df.select(*(count_regained(*case) for case in cases)).first()
    expected = sorted(
        (policy.version, rule.name, n) for (policy, rule), n in zip(cases, counts)
    )
    assert any(counts)
    assert (
        sorted_tuples(
            quality.compute_ablations(ledger_df), "policy_version", "rule", "n_regained"
        )
        == expected
    )


def test_sample_and_edge_case_documents_match_sql(spark, sample_dir, tmp_path):
    sample = pq.read_table(
        f"{sample_dir('sf0.01')}/documents.parquet", columns=["doc_id", "text"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        generate_text(5, 8000) + " " + generate_text(5, 300),
    ]
    documents = table(
        [*zip(*sample.to_pydict().values()), *((-1, text) for text in texts)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = run_sql(statements.QUALITY_LEDGER_SQL, documents)
    assert_rows_equal(queries.quality_ledger(spark, str(tmp_path)), expected)
