"""Rule-based quality filtering backed by a reusable ledger of per-document metrics.

The ledger stores each document's metrics and a bitmask of failed rules. A policy is a versioned
mask over those bits, so applying a new policy or running a rule ablation never rescans the text.
Everything uses built-in Spark expressions, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics. Never reassign ``bit``, as persisted ledgers depend on it."""

    bit: int
    name: str
    fails_when: str


RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(4, "stuttering", "100 * n_stutters > 30 * n_words"),
    QualityRule(5, "few_letters", "100 * n_letters < 40 * word_chars"),
    QualityRule(6, "shouting", "100 * n_capitals > 60 * n_letters"),
    QualityRule(
        7, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    QualityRule(8, "unfinished_lines", "100 * n_sentence_lines < 30 * n_lines"),
    QualityRule(9, "brief", "n_words < 50"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents failing any ``fatal`` rule or more than ``tolerance`` ``warning`` rules."""

    version: int
    fatal: int
    warning: int = 0
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = bit_count(failures.bitwiseAND(self.warning))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerance)


def rule_mask(*names: str, rules: Sequence[QualityRule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    masks_by_name = {rule.name: 1 << rule.bit for rule in rules}
    return sum(masks_by_name[name] for name in set(names))


BASE_POLICY = QualityPolicy(1, fatal=rule_mask("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal
    | rule_mask("symbols", "repeated_lines", "stuttering", "few_letters"),
    warning=rule_mask("shouting", "odd_word_length", "unfinished_lines"),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy(
    3, fatal=STANDARD_POLICY.fatal | STANDARD_POLICY.warning | rule_mask("brief")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(
    documents: DataFrame,
    carry: Sequence[str | Column] = ("doc_id",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the ``carry`` columns, ``text`` metrics and ``failures`` bitmask for each input row.

    Null or empty text has all-zero metrics and fails the length rules. Duplicate rows are
    preserved, ids may be null, and input columns not listed in ``carry`` are dropped.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = documents.select(
        struct(*carry).alias("carried"),
        _with_optimizer_barrier(
            text=text,
            words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        ),
    )
    metrics = _quality_metrics(col("text"), col("words"), col("lines"))
    with_metrics = tokenized.select(
        "carried",
        _with_optimizer_barrier(
            **{name: metric.cast("long") for name, metric in metrics.items()}
        ),
    )
    failure_bits = (
        shiftleft(expr(rule.fails_when).cast("long"), rule.bit) for rule in rules
    )
    failures = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), failure_bits, lit(0).cast("long")
    )
    return with_metrics.select("carried.*", *metrics, failures.alias("failures"))


def write_ledger(
    documents: DataFrame, path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the ledger to a new Parquet directory and return a DataFrame that reads from it."""
    ledger = build_ledger(documents, carry)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``. Full rows go through the ledger to avoid a join."""
    ledger = build_ledger(documents, carry=[struct("*").alias("document")])
    return apply_policy(ledger, policy).filter("kept").select("document.*")


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = POLICIES,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger yields no rows.

    ``n_failing`` counts the documents that fail the rule. ``n_regained`` and ``words_regained``
    count the additional documents and words the policy would keep without it. ``always_with`` and
    ``ever_with`` are the bitwise AND and OR of the failing documents' bitmasks.
    """
    failures = col("failures")
    counts_by_mask = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            (failures.bitwiseAND(1 << rule.bit) != 0).alias("failing"),
            (
                policy.keeps(failures.bitwiseAND(~(1 << rule.bit)))
                & ~policy.keeps(failures)
            ).alias("regained"),
        )
        for policy in policies
        for rule in rules
    )
    return (
        counts_by_mask.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(failing, documents, 0)) AS n_failing"),
            expr("sum(if(regained, documents, 0)) AS n_regained"),
            expr("sum(if(regained, words, 0)) AS words_regained"),
            expr("bit_and(failures) FILTER (WHERE failing) AS always_with"),
            expr("bit_or(failures) FILTER (WHERE failing) AS ever_with"),
        )
    )


def _quality_metrics(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    word_chars = length(concat_ws("", words))
    return {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_sentence_lines": size(F.filter(lines, _has_terminal_punctuation)),
        "n_letters": word_chars - regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i + 1))),
    }


def _has_terminal_punctuation(line: Column) -> Column:
    return right(btrim(line, lit(" \t\r\"')”’»")), lit(1)).isin(*".!?…。！？")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``WINDOW_WORDS`` words.

    Sorting makes duplicates adjacent. It is skipped when all n-gram hashes are distinct, since
    there can be no duplicates.
    """
    n_ngrams = size(words) - (WINDOW_WORDS - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), func)[0]


def _with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap columns in a one-row generator so Spark can't inline them into filters and lambdas."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
