"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one voting with linear support vector machines (SVMs) over hashed character
n-grams. Each within-family SVM is trained on only two languages, so its weights focus on the
features that distinguish those closely related languages. Each SVM is fitted in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    greatest,
    row_number,
    struct,
)

from tillbook.llm.arrays import to_binary_array, to_byte_buffer, hash_multipliers
from tillbook.llm.storage import stored
from tillbook.llm.workers import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_key,
    sanitize_text,
    with_computed_columns,
)
from tillbook.support.joins import attach

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Each unlisted language forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 13
_N_FEATURES = 1 << FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_NGRAM_MULTIPLIERS = hash_multipliers(_MAX_NGRAM_LENGTH, seed=3).astype(np.uint32)[
    :, None
]
_TEXT_BATCH_SIZE = 512
_BATCH_BYTES = 1 << 16
_MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one row of ``weights`` per pair of ``classes``, in order."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and a confidence based on its minimum margin.

        The class with the most votes is chosen; ties go to the larger minimum pairwise margin.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full_like(votes, np.inf)
        class_pairs = combinations(range(len(self.classes)), 2)
        for (positive, negative), margins in zip(
            class_pairs, self.weights @ features.T
        ):
            for class_index, margin in ((positive, margins), (negative, -margins)):
                votes[class_index] += margin > 0
                min_margins[class_index] = np.minimum(min_margins[class_index], margin)
        confidence = 1 / (1 + np.exp(-_MARGIN_SCALE * min_margins))
        predictions = np.argmax(votes + confidence, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        for start in range(0, len(valid_rows) if self.within else 0, _TEXT_BATCH_SIZE):
            rows = valid_rows[start : start + _TEXT_BATCH_SIZE]
            features = _extract_features(texts.take(rows))
            families, family_scores = self.families.decide(features)
            for family in np.unique(families):
                classifier = self.within[family]
                in_family = families == family
                predictions, confidence = classifier.decide(features[in_family])
                languages[rows[in_family]] = np.array(classifier.classes, object)[
                    predictions
                ]
                scores[rows[in_family]] = family_scores[in_family] * confidence
        return {
            "lang_pred": pa.array(languages, pa.string()),
            "score": pa.array(scores.round(4)),
        }


def train(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_size: int = 1000,
    cost: float = 10.0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each SVM uses at most ``sample_size`` distinct, untruncated texts per class, sampled by hash.
    ``cost`` is the SVM penalty parameter, which trades off training error against margin width.
    """
    sample_df = _sample_training_data(labelled_df, sample_size)
    family_by_lang = {
        language: family for family, members in families.items() for language in members
    }
    members: dict[str, list[str]] = {}
    for (language,) in sorted(sample_df.select("lang").distinct().collect()):
        members.setdefault(family_by_lang.get(language, language), []).append(language)

    class_pairs = list(combinations(members.values(), 2))
    ends = [len(class_pairs)]
    for languages in members.values():
        class_pairs += combinations([[language] for language in languages], 2)
        ends.append(len(class_pairs))
    family_weights, *lang_weights = np.split(
        _fit_pairwise_classifiers(sample_df, class_pairs, sample_size, cost), ends[:-1]
    )
    return LanguageModel(
        OneVsOneClassifier(list(members), family_weights),
        list(map(OneVsOneClassifier, members.values(), lang_weights)),
    )


def identify_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using the full ``text`` as the only input.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model was trained on no languages. All rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are replaced.
    """
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents_df, sanitize_text(), schema, lambda: model.predict
    )


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged.

    Chance-level confidence (0.5) at both stages gives a score of 0.25. A model trained on no
    languages cannot score texts, so every text that contains a letter is kept.
    """
    if not model.within:
        return documents_df.filter(sanitize_text().rlike(r"\p{L}"))
    scored_df = identify_language(
        documents_df.select(struct("*").alias("document"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_confident).select("document.*")


def _sample_training_data(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return sampled (lang, rank, features) rows, downsampling before shuffling or ranking texts."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumn(
        "draw", expr("shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)")
    )
    cutoff = greatest(F.min("draw"), 1.2 * sample_size / approx_count_distinct("draw"))
    cutoffs_df = stored(
        hashed_df.groupBy("lang").agg(cutoff.alias("cutoff")).repartition(1), "cutoffs"
    )
    sampled_df = (
        attach(hashed_df, cutoffs_df, "lang").filter("draw <= cutoff").distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = sampled_df.select("lang", "text", rank.alias("rank")).filter(
        col("rank") <= sample_size
    )
    features_df = with_computed_columns(
        ranked_df, col("text"), "features binary", lambda: _pack_features
    )
    return stored(features_df.drop("text"), "language-sample")


def _fit_pairwise_classifiers(
    sample_df: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    sample_size: int,
    cost: float,
) -> np.ndarray:
    """Fit one weight vector per pair of language sets, with the first set as the positive class."""
    weights = np.zeros((len(class_pairs), _N_FEATURES), np.float32)
    if not class_pairs:
        return weights
    assignments = [
        {
            "duel": pair_id,
            "lang": language,
            "side": label,
            "quota": -(-sample_size // len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    assignments_df = sample_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    examples_df = sample_df.join(assignments_df, "lang").filter("rank <= quota")
    sorted_df = examples_df.repartition(len(class_pairs), "duel").sortWithinPartitions(
        "duel", "rank", "lang"
    )
    fit = partial(_fit_svm_batches, cost)
    weights_df = map_batches(
        sorted_df.select("duel", "side", "features"), fit, "duel long, weights binary"
    )
    for pair_id, weight_bytes in weights_df.collect():
        weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _fit_svm_batches(cost: float, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "duel"):
        pair_ids = batch["duel"].to_numpy()
        labels = batch["side"].to_numpy()
        features = (
            to_byte_buffer(batch["features"])[0]
            .view(np.float16)
            .reshape(-1, _N_FEATURES)
        )
        for pair_id in np.unique(pair_ids):
            signed_features = features[pair_ids == pair_id] * labels[
                pair_ids == pair_id, None
            ].astype(np.float32)
            weights = _solve_svm(signed_features, labels[pair_ids == pair_id] > 0, cost)
            yield pa.record_batch({"duel": [pair_id], "weights": [weights.tobytes()]})


def _solve_svm(
    signed_features: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM with class-balanced squared hinge loss by dual coordinate descent
    (Hsieh et al., 2008). There is no intercept, so a text unlike either class scores near zero.
    """
    class_fraction = np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    damping = (class_fraction / cost).tolist()
    weights = np.zeros(signed_features.shape[1], np.float32)
    duals = [0.0] * len(signed_features)
    rng = np.random.default_rng(0)
    for _ in range(200):
        max_delta = 0.0
        for row in rng.permutation(len(signed_features)).tolist():
            gradient = (
                float(signed_features[row] @ weights) - 1 + damping[row] * duals[row]
            )
            if delta := max(-duals[row], -gradient / (1 + damping[row])):
                duals[row] += delta
                weights += delta * signed_features[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.01:
            break
    return weights


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed 1- to 4-byte n-gram counts.

    Texts are lowercased, non-letter ASCII is treated as a space, and all-space n-grams are ignored.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    letters = data * ((data - ord("a") < 26) | (data >= 0x80))
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    padding = np.zeros(_MAX_NGRAM_LENGTH - 1, np.uint8)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        padded = np.concatenate([padding, letters[start:end], padding])
        for offset in range(0, len(padded) - len(padding), _BATCH_BYTES):
            row[1:] += _count_ngrams(
                padded[offset : offset + len(padding) + _BATCH_BYTES]
            )[1:]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_ngrams(letters: np.ndarray) -> np.ndarray:
    """Count hashed n-grams ending at each byte after the first three. All-space ones hash to 0."""
    ngrams = np.tile(letters.astype(np.uint32), (_MAX_NGRAM_LENGTH, 1))
    for size in range(1, _MAX_NGRAM_LENGTH):
        ngrams[size, 1:] |= ngrams[size - 1, :-1] << 8
    hashes = (
        ngrams[:, _MAX_NGRAM_LENGTH - 1 :] * _NGRAM_MULTIPLIERS >> 32 - FEATURE_BITS
    )
    return np.bincount(hashes.ravel(), minlength=_N_FEATURES)


def _pack_features(texts: pa.Array) -> Columns:
    features = _extract_features(texts).astype(np.float16)
    return {
        "features": to_binary_array(
            features.ravel(), np.arange(len(texts) + 1) * _N_FEATURES
        )
    }
