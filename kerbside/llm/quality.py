"""A quality classifier: ordinal regression with a cumulative logit link on hashed text features.

A single weight vector maps each text to a latent score, and ordered thresholds bucket that score
into grades: P(grade <= g) = sigmoid(threshold[g] - latent_score). Unlike one classifier per grade,
the model ranks texts consistently across grades, and rare grades share information with adjacent
ones. It is trained on a bounded sample of the ratings and scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    as_lists,
    as_structs,
    odd_multipliers,
    rows_as_lists,
    mix64,
)
from kerbside.llm.columns import pack_row
from kerbside.llm.model_store import load_arrays, save_arrays
from kerbside.llm.optimize import minimize, sigmoid
from kerbside.llm.words import TokenizedTexts, sanitized_text, make_text_udf
from kerbside.operators.frames import with_columns_evaluated_once

FEATURE_BITS = 18

_FEATURES_TYPE = "array<struct<feature: int, value: float>>"
_GRADES_TYPE = "struct<expected_grade: double, tail_probability: double, probabilities: array<double>>"
# Byte classes for word shapes: 1 digit, 2 uppercase, 3 lowercase, 0 other (such as non-ASCII).
_BYTE_CLASS = np.array(
    [
        bytes([b]).isdigit() + 2 * bytes([b]).isupper() + 3 * bytes([b]).islower()
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with ascending `grades`, `thresholds` between them and feature `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, min_grade: float) -> DataFrame:
        """Return `doc_id`, `expected_grade`, `tail_probability` and per-grade `probabilities`.

        `tail_probability` is P(grade >= `min_grade`). Each row is scored independently and in full,
        regardless of id or length, so duplicate rows produce duplicate results. A text with no
        words, including a null or empty one, gets the lowest grade with probability 1. Empty input
        returns an empty result.
        """
        return self._graded(docs, min_grade, F.col("doc_id")).select(
            "doc_id", "graded.*"
        )

    def select(
        self, docs: DataFrame, min_grade: float, confidence: float = 0.5
    ) -> DataFrame:
        """Filter to rows with a tail probability of at least `confidence`, keeping all columns."""
        scored_df = self._graded(docs, min_grade, pack_row())
        return scored_df.filter(F.col("graded.tail_probability") >= confidence).select(
            "row.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model from `path`."""
        return cls(**load_arrays(spark, path))

    def _graded(
        self, docs: DataFrame, min_grade: float, passthrough_col: Column
    ) -> DataFrame:
        grades = self.grades
        thresholds = self.thresholds
        weights = self.weights

        def predict_grades(texts: pa.Array) -> pa.Array:
            text_idx, feature_idx, values = _extract_features(texts)
            latent_scores = np.bincount(
                text_idx, weights[feature_idx] * values, len(texts)
            ).astype(float)
            latent_scores[np.bincount(text_idx, minlength=len(texts)) == 0] = -np.inf
            probs = np.diff(
                sigmoid(thresholds - latent_scores[:, None]), prepend=0.0, append=1.0
            )
            return as_structs(
                expected_grade=(probs * grades).sum(axis=1),
                tail_probability=probs[:, grades >= min_grade].sum(axis=1).clip(0, 1),
                probabilities=rows_as_lists(probs),
            )

        prediction = make_text_udf(predict_grades, _GRADES_TYPE)(sanitized_text())
        return with_columns_evaluated_once(
            docs.select(passthrough_col, "text"), graded=prediction
        )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 48 * 2**20,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit the model to `ratings` (doc_id, grade), where grades are integers and higher is better.

    Training uses a hash-based sample of at most `max_rows` ratings and `max_bytes` of untruncated
    text; only its features are collected to the driver. `penalty` is the L2 penalty on the weights.
    Ratings with a null id or grade are ignored, duplicates count once, and conflicting ratings for
    a document all count. If only one grade occurs, the model always predicts it; with no ratings,
    it predicts 0.
    """
    texts_df = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    grades_df = (
        ratings.select("doc_id", F.col("grade").cast("long")).dropna().distinct()
    )
    sizes_df = texts_df.select(
        "doc_id", "hash", F.octet_length("text").alias("bytes")
    ).distinct()
    sort_cols = [F.xxhash64("doc_id"), "doc_id", "hash", "grade"]
    sample_keys_df = sizes_df.filter(F.col("bytes") <= max_bytes).join(
        grades_df, "doc_id"
    )
    sample_keys_df = sample_keys_df.orderBy(*sort_cols).limit(max_rows)
    sample_keys_df = sample_keys_df.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy(*sort_cols))
    )
    sample_keys_df = sample_keys_df.filter(F.col("so_far") <= max_bytes)
    features = make_text_udf(_feature_lists, _FEATURES_TYPE)("text").alias("features")
    sample = texts_df.join(F.broadcast(sample_keys_df), ["doc_id", "hash"])
    key_cols = ["doc_id", "hash", "grade"]
    sample = sample.select(*key_cols, features).dropDuplicates(key_cols).toArrow()
    return _fit(sample.sort_by([(name, "ascending") for name in key_cols]), penalty)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract sparse features as arrays of (text index, feature index, value).

    Each word yields four features: the word itself, its trailing punctuation, its shape, and which
    of the previous three words it repeats. Each value is sqrt(feature count / words in the text).
    """
    words = TokenizedTexts(texts, fold_case=False)
    hashes = words.hashes()
    word_end = words.start + words.length
    next_word_start = np.append(words.start, len(words.data))[1:]
    separator_end = np.minimum(next_word_start, words.text_start[words.owner + 1])
    shape = (
        4 * _BYTE_CLASS[words.data[words.start]] + _BYTE_CLASS[words.data[word_end - 1]]
    )
    repeat_mask = np.zeros(len(hashes), np.int64)
    for lag in (1, 2, 3):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            words.owner[lag:] == words.owner[:-lag]
        )
        repeat_mask[lag:] += is_repeat * 2**lag
    feature_groups = [
        hashes,
        words.leading_bytes(word_end, separator_end - word_end),
        (shape + 16 * np.minimum(words.length, 24)).astype(np.uint64),
        repeat_mask.astype(np.uint64),
    ]
    salts = odd_multipliers(len(feature_groups))
    feature_idx = mix64(np.stack(feature_groups) + salts[:, None]) >> (
        64 - FEATURE_BITS
    )
    keys = ((words.owner << FEATURE_BITS) | feature_idx.astype(np.intp)).astype(
        np.int32
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_idx = keys >> FEATURE_BITS
    values = np.sqrt(counts / words.counts[text_idx]).astype(np.float32)
    return text_idx, keys & (2**FEATURE_BITS - 1), values


def _feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, feature_idx, values = _extract_features(texts)
    counts = np.bincount(text_idx, minlength=len(texts))
    return as_lists(as_structs(feature=feature_idx, value=values), counts)


def _fit(sample: pa.Table, penalty: float) -> QualityModel:
    """Maximise the penalised likelihood, fitting gaps in log space to keep thresholds ordered."""
    features = sample["features"].combine_chunks()
    lengths = features.value_lengths().to_numpy()
    grades, grade_idx = np.unique(
        sample["grade"].to_numpy()[lengths > 0], return_inverse=True
    )
    initial_weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.zeros(0), initial_weights
        )
    feature_idx, values = (field.to_numpy() for field in features.flatten().flatten())
    lengths, n_thresholds = lengths[lengths > 0], len(grades) - 1
    offsets = np.cumsum(lengths) - lengths

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[0], np.exp(params[1:n_thresholds])))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        latent_scores = np.add.reduceat(weights.take(feature_idx) * values, offsets)
        bounds = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        cdf_low = sigmoid(bounds[grade_idx] - latent_scores)
        cdf_high = sigmoid(bounds[grade_idx + 1] - latent_scores)
        probs = np.maximum(cdf_high - cdf_low, 1e-300)
        grad_low = cdf_low * (1 - cdf_low) / probs
        grad_high = -cdf_high * (1 - cdf_high) / probs
        grad_bounds = np.bincount(grade_idx, grad_low, n_thresholds + 2)
        grad_bounds += np.bincount(grade_idx + 1, grad_high, n_thresholds + 2)
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1.0, np.exp(params[1:n_thresholds])
        )
        grad_scores = np.repeat(-(grad_low + grad_high), lengths)
        grad_weights = (
            np.bincount(feature_idx, grad_scores * values, len(weights))
            + penalty * weights
        )
        return penalty * (weights @ weights) / 2 - np.log(probs).sum(), np.append(
            grad_gaps, grad_weights
        )

    grade_cdf = np.cumsum(np.bincount(grade_idx))[:-1] / len(grade_idx)
    marginal_logits = np.log(grade_cdf / (1 - grade_cdf))
    best_params = minimize(
        loss,
        np.concatenate(
            [marginal_logits[:1], np.log(np.diff(marginal_logits)), initial_weights]
        ),
    )
    return QualityModel(
        grades,
        compute_thresholds(best_params),
        best_params[n_thresholds:].astype(np.float32),
    )
