"""Detect toxic text using maximal scoring segments.

Each token is scored by its log-odds of coming from toxic text, and one linear scan finds all
maximal segments, so a passage is detected regardless of how much clean text surrounds it. In clean
text of n tokens, the number of segments scoring above x is Poisson with mean K n exp(-lambda x)
(Karlin and Altschul, 1990 and 1993). This distribution is used to test passages for significance
and combine them into a single evidence score, which logistic calibration maps to a probability.
Both the distribution and the calibration are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.arrays import as_structs, odd_multipliers, rows_as_lists
from kerbside.llm.columns import pack_row
from kerbside.llm.lexicon import (
    NUM_FOLDS,
    SCAN_TYPE,
    Lexicon,
    LexiconSettings,
    learn_lexicons,
)
from kerbside.llm.model_store import load_arrays, save_arrays
from kerbside.llm.optimize import minimize, sigmoid
from kerbside.llm.words import TokenizedTexts, sanitized_text, make_text_udf
from kerbside.operators.frames import named_struct, total, with_columns_evaluated_once
from kerbside.session import broadcast_if_small, materialize

THRESHOLD = 0.3

# MinHash signature length. An example's duplicate count is estimated as the number of examples
# that share its fourth most common hash.
_MIN_HASHES = 16
# Weights are quantised to multiples of this so that their sums are independent of addition order.
_WEIGHT_UNIT = 2.0**-10
# Pseudo-observations (evidence, clean weight, toxic weight) added to the calibration data. They
# keep the curve finite and increasing when examples are scarce or perfectly separable.
_ANCHORS = [(0.0, 1.0, 0.01), (30.0, 0.01, 1.0)]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """The distribution of high segment scores in clean text, with parameters lambda and log K."""

    decay: float
    log_rate: float

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return -log of the expected number of clean-text segments scoring at least `score`."""
        return self.decay * score - self.log_rate - F.log(n_tokens)

    def evidence(self, scan: Column) -> Column:
        """Return -log(p-value) of the sum of the top r segments, maximised over r, floored at 0."""
        normalised_scores = F.transform(
            scan["segments"]["score"],
            lambda score: self.surprise(score, scan["n_tokens"]),
        )

        def accumulate_evidence(acc: Column, normalised_score: Column) -> Column:
            r = acc["r"] + 1
            score_sum = acc["joint"] + normalised_score
            log_factorials = acc["orders"] + F.log(r * F.greatest(r - 1, F.lit(1.0)))
            evidence = (
                score_sum
                - (r - 1) * F.log(F.greatest(score_sum, r * r))
                + log_factorials
            )
            return named_struct(
                r=r,
                joint=score_sum,
                orders=log_factorials,
                most=F.greatest(acc["most"], evidence),
            )

        zero = F.lit(0.0)
        sorted_scores = F.sort_array(
            F.filter(normalised_scores, lambda score: score > 0), asc=False
        )
        return F.aggregate(
            sorted_scores,
            named_struct(r=zero, joint=zero, orders=zero, most=zero),
            accumulate_evidence,
        )["most"]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution in clean text, and a logistic calibration curve."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `evidence`, `score` (0 to 1) and toxic `passages` per row.

        Each passage has 0-based `start` and `end` character offsets, a log-odds `score` and a
        `p_value`: the probability that a clean text of the same length has a passage scoring at
        least as high. Only passages with `p_value` <= `significance` are included.

        Each row is scanned independently and in full, regardless of id or length, so duplicate rows
        produce duplicate results. A null or empty text has zero evidence and scores as clean. Empty
        input returns an empty result.
        """

        def with_p_value(segment: Column) -> Column:
            normalised_score = self.law.surprise(
                segment["score"], F.col("scan.n_tokens")
            )
            return segment.withField("p_value", -F.expm1(-F.exp(-normalised_score)))

        segments = F.transform("scan.segments", with_p_value)
        passages = F.filter(
            segments, lambda segment: segment["p_value"] <= significance
        )
        scored_df = self._scored(docs, F.col("doc_id")).withColumn("passages", passages)
        return scored_df.select(
            "doc_id", "scan.n_tokens", "evidence", "score", "passages"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring below `threshold`, keeping all columns. Requires no shuffle."""
        return (
            self._scored(docs, pack_row())
            .filter(F.col("score") < threshold)
            .select("row.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        constants = [
            self.lexicon.background,
            *astuple(self.law),
            self.intercept,
            self.slope,
        ]
        terms = self.lexicon.terms.view(np.int64)
        log_odds = self.lexicon.log_odds
        save_arrays(
            spark, path, terms=terms, log_odds=log_odds, constants=np.array(constants)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model from `path`."""
        arrays = load_arrays(spark, path)
        background, decay, log_rate, intercept, slope = arrays["constants"].tolist()
        lexicon = Lexicon(
            arrays["terms"].view(np.uint64), arrays["log_odds"], background
        )
        return cls(lexicon, ExtremeValueLaw(decay, log_rate), intercept, slope)

    def _scored(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        df = docs.select(passthrough_col, "text")
        df = with_columns_evaluated_once(
            df, scan=make_text_udf(self.lexicon.scan, SCAN_TYPE)(sanitized_text())
        )
        df = df.withColumn("evidence", self.law.evidence(F.col("scan")))
        logit = self.intercept + self.slope * F.log1p("evidence")
        return df.withColumn("score", 1 / (1 + F.exp(-logit)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> ToxicityModel:
    """Train a model on all documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Labels with a null id or value are ignored, and a document with both labels counts as toxic.
    Duplicate texts, near-duplicates and duplicate rows share the weight of one example; otherwise a
    heavily duplicated toxic text would make all of its words look toxic. If either class has no
    examples, every text scores 0.01.
    """
    labels_df = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    weights_df = materialize(
        _compute_example_weights(texts_df.join(broadcast_if_small(labels_df), "doc_id"))
    )
    token_counts = np.zeros((NUM_FOLDS, 2))
    for fold, toxic, count in (
        weights_df.groupBy("fold", "toxic").agg(F.sum("tokens")).collect()
    ):
        token_counts[fold, toxic] = count
    examples_df = texts_df.join(broadcast_if_small(weights_df.drop("tokens")), "doc_id")
    lexicon, out_of_fold_lexicons = learn_lexicons(examples_df, token_counts, settings)

    def scan_out_of_fold(texts: pa.Array, folds: pa.Array) -> pa.Array:
        indices_by_fold = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(NUM_FOLDS)
        ]
        scans = [
            out_of_fold_lexicons[fold].scan(texts.take(indices))
            for fold, indices in enumerate(indices_by_fold)
            if len(indices)
        ]
        return pa.concat_arrays(scans).take(np.argsort(np.concatenate(indices_by_fold)))

    scan = make_text_udf(scan_out_of_fold, SCAN_TYPE)("text", "fold").alias("scan")
    scans_df = materialize(examples_df.select("toxic", "weight", scan))
    distribution = _fit_extreme_value_distribution(
        scans_df.filter("toxic = 0"), settings.min_log_odds
    )
    histogram = (
        _build_evidence_histogram(scans_df, distribution)
        if token_counts.sum(axis=0).all()
        else []
    )
    return ToxicityModel(lexicon, distribution, *_fit_calibration_curve(histogram))


def _compute_example_weights(examples_df: DataFrame) -> DataFrame:
    """Compute each example's `fold`, `weight` (1 / duplicate count) and weighted `tokens` count."""
    minhash_udf = make_text_udf(
        _compute_min_hashes, "struct<n_tokens: long, hashes: array<long>>"
    )
    signatures_df = materialize(
        examples_df.select("doc_id", "toxic", minhash_udf("text").alias("sketch"))
    )
    hashes_df = signatures_df.select("doc_id", "toxic", "sketch.*").withColumn(
        "hash", F.explode("hashes")
    )
    shared_hashes_df = materialize(
        hashes_df.groupBy("hash").count().filter("count > 1")
    )
    hashes_df = hashes_df.join(shared_hashes_df.hint("merge"), "hash", "left").fillna(
        {"count": 1}
    )
    duplicate_counts_df = hashes_df.groupBy("doc_id", "toxic").agg(
        F.percentile("count", 0.8).alias("copies"),
        (F.sum("n_tokens") / _MIN_HASHES).alias("n_tokens"),
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**30))
    weight = (
        F.floor(1 / (F.col("copies") * _WEIGHT_UNIT) + id_hash / 2**30) * _WEIGHT_UNIT
    )
    return duplicate_counts_df.select(
        "doc_id",
        (id_hash % NUM_FOLDS).alias("fold"),
        F.col("toxic").cast("int"),
        weight.cast("float").alias("weight"),
        (weight * F.col("n_tokens")).alias("tokens"),
    )


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    text_idx, shingles = words.shingles(5)
    unique_text_idx, offsets = np.unique(text_idx, return_index=True)
    signatures = np.zeros((len(texts), _MIN_HASHES), np.uint64)
    for hash_idx, multiplier in enumerate(odd_multipliers(_MIN_HASHES)):
        signatures[unique_text_idx, hash_idx] = np.minimum.reduceat(
            shingles * multiplier, offsets
        )
    return as_structs(
        n_tokens=words.counts, hashes=rows_as_lists(signatures.view(np.int64))
    )


def _fit_extreme_value_distribution(
    clean_df: DataFrame, min_score: float
) -> ExtremeValueLaw:
    """Fit an exponential tail to clean-text segment scores, which are all at least `min_score`.

    The decay is capped at 1, the value for exact log-odds. A steeper fit only reflects single
    tokens, and would make random clusters in a very long text look significant.
    """
    weight = F.col("weight")
    scores = F.col("scan.segments.score")
    excess = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score - min_score)
    metrics = [F.size(scores), excess, F.col("scan.n_tokens")]
    n_segments, excess, n_tokens = clean_df.agg(
        *[total(weight * m) + 1 for m in metrics]
    ).first()
    decay = min(round(n_segments / excess, 6), 1.0)
    return ExtremeValueLaw(decay, math.log(n_segments / n_tokens) + decay * min_score)


def _build_evidence_histogram(
    scans_df: DataFrame, distribution: ExtremeValueLaw
) -> list[tuple[float, float, float]]:
    """Collect (evidence, clean weight, toxic weight) in at most a few thousand log-scale bins."""
    evidence_bin = F.expm1(F.round(F.log1p(distribution.evidence(F.col("scan"))), 2))
    weight_sums = [
        total(F.when(F.col("toxic") == label, F.col("weight"))) for label in (0, 1)
    ]
    return sorted(
        map(tuple, scans_df.groupBy(evidence_bin).agg(*weight_sums).collect())
    )


def _fit_calibration_curve(
    histogram: list[tuple[float, float, float]],
) -> tuple[float, float]:
    """Fit a logistic regression of the label on log(1 + evidence) and return (intercept, slope)."""
    evidence, clean_weights, toxic_weights = np.array([*_ANCHORS, *histogram]).T
    design_matrix = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logit = design_matrix @ coefficients
        log_loss = clean_weights @ np.logaddexp(
            0, logit
        ) + toxic_weights @ np.logaddexp(0, -logit)
        return log_loss, design_matrix.T @ (
            (clean_weights + toxic_weights) * sigmoid(logit) - toxic_weights
        )

    intercept, slope = minimize(loss, np.zeros(2), tolerance=1e-12)
    return float(intercept), max(float(slope), 0.0)
