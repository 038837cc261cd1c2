"""Token log-odds of toxic versus clean text, learned from labelled documents.

Each token produces several terms: the word itself and its stems (proper prefixes of four to eight
bytes), which let unseen word forms share evidence. Log-odds are smoothed with a Dirichlet prior
and tested against their standard error (Monroe, Colaresi and Quinn, 2008). Tokens without a
significant term are pooled and assigned the pool's slightly negative log-odds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import HashIndex, as_lists, as_structs, mix64
from kerbside.llm.segments import maximal_segments
from kerbside.llm.words import Multisets, TokenizedTexts, iter_slices

NUM_FOLDS = 4
SCAN_TYPE = "struct<n_tokens: long, segments: array<struct<start: long, end: long, score: double>>>"

_STEM_BYTES = range(4, 9)
# A word repeated within this many tokens does not count as new evidence.
_ECHO_TOKENS = 3
_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(NUM_FOLDS) for kind in ("clean", "toxic")
]
_MAX_BACKGROUND_SCORE = -1e-3


@dataclass(frozen=True)
class LexiconSettings:
    """Term selection settings for a lexicon.

    `prior` is the Dirichlet prior's weight in documents, split by the corpus's class proportions.
    `max_terms` caps the model size: if more terms qualify, the most significant are kept.
    """

    prior: float = 2.0
    min_log_odds: float = 1.5
    min_z: float = 2.5
    max_terms: int = 500_000


class Lexicon:
    """Log-odds for toxic terms, with a `background` score for all other tokens."""

    def __init__(self, terms: np.ndarray, log_odds: np.ndarray, background: float):
        self.terms = terms
        self.log_odds = log_odds
        self.background = background
        self._index = HashIndex(terms)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count and maximal-scoring segments, with character offsets."""
        words = TokenizedTexts(texts)
        scores = np.zeros(len(words.owner))
        token_idx, terms = _extract_terms(words)
        matches, term_idx = self._index.find(terms >> 16)
        np.maximum.at(scores, token_idx[matches], self.log_odds[term_idx])
        hit_idx = np.flatnonzero(scores)
        for lag in range(1, _ECHO_TOKENS + 1):
            prev_idx = np.maximum(hit_idx - lag, words.first[words.owner[hit_idx]])
            hit_idx = hit_idx[
                (prev_idx == hit_idx) | (terms[prev_idx] != terms[hit_idx])
            ]
        text_idx = words.owner[hit_idx]
        hits = zip(
            text_idx.tolist(),
            (hit_idx - words.first[text_idx]).tolist(),
            scores[hit_idx].tolist(),
        )
        matches = [
            (i, segment.first, segment.last, segment.score)
            for i, text_hits in groupby(hits, itemgetter(0))
            for segment in maximal_segments(
                (hit[1:] for hit in text_hits), self.background
            )
        ]
        table = np.array(matches, float).reshape(-1, 4)
        text_idx, first, last = table[:, :3].astype(np.intp).T
        first = first + words.first[text_idx]
        last = last + words.first[text_idx]
        byte_offsets = np.stack(
            [words.start[first], words.start[last] + words.length[last]]
        )
        start, end = words.characters_before(text_idx, byte_offsets)
        segments = as_structs(start=start, end=end, score=table[:, 3])
        counts = np.bincount(text_idx, minlength=len(texts))
        return as_structs(n_tokens=words.counts, segments=as_lists(segments, counts))


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and hash of every term. Whole words come first, in token order."""
    token_indices = [np.arange(len(words.owner))]
    terms = [words.hashes()]
    for stem_bytes in _STEM_BYTES:
        token_indices.append(longer_idx := np.flatnonzero(words.length > stem_bytes))
        terms.append(mix64(~words.leading_bytes(words.start[longer_idx], stem_bytes)))
    return np.concatenate(token_indices), np.concatenate(terms)


def learn_lexicons(
    examples_df: DataFrame, token_counts: np.ndarray, settings: LexiconSettings
) -> tuple[Lexicon, list[Lexicon]]:
    """Train a lexicon on all examples, plus one per fold with that fold held out.

    `examples_df` must have `text`, `fold`, `toxic` and `weight` columns. `token_counts[fold, toxic]`
    is the weighted token count. Each term counts once per document; all are counted in one pass.
    """
    schema = ", ".join(["term long", *[f"{name} float" for name in _COUNT_COLUMNS]])
    partial_df = examples_df.select("text", "fold", "toxic", "weight").mapInArrow(
        _count_terms, schema
    )
    counts_df = partial_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    splits = [
        [fold for fold in range(NUM_FOLDS) if fold != held_out]
        for held_out in (None, *range(NUM_FOLDS))
    ]
    term_stats = [
        _score_term(folds, token_counts[folds].sum(axis=0), settings)
        for folds in splits
    ]
    significant_df = counts_df.select(
        "*",
        *[
            log_odds.alias(f"log_odds_{i}")
            for i, (log_odds, _) in enumerate(term_stats)
        ],
        F.greatest(*[z for _, z in term_stats]).alias("z"),
    ).filter(F.col("z").isNotNull())
    table = (
        significant_df.orderBy(F.desc("z"), "term").limit(settings.max_terms).toArrow()
    )
    terms = table["term"].to_numpy().view(np.uint64)
    fold_counts = np.column_stack(
        [table[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(-1, NUM_FOLDS, 2)
    lexicons = []
    for i, folds in enumerate(splits):
        log_odds = table[f"log_odds_{i}"].fill_null(0.0).to_numpy()
        selected = log_odds > 0
        doc_freqs = fold_counts[selected][:, folds].sum(axis=1)
        token_totals = token_counts[folds].sum(axis=0) + 1
        background = _background_score(
            log_odds[selected], doc_freqs, token_totals, settings.prior
        )
        lexicons.append(Lexicon(terms[selected], log_odds[selected], background))
    return lexicons[0], lexicons[1:]


def _background_score(
    log_odds: np.ndarray, doc_freqs: np.ndarray, token_counts: np.ndarray, prior: float
) -> float:
    """Estimate the log-odds of an out-of-lexicon token from the terms' clean and toxic `doc_freqs`.

    The score is lowered if needed to ensure the cumulative score of clean text has negative drift.
    """
    clean_share, toxic_share = doc_freqs.sum(axis=0) / (
        (1 + len(_STEM_BYTES)) * token_counts
    )
    mean_clean_score = log_odds @ (doc_freqs[:, 0] + prior) / token_counts[0]
    pooled_log_odds = math.log1p(-toxic_share) - math.log1p(-clean_share)
    return min(pooled_log_odds, -2 * float(mean_clean_score), _MAX_BACKGROUND_SCORE)


def _score_term(
    folds: list[int], token_counts: np.ndarray, settings: LexiconSettings
) -> tuple[Column, Column]:
    """Return a term's log-odds and z-score over `folds`, or nulls if either is below its minimum."""
    toxic_share = float((token_counts[1] + 1) / (token_counts.sum() + 2))
    clean_count = sum(F.col(f"clean_{fold}") for fold in folds) + settings.prior * (
        1 - toxic_share
    )
    toxic_count = (
        sum(F.col(f"toxic_{fold}") for fold in folds) + settings.prior * toxic_share
    )
    log_odds = F.log(toxic_count / clean_count) - math.log(
        toxic_share / (1 - toxic_share)
    )
    z = log_odds / F.sqrt(1 / toxic_count + 1 / clean_count)
    is_significant = (log_odds >= settings.min_log_odds) & (z >= settings.min_z)
    return F.when(is_significant, log_odds), F.when(is_significant, z)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, yield the weighted document frequency of each term by fold and label."""
    for batch in batches:
        parts = []
        for texts, fold, toxic, weight in iter_slices(*batch.columns):
            words = TokenizedTexts(texts)
            token_idx, terms = _extract_terms(words)
            bags = Multisets.of(words.owner[token_idx], terms)
            vocab, row = np.unique(bags.element, return_inverse=True)
            column = (2 * fold.to_numpy() + toxic.to_numpy())[bags.owner]
            counts = np.zeros((len(_COUNT_COLUMNS), len(vocab)), np.float32)
            np.add.at(
                counts.ravel(), column * len(vocab) + row, weight.to_numpy()[bags.owner]
            )
            parts.append((vocab, counts))
        vocab, row = np.unique(
            np.concatenate([part[0] for part in parts]), return_inverse=True
        )
        sums = [
            np.bincount(
                row, np.concatenate([part[1][column] for part in parts])
            ).astype(np.float32)
            for column in range(len(_COUNT_COLUMNS))
        ]
        yield pa.record_batch([vocab.view(np.int64), *sums], ["term", *_COUNT_COLUMNS])
