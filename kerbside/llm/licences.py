"""Licence notice detection using a positional index of the templates' rarest words.

Each document word is looked up in the index, and each matching posting votes for a start position
of its template. When two votes agree, the candidate is verified against the text by computing its
IDF-weighted coverage and checking its key phrases. The index is a query literal and all work is
done per row, so a scan is a single pass with no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.columns import ascii_lower, document_text
from kerbside.llm.licence_templates import TEMPLATES, Template
from kerbside.operators.frames import named_struct, with_columns_evaluated_once

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A vote for "template t starts at word s" is encoded as t * _STRIDE + _ORIGIN + s.
_STRIDE, _ORIGIN = 2**34, 2**32
_TEMPLATE_TYPE = (
    "array<struct<label: string, wording: string, words: array<string>, weights: array<bigint>,"
    " total: bigint, key_phrases: array<string>, min_coverage: double, drift: int>>"
)


def template_words(text: str) -> list[str]:
    """Lowercase and tokenize a template using the same rules as for documents."""
    return re.findall(WORD, text.encode().lower().decode())


class LicenceIndex:
    """IDF-weighted templates, with postings for each template's top `anchors` words by IDF."""

    def __init__(self, templates: Sequence[Template] = TEMPLATES, anchors: int = 6):
        tokenized = {(t.label, tuple(template_words(t.text))): t for t in templates}
        if anchors < 2 or min((len(words) for _, words in tokenized), default=0) < 2:
            raise ValueError(
                "an index needs templates, with two words and two anchors at least"
            )
        doc_freq = Counter(word for _, words in tokenized for word in set(words))
        idf = {
            word: round(1000 * math.log(1 + len(tokenized) / n))
            for word, n in doc_freq.items()
        }
        self.postings: dict[str, list[int]] = defaultdict(list)
        self.templates = []
        for template_id, ((label, words), template) in enumerate(tokenized.items()):
            rarest = sorted(
                enumerate(words), key=lambda x: (-idf[x[1]], -len(x[1]), x[0])
            )
            # Any two anchors are enough for a template that must match in full.
            for position, word in rarest[
                : 2 if template.min_coverage == 1 else anchors
            ]:
                self.postings[word].append(template_id * _STRIDE + _ORIGIN - position)
            phrases = [
                " ".join(template_words(phrase)) for phrase in template.key_phrases
            ]
            self.templates.append(
                {
                    "label": label,
                    "wording": " ".join(words),
                    "words": words,
                    "weights": [idf[word] for word in words],
                    "total": sum(idf[word] for word in words),
                    "key_phrases": [f" {phrase} " for phrase in phrases],
                    "min_coverage": template.min_coverage,
                    "drift": template.drift,
                }
            )


def scan_licences(docs: DataFrame, index: LicenceIndex | None = None) -> DataFrame:
    """Return `doc_id`, `n_words`, licence `matches`, sorted distinct `labels` and `score` per row.

    Each match has a `label`, the template's `wording`, a zero-based `start` word position and a
    `coverage`. The score is the highest coverage, or 0 if nothing matches. A to Z are lowercased,
    and words are split on non-alphanumeric ASCII characters.

    Each row is scanned independently and in full, regardless of id or length, so duplicate rows
    produce duplicate results. Null or empty text has no words; empty input gives an empty result.
    """
    index = index or LicenceIndex()
    templates = _typed_literal(index.templates, _TEMPLATE_TYPE)
    words = F.regexp_extract_all(ascii_lower(document_text()), F.lit(WORD), 0)
    df = with_columns_evaluated_once(docs.select("doc_id", "text"), words=words)
    df = with_columns_evaluated_once(df, votes=_generate_votes(index))

    def get_template(vote: Column) -> Column:
        return F.get(templates, F.floor(vote / _STRIDE).cast("int"))

    def has_supporting_vote(vote: Column, i: Column) -> Column:
        return F.get("votes", i + 1) - vote <= get_template(vote)["drift"]

    def is_distinct(match: Column, i: Column) -> Column:
        gap = match["vote"] - F.get("verified", i - 1)["vote"]
        return (i == 0) | (gap > get_template(match["vote"])["drift"])

    candidates = F.array_distinct(F.filter("votes", has_supporting_vote))
    nullable_matches = F.transform(
        candidates, lambda vote: _verify_match(vote, get_template(vote))
    )
    df = with_columns_evaluated_once(df, verified=F.array_compact(nullable_matches))
    matches = F.transform(
        F.filter("verified", is_distinct), lambda match: match.dropFields("vote")
    )
    return with_columns_evaluated_once(df, matches=matches).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "matches",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def _generate_votes(index: LicenceIndex) -> Column:
    """Return one vote per posting of each indexed word in `words`, sorted by template and start."""
    postings = _typed_literal(index.postings, "map<string, array<bigint>>")

    def get_word_votes(word: Column, position: Column) -> Column:
        votes = F.transform(postings[word], lambda posting: posting + position)
        return F.when(word.isin(list(index.postings)), votes)

    return F.sort_array(
        F.flatten(F.array_compact(F.transform("words", get_word_votes)))
    )


def _verify_match(vote: Column, template: Column) -> Column:
    """Return a match struct if `template` matches at the start encoded in `vote`, else null."""
    start = (vote % _STRIDE - _ORIGIN).cast("int")
    drift = template["drift"]

    def get_window(first: Column, count: Column | int) -> Column:
        low = F.greatest(first - drift, F.lit(0))
        return F.slice(
            "words", low + 1, F.greatest(first + count + drift - low, F.lit(0))
        )

    def score_word(word: Column, position: Column) -> Column:
        is_present = F.array_contains(get_window(start + position, 1), word)
        return F.when(is_present, F.get(template["weights"], position)).otherwise(0)

    weights = F.transform(template["words"], score_word)
    coverage = (
        F.aggregate(weights, F.lit(0).cast("long"), lambda a, b: a + b)
        / template["total"]
    )
    passage = F.concat_ws(
        " ", F.lit(""), get_window(start, F.size(template["words"])), F.lit("")
    )
    has_key_phrases = F.forall(
        template["key_phrases"], lambda phrase: passage.contains(phrase)
    )
    match = named_struct(
        vote=vote,
        label=template["label"],
        wording=template["wording"],
        start=F.greatest(start, F.lit(0)).cast("long"),
        coverage=coverage,
    )
    return F.when(has_key_phrases & (coverage >= template["min_coverage"]), match)


def _typed_literal(value: object, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), sql_type)
