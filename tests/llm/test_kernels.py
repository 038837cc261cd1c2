"""The array code that runs inside tasks, against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.arrays import HashIndex
from kerbside.llm.bag_minhash import compute_signatures, weighted_jaccard
from kerbside.llm.optimize import minimize
from kerbside.llm.segments import maximal_segments
from kerbside.llm.words import Multisets, TokenizedTexts, iter_slices
from tests.llm.corpus import reference_shingles, reference_words

TEXTS = st.lists(
    st.text("abAB1éÉ文 ,_\n\0—«。\xa0", max_size=60), min_size=1, max_size=6
)
property_settings = settings(deadline=None, database=None, derandomize=True)


@property_settings
@given(TEXTS)
def test_words_are_found_at_their_characters(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    bounds = np.stack([words.start, words.start + words.length])
    start, end = words.characters_before(words.owner, bounds)
    found = [texts[text][a:b].lower() for text, a, b in zip(words.owner, start, end)]
    assert found == [word for text in texts for word in reference_words(text)]
    assert (
        len(set(zip(found, words.hashes())))
        == len(set(found))
        == len(set(words.hashes()))
    )


def test_long_words_are_hashed_whole_and_in_order():
    blocks = ["aaaaaaaa", "bbbbbbbb", "cccccccc"]
    forms = ["".join(blocks), "".join(blocks[::-1]), blocks[0] + blocks[2] + blocks[1]]
    forms += ["z" * 100_000 + "a", "z" * 100_000 + "b"]
    assert len(set(TokenizedTexts(pa.array(forms)).hashes())) == len(forms)


@property_settings
@given(TEXTS, st.integers(1, 5))
def test_weighted_jaccard_is_that_of_the_shingle_multisets(texts, width):
    others = [f"{text} {texts[0]}" for text in texts]
    bags = [
        Multisets.of(*TokenizedTexts(pa.array(side)).shingles(width))
        for side in (texts, others)
    ]
    pairs = [
        (reference_shingles(a, width), reference_shingles(b, width))
        for a, b in zip(texts, others)
    ]
    expected = [(a & b).total() / max((a | b).total(), 1) for a, b in pairs]
    assert weighted_jaccard(*bags, len(texts)).tolist() == expected


def test_slices_cover_all_rows_and_never_cut_a_text():
    texts = pa.array(["x" * 2_000_000, *[""] * 10_000, *["y" * 100_000] * 20])
    pieces = [piece for (piece,) in iter_slices(texts)]
    assert pa.concat_arrays(pieces) == texts
    assert len(pieces[0]) == 1 and max(map(len, pieces)) <= 4096


def counters_to_bags(*counters: dict) -> Multisets:
    rows = [
        (n, *entry)
        for n, counter in enumerate(counters)
        for entry in sorted(counter.items())
    ]
    owner, element, weight = map(np.array, zip(*rows))
    return Multisets(owner, element.astype(np.uint64), weight)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1], [3]),
        ([5, 9], [7, 6]),
        ([1] * 40 + [0] * 10, [0] * 10 + [1] * 40),
        ([1, 20, 300, 4000], [2, 10, 900, 3000]),
        ([10**9, 3 * 10**8], [7 * 10**8, 5 * 10**8]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    rng, trials, size = random.Random(3), 300, 64
    counters = []
    for _ in range(trials):
        elements = [rng.getrandbits(48) for _ in left]
        counters += [
            +Counter(dict(zip(elements, weights))) for weights in (left, right)
        ]
    values = compute_signatures(counters_to_bags(*counters), 2 * trials, size)
    estimates = (values[::2] == values[1::2]).mean(axis=1)
    truth = sum(map(min, left, right)) / sum(map(max, left, right))
    variance = truth * (1 - truth) / size
    assert estimates.mean() == pytest.approx(truth, abs=4 * (variance / trials) ** 0.5)
    assert estimates.var() == pytest.approx(variance, rel=0.3)


def test_a_signature_does_not_depend_on_the_other_bags_of_its_batch():
    bag = {11: 1, 12: 5, 13: 70}
    alone = compute_signatures(counters_to_bags(bag), 1, 125)
    among = compute_signatures(
        counters_to_bags({11: 2}, bag, dict.fromkeys(range(5000), 1)), 3, 125
    )
    assert (alone[0] == among[1]).all()


def find_maximal_segments(scores: list[float], low: int, high: int) -> list[tuple]:
    """The shortest of the best stretches, then the same to its left and to its right."""
    spans = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    if (score := sum(scores[a:b])) <= 0:
        return []
    return [
        *find_maximal_segments(scores, low, a),
        (a, b - 1, score),
        *find_maximal_segments(scores, b, high),
    ]


@settings(property_settings, max_examples=400)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_maximal_segments_equal_the_recursive_definition(scores):
    hits = [(place, score) for place, score in enumerate(scores) if score > 0]
    found = [(s.first, s.last, s.score) for s in maximal_segments(hits, -2)]
    assert found == find_maximal_segments(scores, 0, len(scores))


@property_settings
@given(*[st.lists(st.sampled_from([0, 1, 2**16, 2**63, 2**64 - 1]), max_size=8)] * 2)
def test_a_hash_index_finds_every_equal_pair(keys, values):
    found = HashIndex(np.array(keys, np.uint64)).find(np.array(values, np.uint64))
    expected = [
        (v, k)
        for v, own in enumerate(values)
        for k, key in enumerate(keys)
        if own == key
    ]
    assert list(zip(*found)) == expected


def test_the_optimizer_follows_a_curved_valley():
    def valley(point):
        x, y = point
        gradient = [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        return 1 + (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(valley, np.zeros(2), tolerance=1e-14) == pytest.approx(
        [1, 1], abs=1e-4
    )
