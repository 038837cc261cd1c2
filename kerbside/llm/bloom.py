"""Bloom filters built and probed in pure Spark SQL, used to prune most rows before a shuffle.

Each key sets four bits in one 64-bit word, one per 16-bit quarter, so a filter is a table of words
that `bit_or` can build in parallel. There are no false negatives. Before being broadcast, a filter
is folded to fit within `spark.kerbside.bloom.maxBytes`. Folding sends more false positives to the
exact check downstream but does not change the results.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.frames import named_struct
from kerbside.session import materialize, materialize_with_count

MAX_BYTES_SETTING = "spark.kerbside.bloom.maxBytes"
DEFAULT_MAX_BYTES = 256 * 2**20

_KEYS_PER_WORD = 2
_PAGE_WORDS = 32
_QUARTERS = range(4)
_HASH = "_bloom_hash"
_PAGE = "_bloom_page"
_WORDS = "_bloom_words"


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter of `size` words, stored as pages of consecutive words, omitting empty pages."""

    pages: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column | str, num_keys: int) -> BloomFilter:
        """Build a filter of every `key` in `df`, sized for about `num_keys` keys."""
        hashes_df = df.select(F.xxhash64(key).alias(_HASH))
        return cls._folded(
            hashes_df.select(_word().alias("word"), _mask().alias("bits")), num_keys
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Column | str) -> BloomFilter:
        """Build a filter of duplicate keys, using an intermediate filter of all keys seen.

        Only bit masks are shuffled, and identical masks are aggregated map-side, so hot keys cause
        no skew. The intermediate filter stays on the executors.
        """
        hashes_df, num_rows = materialize_with_count(
            df.select(F.xxhash64(key).alias(_HASH))
        )
        word_idx = (_word() % _size_for(num_rows)).alias("word")
        masks_df = hashes_df.groupBy(word_idx, _mask().alias("once")).count()
        empty_mask = F.lit(0).cast("long")
        seen_twice = F.when(F.col("count") > 1, F.col("once")).otherwise(empty_mask)
        mask_pairs = F.collect_list(named_struct(once=F.col("once"), twice=seen_twice))
        merged = F.aggregate(
            mask_pairs, named_struct(once=empty_mask, twice=empty_mask), _merge
        )
        words_df = masks_df.groupBy("word").agg(merged["twice"].alias("bits"))
        quarters = [F.shiftright("bits", 16 * q).bitwiseAND(0xFFFF) for q in _QUARTERS]
        words_df, num_words = materialize_with_count(
            words_df.filter(F.least(*quarters) > 0)
        )
        return cls._folded(words_df, min(num_rows, num_words * _KEYS_PER_WORD))

    @classmethod
    def _folded(cls, words_df: DataFrame, num_keys: int) -> BloomFilter:
        max_words = (
            int(
                words_df.sparkSession.conf.get(
                    MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)
                )
            )
            // 8
        )
        size = min(_size_for(num_keys), 2 ** max(max_words.bit_length() - 1, 0))
        word_idx = F.col("word") % size
        page_words = [
            F.bit_or(
                F.when(word_idx % _PAGE_WORDS == offset, F.col("bits")).otherwise(0)
            )
            for offset in range(min(_PAGE_WORDS, size))
        ]
        pages_df = words_df.groupBy(_page_index(word_idx).alias(_PAGE)).agg(
            F.array(*page_words).alias(_WORDS)
        )
        return cls(materialize(pages_df), size)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and rows whose key is definitely absent or null.

        Neither output is shuffled.
        """
        word_idx = _word() % self.size
        hashed_df = df.withColumn(_HASH, F.when(F.isnotnull(key), F.xxhash64(key)))
        probed_df = hashed_df.join(
            F.broadcast(self.pages), _page_index(word_idx) == F.col(_PAGE), "left"
        )
        bits = F.get(_WORDS, (word_idx % _PAGE_WORDS).cast("int"))
        might_contain = (
            F.coalesce(_mask().bitwiseAND(F.bitwise_not(bits)), F.lit(1)) == 0
        )
        candidates_df = probed_df.filter(might_contain)
        unmatched_df = probed_df.filter(~might_contain)
        return candidates_df.drop(_HASH, _PAGE, _WORDS), unmatched_df.drop(
            _HASH, _PAGE, _WORDS
        )


def _size_for(num_keys: int) -> int:
    """Return the filter size in words, as a power of two so it can be folded to a smaller size."""
    return 2 ** (num_keys // _KEYS_PER_WORD).bit_length()


def _word() -> Column:
    return F.shiftrightunsigned(_HASH, 16)


def _page_index(word_idx: Column) -> Column:
    return F.floor(word_idx / _PAGE_WORDS)


def _mask() -> Column:
    bits = [
        f"shiftleft(1L, {16 * q} + int(shiftright({_HASH}, {4 * q}) & 15))"
        for q in _QUARTERS
    ]
    return reduce(operator.add, map(F.expr, bits))


def _merge(left: Column, right: Column) -> Column:
    """Merge two (once, twice) mask pairs, marking bits seen on both sides as seen twice."""
    overlap = left["once"].bitwiseAND(right["once"])
    return named_struct(
        once=left["once"].bitwiseOR(right["once"]),
        twice=left["twice"].bitwiseOR(right["twice"]).bitwiseOR(overlap),
    )
