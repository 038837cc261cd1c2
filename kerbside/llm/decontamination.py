"""Find and remove documents that contain benchmark items.

The benchmark is split into blocks of bounded size. Each block's containment index is sent to the
tasks, which scan all documents against it. Only documents flagged as leaks are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.bloom import BloomFilter
from kerbside.llm.columns import document_text, pack_row
from kerbside.llm.containment import ContainmentIndex
from kerbside.llm.words import sanitized_text, make_text_udf
from kerbside.operators.frames import total, union_all
from kerbside.session import materialize, materialize_with_count

# Fixed index overhead per item, expressed in equivalent bytes of text.
_ITEM_BYTES = 256


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for benchmark leak detection.

    A document leaks an item if it contains at least `threshold` of the item's `width`-word
    shingles. `miss` bounds the false negative rate for quotations at the threshold; the rate is
    much lower above it. `block_bytes` limits the benchmark text per index.
    """

    threshold: float = 0.8
    width: int = 5
    miss: float = 1e-6
    block_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1 and self.width >= 1):
            raise ValueError(
                "threshold must be in (0, 1], miss in (0, 1) and width positive"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, a sorted array of `item_id` and exact `containment`.

    `benchmark_df` must have `item_id` and `text` columns. Texts of any length are searched in full,
    ignoring case and punctuation. An item shorter than a shingle only matches a document with
    exactly the same words. Null or empty items and documents never match. Null IDs are preserved.
    Duplicate documents produce duplicate rows, while duplicate items produce one leak. An empty
    benchmark produces no leaks, and an empty `docs_df` produces an empty result.
    """
    annotated_df = _with_leaks(docs_df, benchmark_df, settings, F.col("doc_id"))
    return annotated_df.select("doc_id", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    annotated_df = _with_leaks(docs_df, benchmark_df, settings, pack_row())
    return annotated_df.filter(F.col("leaks").isNull()).select("row.*")


def _with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: ContainmentSettings,
    passthrough: Column,
) -> DataFrame:
    join_key = F.struct("doc_id", F.xxhash64(document_text()).alias("hash")).alias(
        "version"
    )
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id: {id_type}, containment: double>>"
    items_df = materialize(
        benchmark_df.select("item_id", sanitized_text().alias("text")).distinct()
    )
    match_dfs = []
    for block in _iter_item_blocks(items_df, settings.block_bytes):
        ids, texts = (column.combine_chunks() for column in block.columns)
        index_args = settings.threshold, settings.width, settings.miss
        search_udf = make_text_udf(
            ContainmentIndex(ids, texts, *index_args).search, leaks_type
        )
        searched_df = docs_df.select(
            join_key, search_udf(sanitized_text()).alias("leaks")
        )
        exploded_df = searched_df.select(
            "version", F.explode_outer("leaks").alias("leak")
        )
        match_dfs.append(materialize(exploded_df.filter(F.col("leak").isNotNull())))
    leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
    leaks_df, num_keys = materialize_with_count(
        union_all(match_dfs).groupBy("version").agg(leaks)
    )
    keyed_df = docs_df.select(join_key, passthrough)
    candidates_df, clean_df = BloomFilter.of(leaks_df, "version", num_keys).split(
        keyed_df, "version"
    )
    candidates_df = candidates_df.join(leaks_df.hint("merge"), "version", "left")
    return candidates_df.unionByName(clean_df, allowMissingColumns=True)


def _iter_item_blocks(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Yield all items in blocks, bisecting oversized blocks before collecting them to the driver."""
    size_bytes = total(F.octet_length("text").cast("long") + _ITEM_BYTES)
    num_items, size_bytes = items_df.agg(F.count("*"), size_bytes).first()
    if size_bytes <= max_bytes or num_items == 1:
        if num_items or not depth:
            yield items_df.toArrow()
        return
    in_first_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
    for predicate in (in_first_half, ~in_first_half):
        yield from _iter_item_blocks(items_df.filter(predicate), max_bytes, depth + 1)
