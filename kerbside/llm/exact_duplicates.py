"""Exact deduplication in two passes over the texts.

The first pass builds a Bloom filter of duplicate hashes. In the second, only rows that match the
filter are shuffled and compared by SHA-256; all other rows bypass the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.bloom import BloomFilter
from kerbside.llm.columns import document_text, pack_row
from kerbside.llm.election import select_survivors


def find_exact_duplicates(
    docs_df: DataFrame, normalised: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the survivor), `group_size`, `kept` and `text_sha256` per row.

    Full texts are compared, using the `normalised` expression if given. Among duplicates, the row
    with the largest `doc_id` is kept; null IDs sort lowest. Null and empty texts are equal.
    Identical rows are treated like any other duplicates: all are counted and one is kept.
    Empty input produces an empty result.
    """
    return _mark_duplicates(docs_df, normalised).select(
        F.col("rank").alias("doc_id"),
        F.col("winner").alias("keep_id"),
        "group_size",
        "kept",
        F.col("group").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, normalised: Column | None = None
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    return (
        _mark_duplicates(docs_df, normalised, pack_row()).filter("kept").select("row.*")
    )


def _mark_duplicates(
    docs_df: DataFrame, normalised: Column | None, *passthrough: Column
) -> DataFrame:
    text = document_text() if normalised is None else F.coalesce(normalised, F.lit(""))
    texts_df = docs_df.select(
        F.col("doc_id").alias("rank"), text.alias("text"), *passthrough
    )
    split_dfs = BloomFilter.of_repeats(texts_df, "text").split(texts_df, "text")
    return select_survivors(
        *[df.withColumn("group", F.sha2("text", 256)).drop("text") for df in split_dfs]
    )
