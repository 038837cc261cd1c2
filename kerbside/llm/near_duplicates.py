"""Near-duplicate clustering using BagMinHash signatures of word shingles.

Each text is represented as a multiset of shingles. Two texts are connected by an edge if they share
an LSH band and their exact weighted Jaccard similarity meets the threshold. Clusters are the
connected components of this graph. Identical texts map to one node, identified by a 64-bit hash.

Pairs within a bucket are never fully enumerated. Each member is compared with the bucket's most
central member, which resolves a duplicate group of any size in linear time. Buckets that still span
multiple components are then searched exactly; see `open_buckets`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import as_lists
from kerbside.llm.bag_minhash import band_keys, compute_signatures, weighted_jaccard
from kerbside.llm.bloom import BloomFilter
from kerbside.llm.columns import document_text, pack_row
from kerbside.llm.components import connected_components, relabel
from kerbside.llm.election import select_survivors
from kerbside.llm.open_buckets import find_remaining_pairs
from kerbside.llm.words import Multisets, TokenizedTexts, sanitized_text, make_text_udf
from kerbside.session import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** rows) ** bands: by default
    1 in 20,000 at the threshold, and 1 in two million at 0.85. `block` is the number of bucket
    members on each side of a blockwise comparison; it does not affect results.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 25
    rows: int = 5
    block: int = 512

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.rows, self.block) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all counts positive")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the cluster's largest id), `class_size` and `kept` per row.

    Texts are compared in full, ignoring case and punctuation. A text shorter than the shingle width
    is a single shingle. A text with no words matches only identical texts, and null is treated as
    empty. Exactly one row per cluster is kept, the one with the largest id, even if rows are
    duplicated; null ids sort lowest. Empty input gives an empty result.
    """
    return _mark_duplicates(docs, similarity).select(
        F.col("rank").alias("doc_id"),
        F.col("winner").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    return _mark_duplicates(docs, similarity, pack_row()).filter("kept").select("row.*")


def _mark_duplicates(
    docs: DataFrame, similarity: SimilaritySettings, *extra_cols: Column
) -> DataFrame:
    node = F.xxhash64(document_text()).alias("node")
    texts = docs.select(node, sanitized_text().alias("text"))
    clusters, count = materialize_with_count(_cluster_duplicates(texts, similarity))
    df = docs.select(node, F.col("doc_id").alias("rank"), *extra_cols)
    candidates, singletons = BloomFilter.of(clusters, "node", count).split(df, "node")
    candidates = relabel(candidates.withColumnRenamed("node", "component"), clusters)
    return select_survivors(
        candidates.withColumnRenamed("component", "group"),
        singletons.withColumnRenamed("node", "group"),
    )


def _cluster_duplicates(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return (node, component) for every node that has an edge or represents multiple rows."""
    buckets = make_text_udf(partial(_compute_lsh_buckets, similarity), "array<long>")(
        "text"
    )
    sketches = texts.select("node", buckets.alias("buckets")).groupBy("node")
    sketches = materialize(
        sketches.agg(F.count("*").alias("copies"), F.first("buckets").alias("buckets"))
    )
    members, count = _shared_buckets(sketches)
    candidates, _ = BloomFilter.of(members, "node", count).split(texts, "node")
    candidates = materialize(candidates.dropDuplicates(["node"]))

    centre = F.max(F.struct("company", "node"))["node"].alias("partner")
    centres = materialize(members.groupBy("bucket").agg(centre))
    centre_pairs = members.join(centres.hint("merge"), "bucket").filter(
        "node != partner"
    )
    centre_pairs = centre_pairs.select("node", "partner").distinct()
    labels = connected_components(_verify_pairs(centre_pairs, candidates, similarity))

    # Skip two-member buckets: their only pair was compared above.
    unresolved = members.filter("size > 2").select(
        "bucket", "node", F.col("node").alias("component")
    )
    unresolved = materialize(relabel(unresolved, labels))
    settings = similarity.threshold, similarity.width, similarity.block
    pairs, count = materialize_with_count(
        find_remaining_pairs(unresolved, candidates, *settings)
    )
    if count:
        labels = connected_components(
            _verify_pairs(pairs, candidates, similarity).union(labels)
        )
    exact_duplicates = sketches.filter("copies > 1").select(
        "node", F.col("node").alias("component")
    )
    return labels.union(exact_duplicates.join(labels.hint("merge"), "node", "anti"))


def _shared_buckets(sketches: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-member buckets and their approximate distinct node count.

    Each row has its bucket's `size` and `company`, the total size of the node's shared buckets.
    """
    entries = sketches.select("node", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    shared, count = materialize_with_count(sizes.filter("size > 1"))
    members, _ = BloomFilter.of(shared, "bucket", count).split(entries, "bucket")
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = members.join(shared.hint("merge"), "bucket").withColumn(
        "company", centrality
    )
    return materialize_with_metric(members, F.approx_count_distinct("node"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the (node, partner) pairs whose weighted Jaccard similarity meets the threshold."""
    partners = texts.select(
        F.col("node").alias("partner"), F.col("text").alias("partner_text")
    )
    pairs = pairs.join(texts.hint("merge"), "node").join(
        partners.hint("merge"), "partner"
    )
    jaccard = make_text_udf(partial(_compute_similarity, similarity.width), "double")(
        "text", "partner_text"
    )
    return pairs.filter(jaccard >= similarity.threshold).select("node", "partner")


def _compute_lsh_buckets(similarity: SimilaritySettings, texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts)
    bags = Multisets.of(*tokens.shingles(similarity.width))
    signatures = compute_signatures(
        bags, len(texts), similarity.bands * similarity.rows
    )
    keys = band_keys(signatures, similarity.rows)[tokens.counts > 0]
    return as_lists(keys.ravel(), np.where(tokens.counts > 0, similarity.bands, 0))


def _compute_similarity(width: int, left: pa.Array, right: pa.Array) -> pa.Array:
    bags = [
        Multisets.of(*TokenizedTexts(texts).shingles(width)) for texts in (left, right)
    ]
    return pa.array(weighted_jaccard(*bags, len(left)))
