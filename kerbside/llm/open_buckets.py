"""Candidate pair search in LSH buckets whose members still span multiple components.

Two filters, neither with false negatives, prune pairs before texts are compared. First, prefix
filtering on rare shingles splits oversized buckets, such as those of documents that only share a
passage. Then parity sketches are compared in bounded-size tiles, and only across components. Each
task emits only the few pairs that the sketches cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import as_lists, as_structs, counts_to_offsets
from kerbside.llm.components import connected_components
from kerbside.llm.words import Multisets, TokenizedTexts, make_text_udf
from kerbside.session import materialize, materialize_with_metric

# Rounding tolerance for the filter bounds, so that borderline pairs are still compared.
_EPSILON = 1e-9
_BAG_TYPE = "array<struct<shingle: long, weight: long>>"


def find_remaining_pairs(
    members: DataFrame, texts: DataFrame, threshold: float, width: int, block: int
) -> DataFrame:
    """Return candidate (node, partner) pairs that share a bucket but are in different components.

    `members` has `bucket`, `node` and `component` columns; `texts` has each node's `text`.
    """
    members, max_size = materialize_with_metric(
        _filter_multi_component_buckets(members), F.max("size")
    )
    if max_size is None:
        return members.select("node", F.col("node").alias("partner"))
    if max_size > block:
        oversized = members.filter(F.col("size") > block)
        groups = _group_by_prefix_filter(
            texts.join(oversized.hint("merge"), "node", "semi"), threshold, width
        )
        sub_buckets = oversized.join(
            groups.toDF("node", "family").hint("merge"), "node"
        )
        sub_buckets = sub_buckets.select(
            F.xxhash64("bucket", "family").alias("bucket"), "node", "component"
        )
        members = members.filter(F.col("size") <= block).unionByName(
            _filter_multi_component_buckets(materialize(sub_buckets))
        )
        members = materialize(members)
    sketch_udf = make_text_udf(
        partial(_compute_parity_sketches, width),
        "struct<weight: long, parity: array<long>>",
    )
    member_texts = texts.join(members.hint("merge"), "node", "semi")
    sketches = member_texts.select("node", sketch_udf("text").alias("sketch")).select(
        "node", "sketch.*"
    )
    tiles = _build_tiles(members.join(sketches.hint("merge"), "node"), block)
    return tiles.mapInArrow(
        partial(_screen_tiles, threshold), "node long, partner long"
    ).distinct()


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bucket's `size` and `strays` count.

    `stray` flags members outside the bucket's largest component.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "component")).alias("main"),
    )
    buckets = materialize(buckets.filter(F.col("main.count") < F.col("size")))
    return members.join(buckets.hint("merge"), "bucket").select(
        "bucket",
        "node",
        "component",
        "size",
        (F.col("size") - F.col("main.count")).alias("strays"),
        (F.col("component") != F.col("main.component")).alias("stray"),
    )


def _group_by_prefix_filter(
    texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Group nodes so that no similar pair spans two groups, omitting singletons.

    Each bag's shingles are ordered from rare to frequent. Two similar bags share at least a
    `threshold` fraction of each bag's weight, so that much must remain from their first common
    shingle onward. Such shingles form a bag's prefix, and bags are grouped if prefixes overlap.
    """
    bag_udf = make_text_udf(partial(_shingle_lists, width), _BAG_TYPE)
    bags = materialize(texts.select("node", bag_udf("text").alias("bag")))
    total_weight = F.aggregate(
        "bag.weight", F.lit(0).cast("long"), lambda a, b: a + b
    ).alias("whole")
    shingles = bags.select("node", total_weight, "bag").select(
        "node", "whole", F.inline("bag")
    )
    shared = shingles.groupBy("shingle").count().filter("count > 1")
    shingles = shingles.join(materialize(shared).hint("merge"), "shingle")
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("shingle"))
    )
    prefixes = shingles.withColumn("to_come", suffix_weight)
    prefixes = prefixes.filter(
        F.col("to_come") >= (threshold - _EPSILON) * F.col("whole")
    )
    prefixes = materialize(prefixes.select("shingle", "node"))
    representatives = materialize(
        prefixes.groupBy("shingle").agg(F.min("node").alias("head"))
    )
    edges = prefixes.join(representatives.hint("merge"), "shingle").filter(
        "node != head"
    )
    return connected_components(edges.select("node", "head").distinct())


def _build_tiles(members: DataFrame, block: int) -> DataFrame:
    """Return one row per tile, with `members` from at most two blocks of about `block` nodes each.

    A small bucket is a single block. A large one has separate blocks for its largest component and
    for its minority components, and two blocks are paired only if at least one is a minority block.
    """
    size = F.col("size")
    minority_size = F.col("strays")
    is_small = size <= block
    minority_blocks = F.when(is_small, 1).otherwise(F.ceil(minority_size / block))
    main_blocks = F.when(is_small, 0).otherwise(F.ceil((size - minority_size) / block))
    pairs_with_all = is_small | F.col("stray")
    block_id = F.when(pairs_with_all, F.pmod("node", minority_blocks))
    block_id = block_id.otherwise(minority_blocks + F.pmod("node", main_blocks))
    paired_ids = F.sequence(
        F.lit(0), minority_blocks + F.when(pairs_with_all, main_blocks).otherwise(0) - 1
    )
    replicated = members.withColumn("block", block_id).withColumn(
        "met", F.explode(paired_ids)
    )
    low = F.least("block", "met").alias("low")
    high = F.greatest("block", "met").alias("high")
    member = F.struct("node", "component", "block", "weight", "parity")
    tiles = replicated.groupBy("bucket", low, high).agg(
        F.collect_list(member).alias("members")
    )
    return tiles.select((F.col("low") != F.col("high")).alias("across"), "members")


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    bags = Multisets.of(*TokenizedTexts(texts).shingles(width))
    entries = as_structs(shingle=bags.element.view(np.int64), weight=bags.weight)
    return as_lists(entries, np.bincount(bags.owner, minlength=len(texts)))


def _compute_parity_sketches(width: int, texts: pa.Array) -> pa.Array:
    """Return each bag's weight and hash bin count parities, using 2 to 4 bins per unit of weight.

    The Hamming distance between two sketches is a lower bound on the bags' L1 distance.
    """
    text_index, shingles = TokenizedTexts(texts).shingles(width)
    weight = np.bincount(text_index, minlength=len(texts))
    num_bits = np.maximum(2 << np.frexp(weight)[1].astype(np.int64), 64)
    offsets = counts_to_offsets(num_bits)
    bins = offsets[text_index] + (shingles.view(np.int64) & (num_bits - 1)[text_index])
    parity = (np.bincount(bins, minlength=offsets[-1]) & 1).astype(np.uint8)
    return as_structs(
        weight=weight,
        parity=as_lists(np.packbits(parity).view(np.int64), num_bits // 64),
    )


def _screen_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        node, component, block, weight = (members.field(i).to_numpy() for i in range(4))
        parity = members.field("parity")
        packed_bits = parity.flatten().to_numpy().view(np.uint64)
        sketch_offsets = counts_to_offsets(parity.value_lengths().to_numpy())
        tile_offsets = counts_to_offsets(batch["members"].value_lengths().to_numpy())
        for is_cross_block, start, end in zip(
            batch["across"].to_pylist(), tile_offsets, tile_offsets[1:]
        ):
            indices = start + np.argsort(weight[start:end])
            side = block[indices] if is_cross_block else indices
            sketches = [
                packed_bits[sketch_offsets[i] : sketch_offsets[i + 1]] for i in indices
            ]
            candidates = list(
                _find_candidate_pairs(
                    sketches, weight[indices], component[indices], side, threshold
                )
            )
            if candidates:
                pairs = np.sort(
                    node[indices][np.concatenate(candidates, axis=1)], axis=0
                )
                yield pa.record_batch(list(pairs), ["node", "partner"])


def _find_candidate_pairs(
    sketches: list[np.ndarray],
    weight: np.ndarray,
    component: np.ndarray,
    side: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield index pairs within the Hamming distance bound. Requires ascending `weight` order."""
    search_end = np.searchsorted(weight, weight / (threshold - _EPSILON), "right")
    tolerance = (1 - threshold) / (1 + threshold) + _EPSILON
    length = 0
    for row, sketch in enumerate(sketches[:-1]):
        window = slice(row + 1, search_end[row])
        is_eligible = (component[window] != component[row]) & (
            side[window] != side[row]
        )
        if not len(candidates := row + 1 + np.flatnonzero(is_eligible)):
            continue
        if len(sketch) != length:
            # XOR-folding a longer sketch is equivalent to sketching its bag with fewer bins.
            length, base_row = len(sketch), row
            folded = [
                np.bitwise_xor.reduce(s.reshape(-1, length)) for s in sketches[row:]
            ]
            folded = np.stack(folded)
        distance = np.bitwise_count(folded[candidates - base_row] ^ sketch).sum(axis=1)
        if len(
            matches := candidates[
                distance <= tolerance * (weight[row] + weight[candidates])
            ]
        ):
            yield np.stack([np.full(len(matches), row), matches])
