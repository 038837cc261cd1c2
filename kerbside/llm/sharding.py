"""Assign documents to shards with a consistent-hashing lookup table (Maglev hashing).

Each shard has its own permutation of the slots in a prime-sized table, and the shards claim their
next free slot in round-robin order. Slot counts are balanced to within one, and adding or removing
a shard reassigns few documents besides its own. The table is independent of the data, so it is
broadcast and each document is assigned with one hash and one lookup, without a shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.columns import document_text, pack_row

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1_000_003


def build_lookup_table(
    shards: int | Mapping[int, float], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id for each slot. `shards` is a shard count or a map of id to weight.

    Shards receive slots in proportion to their weight. `slots` must be prime. Keep it fixed when
    the shards change, and at roughly 100 times the shard count or more.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(weights) <= slots or min(weights.values()) <= 0:
        raise ValueError(
            f"there must be 1 to {slots} shards, each with a positive weight"
        )
    permutations = {shard: _slot_permutation(shard, slots) for shard in weights}
    shard_heap = sorted((0.5 / weight, shard, 0.5) for shard, weight in weights.items())
    slot_to_shard: dict[int, int] = {}
    while len(slot_to_shard) < slots:
        _, shard, n_assigned = shard_heap[0]
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
        heapq.heapreplace(
            shard_heap, ((n_assigned + 1) / weights[shard], shard, n_assigned + 1)
        )
    return [slot_to_shard[slot] for slot in range(slots)]


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Generate slots at a fixed stride, which covers the whole table because its size is prime."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (slot % slots for slot in count(offset, stride))


def assign_shards(
    docs: DataFrame,
    shards: int | Mapping[int, float],
    slots: int = DEFAULT_SLOTS,
    key: Column | None = None,
) -> DataFrame:
    """Add a `shard` column to `docs`, replacing any existing column with that name.

    `key` is the shard key. It defaults to `doc_id`, falling back to the full text when the id is
    null to avoid skew. Rows with the same key, including duplicates, go to the same shard; a null
    key is hashed like any other value. Empty input returns an empty result.
    """
    if key is None:
        key = F.coalesce(F.col("doc_id").cast("string"), document_text())
    hashed_df = docs.select(
        pack_row(), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot")
    )
    lookup_df = _lookup_table_to_df(
        docs.sparkSession, build_lookup_table(shards, slots)
    )
    row_with_shard = F.col("row").withField("shard", F.col("shard")).alias("row")
    return (
        hashed_df.join(F.broadcast(lookup_df), "slot")
        .select(row_with_shard)
        .select("row.*")
    )


def _lookup_table_to_df(spark: SparkSession, slot_to_shard: list[int]) -> DataFrame:
    shard_ids = F.from_json(F.lit(json.dumps(slot_to_shard)), "array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by `shard`, and return a manifest.

    Large shards are written by multiple tasks. The manifest is computed from the written files and
    contains `shard`, `documents`, `text_bytes` and a `checksum` that is independent of row order.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    row_hash = F.xxhash64("doc_id", document_text()).cast("decimal(20, 0)")
    return written_df.groupBy("shard").agg(
        F.count("*").alias("documents"),
        F.sum(F.octet_length(document_text())).alias("text_bytes"),
        F.pmod(F.sum(row_hash), F.lit(2**63 - 1)).cast("long").alias("checksum"),
    )
