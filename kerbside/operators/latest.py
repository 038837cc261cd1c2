"""Select the latest row per entity, or per entity and time interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import floor_time
from kerbside.session import MAX_BROADCAST_ROWS, materialize, materialize_with_count


def recency_key(same_ts: bool = False) -> Column:
    """Return a numeric key that orders rows by `ts`, then `seq`, so that `max_by` needs no sort.

    If `same_ts` is set, the key is just `seq`, which takes a third of the space.
    """
    if same_ts:
        return F.col("seq")
    ts_multiplier = F.lit(str(2**64)).cast("decimal(20,0)")
    return F.unix_micros("ts").cast("decimal(18,0)") * ts_multiplier + F.col("seq")


def latest_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int = 1, order: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest `n` rows of each group, by default ordered by `ts`, then arrival order.

    Spark applies the group limit map-side, so a hot key shuffles only `n` rows per input split.
    """
    if order is None:
        order = [
            name for name in ("ts", "snapshot_id", "seq", "pos") if name in df.columns
        ]
    # Lead with a hash of all keys: the first column is the sort prefix, which Spark compares
    # without reading the row.
    window = Window.partitionBy("_group", *keys).orderBy(
        *[F.desc(name) for name in order]
    )
    return (
        df.withColumn("_group", F.xxhash64(*keys))
        .withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") <= n)
        .drop("_group", "_age")
    )


def latest_values(
    df: DataFrame, keys: Sequence[Column | str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `ts` and the numeric `value_cols` of each group's latest row, using hash aggregation.

    If `keys` includes `ts`, the timestamp is shuffled only as a key, not again as an aggregate.
    """
    same_ts = "ts" in [key for key in keys if isinstance(key, str)]
    agg_exprs = [F.max_by(name, "_recency").alias(name) for name in value_cols]
    grouped = df.withColumn("_recency", recency_key(same_ts)).groupBy(*keys)
    return (
        grouped.agg(*agg_exprs)
        if same_ts
        else grouped.agg(F.max("ts").alias("ts"), *agg_exprs)
    )


def latest_per_interval(
    df: DataFrame,
    key: str,
    interval: timedelta,
    start_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `latest_values` per key and time interval, with the interval start in `start_col`."""
    return latest_values(
        df, [key, floor_time("ts", interval).alias(start_col)], value_cols
    )


def latest_per_key(
    df: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the latest row for each non-null key. Optimized for long histories."""
    return latest_n_per_group(
        prefilter_latest_candidates(
            df.filter(F.col(key).isNotNull()), key, max_broadcast
        ),
        [key],
    )


def prefilter_latest_candidates(
    df: DataFrame, key: str, max_broadcast: int
) -> DataFrame:
    """Keep all rows at their key's latest timestamp, plus a few false positives, without sorting.

    A first pass over `key` and `ts` finds those timestamps and builds a blocked Bloom filter: each
    sets two bits in one of at most `max_broadcast` 64-bit words. The false positive rate rises as
    more keys share a word.
    """
    key_ts_hash = F.xxhash64(key, "ts")
    word_idx = F.pmod(F.shiftright(key_ts_hash, 12), F.lit(max(max_broadcast, 1)))
    bit_positions = (
        F.shiftright(key_ts_hash, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    latest_ts_df = df.groupBy(key).agg(F.max("ts").alias("ts"))
    bloom_df, num_keys = materialize_with_count(
        latest_ts_df.select(word_idx.alias("_word"), bitmask.alias("_bits"))
    )
    if num_keys > max_broadcast:
        bloom_df = materialize(
            bloom_df.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
        )
    is_candidate = (word_idx == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_df), is_candidate, "left_semi")
