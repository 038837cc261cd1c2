"""Batch maintenance for date-partitioned tables: snapshot backfill, compaction and archiving.

Streams may append concurrently, but only one maintenance job may run on a table at a time.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, time, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.feeds.builtin import STATIONS
from kerbside.feeds.decoding import Feed, get_valid_rows, rejected
from kerbside.functions.clock import DAY, as_utc
from kerbside.operators.frames import total, union_all
from kerbside.session import cached, run_concurrently, using_settings
from kerbside.sources.dated import (
    BATCH_COLUMN,
    DATE_COLUMN,
    DatePartitionedTable,
    BatchPartition,
    StagedRewrite,
)
from kerbside.sources.followers import TableConsumer
from kerbside.sources.snapshots import (
    LARGE_ROW_SETTINGS,
    STATION_ARRAY_PATH,
    deduplicate_snapshots,
    split_snapshots,
)
from kerbside.sources.warehouse import Warehouse


def backfill(
    snapshots_df: DataFrame,
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
    feed: Feed = STATIONS,
    array_path: str = STATION_ARRAY_PATH,
) -> DatePartitionedTable:
    """Rebuild a feed's table from archived snapshots over an inclusive range of UTC dates.

    Only dates with snapshots are overwritten, in both the table and its quarantine. Tables with
    registered consumers are rejected, because a streaming job cannot retract rows it has counted.
    """
    if consumers := TableConsumer.of(warehouse.table(feed.table)):
        jobs = ", ".join(consumer.checkpoint.path for consumer in consumers)
        raise RuntimeError(
            f"retire the jobs that follow {feed.table} before a backfill: {jobs}"
        )
    if start_date is not None:
        snapshots_df = snapshots_df.filter(
            F.col("fetched_at") >= _utc_midnight(start_date)
        )
    if end_date is not None:
        snapshots_df = snapshots_df.filter(
            F.col("fetched_at") < _utc_midnight(end_date) + DAY
        )
    decoded_df = feed.decode(
        split_snapshots(deduplicate_snapshots(snapshots_df), array_path)
    )
    table = warehouse.table(feed.table, get_valid_rows(decoded_df).schema)
    rewrites = (StagedRewrite(table), StagedRewrite(warehouse.quarantine(feed.table)))
    for rewrite in rewrites:
        for interrupted in StagedRewrite.unfinished(rewrite.table):
            interrupted.publish()
    with using_settings(warehouse.spark, LARGE_ROW_SETTINGS), cached(decoded_df):
        writes = [
            partial(rewrite.staging().append_packed, df, rewrite.name)
            for rewrite, df in zip(
                rewrites, (get_valid_rows(decoded_df), rejected(decoded_df))
            )
        ]
        run_concurrently(warehouse.spark, writes)
    days = {
        partition.day for rewrite in rewrites for partition in rewrite.staging().parts()
    }
    for rewrite in rewrites:
        rewrite.approve(
            [partition for partition in rewrite.table.parts() if partition.day in days]
        )
        rewrite.publish()
    return table


def compact(
    table: DatePartitionedTable,
    archive: DatePartitionedTable,
    cutoff: datetime,
    min_age: timedelta | None = None,
) -> None:
    """Compact each date partition of `table` and move rows older than `cutoff` to `archive`.

    Skips compacted dates that are still within retention, and appends that a consumer has not yet
    committed. `min_age` also skips recent appends, to protect unregistered readers. The row count
    and checksum of the staged data must match the original before any partition is swapped.
    """
    for interrupted in StagedRewrite.unfinished(table):
        interrupted.publish(archive=archive)
    cutoff, partitions = as_utc(cutoff), table.parts()
    if min_age:
        max_mtime = datetime.now(timezone.utc) - min_age
        partitions = [
            p for p in partitions if (table.folder / str(p)).modified() <= max_mtime
        ]
    consumers = TableConsumer.of(table)
    unread = set().union(*[consumer.unread(partitions) for consumer in consumers])
    partitions = [p for p in partitions if p not in unread]
    if not (partitions := _partitions_to_compact(partitions, cutoff.date())):
        return
    df = table.read(partitions)
    is_expired = (F.col(table.time) < cutoff).eqNullSafe(True)
    tiers = {
        "live": df.filter(~is_expired),
        "archive": df.filter(is_expired & (F.col(DATE_COLUMN) <= cutoff.date())),
    }
    rewrite = StagedRewrite(
        DatePartitionedTable(table.spark, table.folder.path, df.schema, table.time)
    )

    def stage_tier(tier: str) -> DataFrame:
        staging = rewrite.staging(tier)
        staging.append_packed(tiers[tier], rewrite.name)
        return staging.read()

    staged_dfs = run_concurrently(
        table.spark, [lambda: stage_tier("live"), lambda: stage_tier("archive")]
    )
    before = _compute_fingerprint(df)
    after = _compute_fingerprint(union_all(staged_dfs))
    if before != after:
        raise RuntimeError(
            f"compaction of {table.folder.path} turned {before} into {after}"
        )
    known_checkpoints = {consumer.checkpoint.path for consumer in consumers}
    if any(
        consumer.checkpoint.path not in known_checkpoints
        for consumer in TableConsumer.of(table)
    ):
        raise RuntimeError(
            f"a job began to follow {table.folder.path}; compact it again"
        )
    rewrite.approve(partitions)
    rewrite.publish(archive=archive)


def summarize_partitions(
    table: DatePartitionedTable, key: str, metric: str
) -> DataFrame:
    """Return row, entity and file counts, the `metric` total and the `seq` range per date."""
    return (
        table.read()
        .groupBy(DATE_COLUMN, key, F.col("_metadata.file_path").alias("file"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(metric).alias("metric"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct(key).alias("entities"),
            total("metric").alias(f"{metric}_sum"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def _partitions_to_compact(
    partitions: list[BatchPartition], cutoff_date: date
) -> list[BatchPartition]:
    counts_by_day = Counter(p.day for p in partitions)
    return [
        p
        for p in partitions
        if counts_by_day[p.day] > 1
        or not p.is_packed
        or (p.day and p.day <= cutoff_date)
    ]


def _compute_fingerprint(df: DataFrame) -> dict:
    """Return the row count and an order-independent checksum that detects dropped duplicates."""
    row_hash = F.hash(*[name for name in df.columns if name != BATCH_COLUMN])
    return (
        df.agg(F.count("*").alias("rows"), F.sum(row_hash).alias("checksum"))
        .first()
        .asDict()
    )


def _utc_midnight(day: date) -> datetime:
    return as_utc(datetime.combine(day, time.min))
