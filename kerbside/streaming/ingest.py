"""Topic-to-table ingestion: decode, quarantine, append, log and audit each micro-batch."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial
from logging import getLogger

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbside.feeds.decoding import Feed, get_valid_rows, rejected
from kerbside.feeds.repair import repair_quarantined
from kerbside.operators.frames import total, union_all
from kerbside.session import cached, run_concurrently, ensure_parallelism
from kerbside.sources.dated import DatePartitionedTable
from kerbside.sources.json_lines import assign_line_sequence, scan_lines
from kerbside.sources.topics import MESSAGE_SCHEMA
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import (
    Job,
    await_all,
    parse_batch_number,
    start_foreach_batch,
)

log = getLogger(__name__)


def store_batch(
    feed: Feed,
    warehouse: Warehouse,
    messages: DataFrame,
    batch: str,
    log_records: bool = False,
    quarantine: DatePartitionedTable | None = None,
) -> None:
    """Append the valid `messages` to the feed's table, audit the write and quarantine the rest.

    Messages are decoded once for all sinks. `log_records` also writes valid rows as JSON lines.
    """
    quarantine = quarantine or warehouse.quarantine(feed.table)

    def append_to_table(df: DataFrame, batch_id: str) -> None:
        write_metrics = Observation()
        df = df.observe(write_metrics, F.count("*").alias("rows"))
        if warehouse.table(feed.table).append(df, batch_id):
            log.info(
                "batch %s stored %d rows in %s",
                batch_id,
                write_metrics.get["rows"],
                feed.table,
            )

    sinks = [warehouse.audit(feed.table).append]
    if log_records:
        sinks.append(warehouse.log(feed.table).append)
    with cached(feed.decode(ensure_parallelism(messages))) as decoded:
        # Populate the cache with one write first, or each concurrent sink would decode the batch.
        append_to_table(get_valid_rows(decoded), batch)
        writes = [partial(sink, get_valid_rows(decoded), batch) for sink in sinks]
        write_rejected = partial(quarantine.append_packed, rejected(decoded), batch)
        run_concurrently(messages.sparkSession, [*writes, write_rejected])


def start_ingest(
    feed: Feed,
    subscription: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    log_records: bool = True,
) -> Job:
    """Run `store_batch` over a stream of messages.

    The job is stateless and sets no watermark, so late messages are stored like any other.
    """
    write_batch = partial(store_batch, feed, warehouse, log_records=log_records)
    checkpoint = warehouse.checkpoint(f"ingest-{feed.name}-{feed.table}")
    query = start_foreach_batch(subscription, checkpoint, write_batch, trigger_interval)
    return Job(query, partial(_read_feed_table, feed, warehouse))


def start_line_ingest(
    feed: Feed,
    input_dir: str,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    log_records: bool = True,
) -> Job:
    """Ingest raw JSON lines, assigning each a sequence number and timestamp once, on arrival."""

    def write_batch(lines: DataFrame, batch: str) -> None:
        # Cache so counting and numbering share one scan. Batches are bounded, and this storage
        # level compresses them.
        with cached(lines, StorageLevel.MEMORY_AND_DISK):
            messages = assign_line_sequence(lines, parse_batch_number(batch))
            store_batch(feed, warehouse, messages, batch, log_records)

    checkpoint = warehouse.checkpoint(f"lines-{feed.name}-{feed.table}")
    query = start_foreach_batch(
        scan_lines(warehouse.spark, input_dir),
        checkpoint,
        write_batch,
        trigger_interval,
    )
    return Job(query, partial(_read_feed_table, feed, warehouse))


def _read_feed_table(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Read the feed's table, with the expected schema even if it is empty."""
    if not warehouse.table(feed.table).is_empty():
        return warehouse.catalog()[feed.table]
    empty_df = warehouse.spark.createDataFrame([], MESSAGE_SCHEMA)
    return warehouse.table(
        feed.table, get_valid_rows(feed.decode(empty_df)).schema
    ).read()


def ingest_feeds(
    subscriptions: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    log_records: bool = True,
) -> dict[str, Job]:
    """Ingest all feeds concurrently, wait for the jobs to finish and return them by feed name."""
    jobs = {
        feed.name: start_ingest(
            feed, messages, warehouse, trigger_interval, log_records
        )
        for feed, messages in subscriptions.items()
    }
    await_all(warehouse.spark, jobs)
    return jobs


def start_quarantine_replay(
    feed: Feed, warehouse: Warehouse, trigger_interval: timedelta | None = None
) -> Job:
    """Repair the formatting of a feed's quarantined messages and retry each one once.

    Messages that are now valid are appended to the feed's table with their original ingest time.
    The rest go to the `<table>_unrepaired` quarantine, which `Job.read` returns.
    """
    messages = repair_quarantined(warehouse.quarantine(feed.table).stream(), feed.mends)
    unrepaired = warehouse.quarantine(f"{feed.table}_unrepaired")
    write_batch = partial(store_batch, feed, warehouse, quarantine=unrepaired)
    checkpoint = warehouse.checkpoint(f"replay-{feed.name}-{feed.table}")
    return Job(
        start_foreach_batch(messages, checkpoint, write_batch, trigger_interval),
        unrepaired.read,
    )


def reconcile_message_counts(
    feed: Feed, received: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return a one-row summary comparing a feed's received, stored and quarantined counts."""
    entity_stats = stored.groupBy(F.col(feed.key).alias("entity")).agg(
        F.count("*").alias("stored"),
        F.sum(feed.metric).alias("metric"),
        F.max("ts").alias("ts"),
    )
    counts = [
        received.agg(F.count("*").alias("received")),
        quarantined.agg(F.count("*").alias("rejected")),
    ]
    return union_all([entity_stats, *counts]).agg(
        *[total(name).alias(name) for name in ("received", "stored", "rejected")],
        F.count("entity").alias("entities"),
        total("metric").alias("metric_sum"),
        F.max("ts").alias("last_ts"),
    )
