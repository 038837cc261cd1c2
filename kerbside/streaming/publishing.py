"""Jobs that publish to topics: snapshot splitting, subscription relay and deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.feeds.decoding import rejected
from kerbside.session import cached, portable, ensure_parallelism, using_settings
from kerbside.sources.dated import BATCH_COLUMN
from kerbside.sources.snapshots import (
    LARGE_ROW_SETTINGS,
    STATION_ARRAY_PATH,
    deduplicate_snapshots,
    split_snapshots,
)
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import Job, force_batch_evaluation, start_foreach_batch


def start_snapshot_split(
    snapshots: DataFrame,
    warehouse: Warehouse,
    topic_name: str,
    array_path: str = STATION_ARRAY_PATH,
    trigger_interval: timedelta | None = None,
) -> Job:
    """Publish each array element of each distinct snapshot and quarantine invalid snapshots.

    Published snapshot IDs are partitioned by poll date. Duplicates share that date, so a batch only
    looks up its own partitions. Snapshot bodies stay in the JVM and are shuffled only if they are
    duplicated or the batch is too small to use all cores otherwise.
    """
    topic = warehouse.topic(topic_name)
    quarantine = warehouse.quarantine(f"{topic_name}_snapshots")
    poll_schema = snapshots.select("snapshot_id", "fetched_at").schema
    seen_table = warehouse.register(
        f"{topic_name}_snapshots", poll_schema, time="fetched_at"
    )

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        seen_table.append_packed(batch_df.select(*poll_schema.names), batch_id)
        seen_df = seen_table.read_days(part.day for part in seen_table.parts(batch_id))
        new_df = deduplicate_snapshots(
            ensure_parallelism(batch_df),
            seen_df.withColumn("done", F.col(BATCH_COLUMN) != batch_id),
        )
        with cached(split_snapshots(new_df, array_path)) as messages:
            topic.publish(
                messages.filter(F.col("reason").isNull()).drop("reason"), batch_id
            )
            quarantine.append_packed(rejected(messages), batch_id)

    checkpoint = warehouse.checkpoint(f"split-{topic_name}")
    with using_settings(warehouse.spark, LARGE_ROW_SETTINGS):
        return Job(
            start_foreach_batch(snapshots, checkpoint, publish_batch, trigger_interval),
            topic.read,
        )


def start_relay(
    messages: DataFrame,
    warehouse: Warehouse,
    topic_name: str,
    trigger_interval: timedelta | None = None,
    publisher: str = "relay",
) -> Job:
    """Publish a message stream to a topic unchanged. Each `publisher` has its own checkpoint."""
    topic = warehouse.topic(topic_name)
    checkpoint = warehouse.checkpoint(f"{publisher}-{topic_name}")
    query = start_foreach_batch(
        messages, checkpoint, force_batch_evaluation(topic.publish), trigger_interval
    )
    return Job(query, topic.read)


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Keep one message per distinct non-null payload, storing only SHA-256 digests in state."""
    hashed_df = messages.filter(F.col("payload").isNotNull()).withColumn(
        "_digest", F.unhex(F.sha2("payload", 256))
    )
    return deduplicate_stream(hashed_df, "_digest").drop("_digest")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, regardless of how far apart duplicates arrive.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    pre_deduped_df = stream.mapInArrow(
        lambda batches: _deduplicate_within_batches(batches, key), stream.schema
    )
    return pre_deduped_df.dropDuplicates([key])


@portable
def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))
