"""Durable, file-backed message topics that any number of subscribers can read as streams."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbside.functions.clock import as_utc
from kerbside.session import configure
from kerbside.sources.folders import Folder, rate_limited_reader

# `seq` is the sequence number. Messages from a snapshot also carry its ID and their index, `pos`.
MESSAGE_SCHEMA = (
    "seq bigint, snapshot_id bigint, pos int, received_at timestamp, payload string"
)
_POSITION_BITS = 16


class Topic:
    """A named stream of raw payloads. Each subscriber tracks progress in its own checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)

    def publish(self, messages_df: DataFrame, batch_id: str) -> bool:
        """Publish `messages_df` atomically. Return False if `batch_id` was already published."""
        return self.folder.write_once(batch_id, messages_df.write.parquet)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._load(self.spark.read)

    def subscribe(
        self, since: datetime | None = None, max_files: int | None = None
    ) -> DataFrame:
        """Stream messages received at or after `since` in rate-limited micro-batches."""
        df = self._load(rate_limited_reader(self.spark, max_files))
        return df if since is None else df.filter(F.col("received_at") >= as_utc(since))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no topic at {self.folder.path}")
        return reader.schema(MESSAGE_SCHEMA).parquet(
            self.folder.path, recursiveFileLookup=True
        )


def message_seq(delivery_id: Column, pos: Column) -> Column:
    """Pack a delivery ID and a position into a 64-bit `seq`, ordered by ID and then position.

    Supports up to 65,536 messages per delivery. An ID too large to leave room for the position
    bits, such as a hash, is hashed to fit and loses its ordering.
    """
    is_in_range = F.shiftright(delivery_id, 63 - _POSITION_BITS).isin(0, -1)
    high_bits = F.when(is_in_range, delivery_id).otherwise(F.xxhash64(delivery_id))
    return F.shiftleft(high_bits, _POSITION_BITS).bitwiseXOR(
        F.coalesce(pos, F.lit(0)).cast("long")
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages. Assumes the topic is keyed by entity."""
    return kafka_df.select(
        message_seq(F.col("offset"), F.col("partition")).alias("seq"),
        F.col("partition").alias("pos"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(messages_df: DataFrame, key_path: str = "id") -> DataFrame:
    """Convert messages for Spark's Kafka sink, keyed by entity to preserve per-entity ordering."""
    return messages_df.select(
        F.get_json_object("payload", f"$.{key_path}").alias("key"),
        F.col("payload").alias("value"),
    )
