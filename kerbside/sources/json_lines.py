"""Ingest raw JSON Lines messages, assigning each a sequence number and an ingestion time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.session import configure, broadcast_if_small
from kerbside.sources.folders import rate_limited_reader

# Each batch's sequence numbers are offset by its batch number times this value.
_LINES_PER_BATCH = 2**36


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream non-blank lines from existing and new files in `folder`.

    `received_at` is the checkpointed batch timestamp, so it is unchanged on replay.
    """
    reader = rate_limited_reader(configure(spark))
    sort_fields = ("file_modification_time", "file_path", "file_block_start")
    lines_df = reader.text(folder, recursiveFileLookup=True).select(
        F.struct(*[f"_metadata.{name}" for name in sort_fields]).alias("split"),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("payload"),
    )
    return lines_df.filter(F.trim("payload") != "")


def assign_line_sequence(lines_df: DataFrame, batch_number: int) -> DataFrame:
    """Assign `seq` to a `scan_lines` batch, ordered by file modification time, path and line.

    A line's number is its position in its file split plus the row counts of all earlier splits.
    This is stable however a replay partitions the files, and only the per-split counts are shuffled.
    """
    lines_df = lines_df.withColumn("address", F.monotonically_increasing_id())
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("size"), F.max("address").alias("last")
    )
    running_count = F.sum("size").over(Window.orderBy("split"))
    offsets_df = broadcast_if_small(
        splits_df.select("split", (running_count - F.col("last")).alias("offset"))
    )
    seq = F.col("address") + F.col("offset") + batch_number * _LINES_PER_BATCH
    return lines_df.join(offsets_df, "split").select(
        seq.alias("seq"), "received_at", "payload"
    )
