"""Directory layout for job tables, topics and checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.session import configure, new_workspace
from kerbside.sources.catalog import Catalog
from kerbside.sources.dated import BATCH_COLUMN, DATE_COLUMN, DatePartitionedTable
from kerbside.sources.folders import Folder
from kerbside.sources.followers import TableConsumer
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.logs import RecordLog, WriteAudit
from kerbside.sources.stretches import IntervalTable
from kerbside.sources.topics import MESSAGE_SCHEMA, Topic


class Warehouse:
    """Storage for one deployment. A job restarted with the same `root` resumes where it stopped.

    If `root` is omitted, a new, empty warehouse is created in the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = new_workspace(spark) if root is None else str(root).rstrip("/")

    def catalog(self) -> Catalog:
        """Return the catalog of observation tables used by dashboards and reports."""
        return Catalog(self.spark, f"{self.root}/tables")

    def table(
        self, name: str, schema: StructType | None = None, time: str = "ts"
    ) -> DatePartitionedTable:
        """Return an append-only observation table."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/tables/{name}", schema, time
        )

    def archive(
        self, name: str, schema: StructType | None = None
    ) -> DatePartitionedTable:
        """Return the archive of rows that compaction has moved out of a table."""
        return DatePartitionedTable(self.spark, f"{self.root}/archive/{name}", schema)

    def quarantine(self, name: str) -> DatePartitionedTable:
        """Return the table of rejected messages, stored unchanged with their rejection reasons."""
        schema = StructType.fromDDL(
            f"{MESSAGE_SCHEMA}, reason string, reason_detail string"
        )
        return DatePartitionedTable(
            self.spark, f"{self.root}/quarantine/{name}", schema, "received_at"
        )

    def state(self, name: str, key_cols: Sequence[str]) -> KeyedTable:
        """Return a state table that is upserted by key."""
        return KeyedTable(self.spark, f"{self.root}/state/{name}", key_cols)

    def stretches(
        self, name: str, schema: str, key_cols: Sequence[str], end_col: str
    ) -> IntervalTable:
        """Return an interval table that is upserted by key and grows with the history."""
        path = f"{self.root}/state/{name}"
        return IntervalTable(
            self.spark, path, StructType.fromDDL(schema), key_cols, end_col
        )

    def register(
        self, name: str, schema: StructType, time: str
    ) -> DatePartitionedTable:
        """Return an append-only state table in which a job tracks the input it has seen."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/state/{name}", schema, time
        )

    def topic(self, name: str) -> Topic:
        """Return a topic of raw messages, which can be subscribed to while still empty."""
        return Topic(
            self.spark, Folder(self.spark, f"{self.root}/topics/{name}").create().path
        )

    def log(self, name: str) -> RecordLog:
        """Return the human-readable log of the records a job has stored."""
        return RecordLog(self.spark, f"{self.root}/logs/{name}")

    def audit(self, name: str) -> WriteAudit:
        """Return the audit log of all writes to a table."""
        return WriteAudit(self.spark, f"{self.root}/audits/{name}")

    def output(self, name: str) -> Folder:
        """Return a new timestamped folder for a model, export or report, keeping older versions."""
        version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Folder(self.spark, f"{self.root}/outputs/{name}/{version}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a report as Parquet and return the stored rows."""
        path = self.output(name).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def follow(self, catalog: Catalog, name: str, job_name: str) -> DataFrame:
        """Stream a table's contents as of the job's first run, followed by later appends.

        `job_name` identifies the checkpoint the stream will use. Compaction preserves appends not
        yet committed to that checkpoint, and the job skips data compacted from committed appends.
        """
        stream = catalog.stream(name)
        if not {DATE_COLUMN, BATCH_COLUMN} <= set(stream.columns):
            return stream
        table = DatePartitionedTable(self.spark, catalog.path(name))
        consumer = TableConsumer.register(table, self.checkpoint(job_name))
        return stream.filter(consumer.is_news()).drop(DATE_COLUMN, BATCH_COLUMN)
