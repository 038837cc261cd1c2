"""Append-only Parquet tables partitioned by UTC date, laid out as `obs_date=<date>/batch=<id>`."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from kerbside.functions.clock import utc_date
from kerbside.session import configure
from kerbside.sources.folders import Folder, rate_limited_reader

DATE_COLUMN = "obs_date"
BATCH_COLUMN = "batch"
# Batch ID prefix for partitions written by a rewrite.
COMPACTED_PREFIX = "packed-"
_PARTITION_FIELDS = [
    StructField(DATE_COLUMN, DateType()),
    StructField(BATCH_COLUMN, StringType()),
]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keep row groups small: a task has one open file per date, each buffering a row group on the heap.
_WRITE_OPTIONS = {"parquet.block.size": str(16 * 2**20)}


class BatchPartition(NamedTuple):
    """The partition for one date and batch. `day` is None for rows with a null timestamp."""

    day: date | None
    batch: str

    @property
    def is_packed(self) -> bool:
        """Whether this partition was written by a rewrite rather than an append."""
        return self.batch.startswith(COMPACTED_PREFIX)

    def __str__(self) -> str:
        return f"{_format_partition_folder(self.day)}/{BATCH_COLUMN}={self.batch}"


class DatePartitionedTable:
    """A date-partitioned table of observations, stored as plain Parquet.

    Providing a `schema` allows reading an empty table and skips Parquet schema merging.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        time: str = "ts",
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.schema = schema
        self.time = time

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append `df` idempotently. Return False if `batch_id` was already written."""
        return self._write(df.withColumn(DATE_COLUMN, utc_date(self.time)), batch_id)

    def append_packed(self, df: DataFrame, batch_id: str) -> bool:
        """Like `append`, but rebalance by date to write fewer files. Large dates are still split."""
        dated_df = df.withColumn(DATE_COLUMN, utc_date(self.time))
        return self._write(dated_df.hint("rebalance", DATE_COLUMN), batch_id)

    def _write(self, df: DataFrame, batch_id: str) -> bool:
        """Stage the batch in a hidden folder, then move each date partition into the table.

        The staging folder remains as a manifest of the dates written. A replay only finishes pending
        moves, so it neither exposes duplicate files to streams nor re-adds compacted rows.
        """

        def stage_batch(path: str) -> None:
            df.drop(BATCH_COLUMN).write.options(**_WRITE_OPTIONS).partitionBy(
                DATE_COLUMN
            ).parquet(path)
            staged = Folder(self.spark, path)
            staged.text_once("dates", lambda: " ".join(staged.names(f"{DATE_COLUMN}=")))

        batches_dir = self.folder / "_batches"
        is_new = batches_dir.write_once(batch_id, stage_batch)
        for day in (batches_dir / batch_id).names(f"{DATE_COLUMN}="):
            (batches_dir / f"{batch_id}/{day}").move_to(
                self.folder / f"{day}/{BATCH_COLUMN}={batch_id}"
            )
        return is_new

    def read(self, partitions: Iterable[BatchPartition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, including `obs_date` and `batch`."""
        return self._read([""] if partitions is None else map(str, partitions))

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the given dates without listing files in other date partitions."""
        return self._read(
            name
            for name in map(_format_partition_folder, days)
            if (self.folder / name).exists()
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder.create().path)
        if self.schema is None:
            reader = reader.option("mergeSchema", True)
        else:
            data_fields = [
                field
                for field in self.schema
                if field.name not in (DATE_COLUMN, BATCH_COLUMN)
            ]
            reader = reader.schema(StructType(data_fields + _PARTITION_FIELDS))
        return reader.parquet(*[f"{self.folder.path}/{folder}" for folder in folders])

    def stream(self) -> DataFrame:
        """Stream rows from existing and new files, even if the table is still empty."""
        data_schema = self.read().drop(DATE_COLUMN, BATCH_COLUMN).schema
        reader = rate_limited_reader(self.spark).schema(data_schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def days(self) -> list[date | None]:
        """List the table's partition dates."""
        return [
            _parse_partition_date(name) for name in self.folder.names(f"{DATE_COLUMN}=")
        ]

    def parts(self, batch_id: str | None = None) -> list[BatchPartition]:
        """List all partitions, or those in the manifest of `batch_id` that still exist."""
        if batch_id is None:
            return self.parts_of(self.days())
        names = (self.folder / f"_batches/{batch_id}/dates").text().split()
        written = (
            BatchPartition(_parse_partition_date(name), batch_id) for name in names
        )
        return [
            partition
            for partition in written
            if (self.folder / str(partition)).exists()
        ]

    def parts_of(self, days: Iterable[date | None]) -> list[BatchPartition]:
        """List the batch partitions for the given dates."""
        return [
            BatchPartition(day, name.removeprefix(f"{BATCH_COLUMN}="))
            for day in days
            for name in (self.folder / _format_partition_folder(day)).names(
                f"{BATCH_COLUMN}="
            )
        ]

    def is_empty(self) -> bool:
        """Return True if no rows have ever been written."""
        return not self.folder.names(f"{DATE_COLUMN}=")


class StagedRewrite:
    """A crash-safe replacement of table partitions.

    New rows are written to a staging folder. `approve` records which partitions they replace, and
    `publish` swaps the folders and is safe to retry. Nothing is deleted: replaced partitions are
    moved to `_replaced` and can be restored until the table's owner expires them.
    """

    def __init__(self, table: DatePartitionedTable, name: str | None = None):
        self.table = table
        self.name = name or COMPACTED_PREFIX + uuid.uuid4().hex[:12]
        self._folder = table.folder / "_rewrites" / self.name

    @classmethod
    def unfinished(cls, table: DatePartitionedTable) -> list[StagedRewrite]:
        """List the rewrites of `table` that were approved but not fully published."""
        rewrites = [cls(table, name) for name in (table.folder / "_rewrites").names()]
        return [
            rewrite for rewrite in rewrites if (rewrite._folder / "replaces").exists()
        ]

    def staging(self, target: str = "live") -> DatePartitionedTable:
        """Return the staging table for `target`, where `live` means the table being rewritten."""
        path = (self._folder / "staged" / target).path
        return DatePartitionedTable(
            self.table.spark, path, self.table.schema, self.table.time
        )

    def approve(self, replaced_partitions: Iterable[BatchPartition]) -> None:
        """Commit the rewrite by recording which partitions the staged rows replace."""
        self._folder.note_once("replaces", map(str, replaced_partitions))

    def publish(self, **other_targets: DatePartitionedTable) -> None:
        """Move replaced partitions to `_replaced` and staged ones into their target tables."""
        targets = {"live": self.table, **other_targets}
        staged_targets = (self._folder / "staged").names()
        if missing_targets := set(staged_targets) - set(targets):
            raise ValueError(
                f"rewrite {self.name} also needs the tables {sorted(missing_targets)}"
            )
        backup_dir = self.table.folder / "_replaced" / self.name
        for partition in DatePartitionedTable(
            self.table.spark, (self._folder / "replaces").path
        ).parts():
            if (partition_dir := self.table.folder / str(partition)).exists():
                partition_dir.move_to(backup_dir / str(partition))
        for target in staged_targets:
            staging = self.staging(target)
            for partition in staging.parts():
                (staging.folder / str(partition)).move_to(
                    targets[target].folder / str(partition)
                )
        self._folder.move_to(backup_dir / "_rewrite")


def _format_partition_folder(day: date | None) -> str:
    return f"{DATE_COLUMN}={day or _NULL_PARTITION}"


def _parse_partition_date(folder: str) -> date | None:
    value = folder.removeprefix(f"{DATE_COLUMN}=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
