"""Incrementally updated time interval tables whose merge cost does not grow with history."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.latest import latest_n_per_group
from kerbside.sources.dated import DATE_COLUMN, DatePartitionedTable, StagedRewrite


class IntervalTable:
    """One row per key, partitioned by the UTC date of `end`. Open intervals have a null date.

    New rows only update open or recently closed intervals, so a merge appends to those few dates
    without reading or writing older ones. A date is compacted into a single batch partition once
    it has `fold_every` of them. Batch IDs must increase with each merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        end: str,
        fold_every: int = 24,
    ):
        self.columns = schema.names
        self.key = list(key)
        self.fold_every = fold_every
        changelog_schema = (
            StructType(schema.fields.copy())
            .add("_present", "boolean")
            .add("_merge", "string")
        )
        self.changes = DatePartitionedTable(spark, path, changelog_schema, end)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._current(self.changes.read()).select(*self.columns)

    def reopen(self, min_end_date: date) -> DataFrame:
        """Read intervals that are open or end on or after `min_end_date`.

        Intended for the job that updates them. Any interrupted compaction is completed first.
        """
        for interrupted in StagedRewrite.unfinished(self.changes):
            interrupted.publish()
        days = [
            day for day in self.changes.days() if day is None or day >= min_end_date
        ]
        return self._current(self.changes.read_days(days)).select(*self.columns)

    def merge(self, upserts: DataFrame, batch_id: str, deletes: DataFrame) -> None:
        """Delete the stored rows in `deletes`, then apply `upserts`. Idempotent per `batch_id`."""
        upserts_df, tombstones_df = (
            df.select(
                *self.columns,
                F.lit(is_present).alias("_present"),
                F.lit(batch_id).alias("_merge"),
            )
            for df, is_present in ((upserts, True), (deletes, False))
        )
        cast_cols = [
            F.col(field.name).cast(field.dataType) for field in self.changes.schema
        ]
        self.changes.append_packed(
            upserts_df.unionByName(tombstones_df).select(*cast_cols), batch_id
        )
        affected_partitions = self.changes.parts_of(
            {p.day for p in self.changes.parts(batch_id)}
        )
        counts_by_day = Counter(p.day for p in affected_partitions)
        if to_compact := [
            p for p in affected_partitions if counts_by_day[p.day] >= self.fold_every
        ]:
            rewrite = StagedRewrite(self.changes)
            rewrite.staging().append_packed(
                self._current(self.changes.read(to_compact)), rewrite.name
            )
            rewrite.approve(to_compact)
            rewrite.publish()

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return latest_n_per_group(
            changes_df, [DATE_COLUMN, *self.key], order=["_merge", "_present"]
        ).filter("_present")
