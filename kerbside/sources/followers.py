"""Track a table's streaming consumers so maintenance jobs can skip unread partitions."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.frames import union_all
from kerbside.sources.dated import (
    BATCH_COLUMN,
    DATE_COLUMN,
    COMPACTED_PREFIX,
    DatePartitionedTable,
    BatchPartition,
)
from kerbside.sources.folders import Folder


@dataclass(frozen=True)
class TableConsumer:
    """A stream reading `table`, identified by its checkpoint. Delete the checkpoint to deregister.

    It reads every append, but only the compacted partitions that existed on its first run.
    """

    table: DatePartitionedTable
    checkpoint: Folder

    @classmethod
    def register(cls, table: DatePartitionedTable, checkpoint: str) -> TableConsumer:
        """Idempotently register a stream so the table's maintenance jobs can find it."""
        consumer = cls(table, Folder(table.spark, checkpoint).create().qualified())
        checkpoint_path = consumer.checkpoint.path
        (table.folder / "_followers").text_once(
            _hash_path(checkpoint_path), lambda: checkpoint_path
        )
        consumer.inherited()
        return consumer

    @classmethod
    def of(cls, table: DatePartitionedTable) -> list[TableConsumer]:
        """List the table's registered consumers whose checkpoints still exist."""
        registry = table.folder / "_followers"
        checkpoints = [
            Folder(table.spark, (registry / name).text()) for name in registry.names()
        ]
        return [
            cls(table, checkpoint) for checkpoint in checkpoints if checkpoint.exists()
        ]

    def inherited(self) -> set[str]:
        """Return the IDs of the compacted batches that existed on the stream's first run."""

        def serialize_compacted_batch_ids() -> str:
            return " ".join(
                {
                    partition.batch
                    for partition in self.table.parts()
                    if partition.is_packed
                }
            )

        table_id = _hash_path(self.table.folder.qualified().path)
        return set(
            (self.checkpoint / "inherited")
            .text_once(table_id, serialize_compacted_batch_ids)
            .split()
        )

    def is_news(self) -> Column:
        """Return a predicate matching the rows this consumer must process."""
        return ~F.col(BATCH_COLUMN).startswith(COMPACTED_PREFIX) | F.col(
            BATCH_COLUMN
        ).isin(*self.inherited())

    def unread(self, partitions: Sequence[BatchPartition]) -> set[BatchPartition]:
        """Return the `partitions` this consumer must process but has not fully committed."""
        initial_batch_ids = self.inherited()
        required = {
            str(p): p
            for p in partitions
            if not p.is_packed or p.batch in initial_batch_ids
        }
        if not required or not (committed_dfs := self._committed_files()):
            return set(required.values())
        folders = [f"{self.table.folder.path}/{name}" for name in required]
        files_df = (
            self.table.spark.read.format("binaryFile")
            .load(folders)
            .select(_relative_file_path())
        )
        uncommitted_df = files_df.join(union_all(committed_dfs), "file", "left_anti")
        names = (
            uncommitted_df.select(F.substring_index("file", "/", 2))
            .distinct()
            .collect()
        )
        return {required[name] for (name,) in names}

    def _committed_files(self) -> list[DataFrame]:
        """Return one DataFrame per file source, listing files up to the last committed offset."""
        commits = [
            int(name)
            for name in (self.checkpoint / "commits").names()
            if name.isdigit()
        ]
        if not commits:
            return []
        # Spark's offset log has a version line, a metadata line, then one offset per source.
        offsets = (self.checkpoint / f"offsets/{max(commits)}").text().splitlines()[2:]
        reader = self.table.spark.read.schema("path string, batchId long")
        return [
            reader.json(f"{self.checkpoint.path}/sources/{source_id}")
            .filter(F.col("batchId") <= json.loads(offset)["logOffset"])
            .select(_relative_file_path())
            for source_id, offset in enumerate(offsets)
            if "logOffset" in offset
        ]


def _relative_file_path() -> Column:
    return F.regexp_extract(
        "path", f"{DATE_COLUMN}=[^/]+/{BATCH_COLUMN}=[^/]+/[^/]+$", 0
    ).alias("file")


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:16]
