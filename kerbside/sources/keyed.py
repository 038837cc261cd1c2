"""Versioned Parquet tables that support upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.frames import union_all
from kerbside.operators.latest import latest_n_per_group
from kerbside.session import configure
from kerbside.sources.folders import Folder


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a full copy plus deltas.

    Each merge writes a delta, and every `fold_every` merges the table is compacted into a new full
    copy. Versions are immutable and written atomically, so the table is always readable and merges
    are idempotent. Versions older than the latest full copy are no longer read.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], fold_every: int = 24
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.fold_every = fold_every

    def exists(self) -> bool:
        """Return True if at least one batch has been merged."""
        return bool(self.folder.names())

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        if not (versions := _versions_since_full_copy(self.folder.names())):
            raise FileNotFoundError(f"nothing has been merged into {self.folder.path}")
        base_path, *delta_paths = (
            f"{self.folder.path}/{version}" for version in versions
        )
        base_df = self.spark.read.parquet(base_path)
        return (
            self._apply(base_df, self.spark.read.parquet(*delta_paths))
            if delta_paths
            else base_df
        )

    def merge(
        self, upserts: DataFrame, batch_id: str, deletes: DataFrame | None = None
    ) -> bool:
        """Delete the keys in `deletes`, then apply `upserts`, which must have unique keys.

        Return False without writing if `batch_id` was already merged.
        """
        versions = self.folder.names()
        if any(version.split("-", 2)[2] == batch_id for version in versions):
            return False
        next_version = int(versions[-1].split("-")[0]) + 1 if versions else 0
        output_df, kind = upserts, "full"
        if versions:
            changes_df = upserts.withColumn("_present", F.lit(True))
            if deletes is not None:
                tombstones_df = deletes.select(
                    *self.key, F.lit(False).alias("_present")
                )
                changes_df = union_all([changes_df, tombstones_df])
            changes_df = changes_df.withColumn("_change", F.lit(next_version))
            if len(_versions_since_full_copy(versions)) < self.fold_every:
                output_df, kind = changes_df, "changes"
            else:
                output_df = self._apply(self.read(), changes_df)
        return self.folder.write_once(
            f"{next_version:010d}-{kind}-{batch_id}", output_df.write.parquet
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = latest_n_per_group(
            changes_df, self.key, order=["_change", "_present"]
        )
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return (
            latest_df.filter("_present")
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )


def _versions_since_full_copy(versions: list[str]) -> list[str]:
    """Return the latest full copy followed by all later deltas."""
    full_indices = [
        i for i, version in enumerate(versions) if version.split("-")[1] == "full"
    ]
    return versions[full_indices[-1] :] if full_indices else []
