"""Logs of a job's writes: one JSON line per record and one audit row per batch and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.clock import utc_date
from kerbside.sources.documents import write_documents
from kerbside.sources.folders import Folder

_AUDIT_SCHEMA = (
    "batch string, obs_date date, row_count long, first_ts timestamp, last_ts timestamp"
)


class RecordLog:
    """A JSON Lines record log for people and tools that do not read Parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` to the log, unless `batch_id` was already logged."""
        self.folder.write_once(
            batch_id, lambda path: write_documents(df, path, compress=False)
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read all logged records."""
        reader = self.folder.spark.read.schema(schema)
        return reader.json(self.folder.create().path, recursiveFileLookup=True)


class WriteAudit:
    """An audit log of each write's row count and timestamp range, per UTC date of `ts`."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Record audit statistics for `df`, unless `batch_id` was already audited."""
        stats_df = df.groupBy(
            F.lit(batch_id).alias("batch"), utc_date("ts").alias("obs_date")
        ).agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        self.folder.write_once(batch_id, stats_df.write.parquet)

    def read(self) -> DataFrame:
        """Read the audit log, with one row per batch and date."""
        reader = self.folder.spark.read.schema(_AUDIT_SCHEMA)
        return reader.parquet(self.folder.create().path, recursiveFileLookup=True)

    def reconcile(self, table_df: DataFrame) -> DataFrame:
        """Return the audited `rows_written` and the actual `rows_found` in `table_df` per date."""
        actual_counts_df = table_df.groupBy("obs_date").agg(
            F.count("*").alias("rows_found")
        )
        combined_df = (
            self.read()
            .unionByName(actual_counts_df, allowMissingColumns=True)
            .fillna(0)
        )
        return combined_df.groupBy("obs_date").agg(
            F.sum("row_count").alias("rows_written"),
            F.sum("rows_found").alias("rows_found"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
