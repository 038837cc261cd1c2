"""A directory-based catalog of Parquet tables, read by name or wildcard pattern."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.frames import union_with_label
from kerbside.session import configure
from kerbside.sources.folders import Folder, rate_limited_reader


class Catalog:
    """Catalog of tables under `root`, each a file or directory named `name` or `name.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Folder(spark, root)

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        parquet_path = self.root / f"{name}.parquet"
        return (
            parquet_path.path if parquet_path.exists() else f"{self.root.path}/{name}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Stream a table's existing and new files in rate-limited micro-batches."""
        reader = rate_limited_reader(self.spark, max_files).schema(self[name].schema)
        if Folder(self.spark, self.path(name)).is_file():
            # The streaming source only accepts a single file if partition discovery is disabled.
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(self.path(name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the table names that fully match `pattern`, where `*` is a wildcard."""
        name_regex = re.compile(".*".join(map(re.escape, pattern.split("*"))))
        table_names = {entry.removesuffix(".parquet") for entry in self.root.names()}
        return sorted(filter(name_regex.fullmatch, table_names))

    def family(self, pattern: str) -> DataFrame:
        """Union matching tables with a leading `table_name` column; missing columns are null."""
        if not (names := self.names(pattern)):
            raise FileNotFoundError(f"no table in {self.root.path} matches {pattern!r}")
        reader = self.spark.read.option("mergeSchema", True)
        tables = {name: reader.parquet(self.path(name)) for name in names}
        return union_with_label(tables, "table_name")
