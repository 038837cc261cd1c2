"""Folder operations for Hadoop-compatible file systems.

Like Structured Streaming checkpoints, these require a file system with atomic rename.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_BATCH_BYTES_PER_CORE = 64 * 2**20


def rate_limited_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that caps batch size so a backlog cannot overload the cluster.

    Each micro-batch is limited to `max_files` files or, by default, a fixed number of bytes per core.
    """
    # By default, Spark skips late-arriving files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_bytes)


class Folder:
    """A path on the cluster's file system. Use `folder / "name"` to get a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path, child._location = f"{self.path}/{name}", self._location.suffix(
            f"/{name}"
        )
        return child

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified path."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def exists(self) -> bool:
        """Return True if the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return True if the path is a file."""
        return self._files.isFile(self._location)

    def modified(self) -> datetime:
        """Return the modification time in UTC. For a folder, only its direct entries affect it."""
        millis = self._files.getFileStatus(self._location).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries that start with `prefix`."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string to avoid a Py4J call per entry.
        jvm_class = partial(getattr, self.spark._jvm)
        statuses = self._files.listStatus(self._location)
        paths = jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = jvm_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        basenames = (
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )
        return sorted(
            name
            for name in basenames
            if name.startswith(prefix) and name[0] not in "._"
        )

    def move_to(self, target: Folder) -> None:
        """Rename the folder. Raise OSError if the target exists or the rename fails."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Create the child `name` using `write_fn`. Return False if it already exists.

        Output goes to a hidden temporary path and is then renamed, so the write is atomic.
        """
        if (self / name).exists():
            return False
        staging = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging.path)
        staging.move_to(self / name)
        return True

    def note_once(self, name: str, entries: Iterable[str]) -> Folder:
        """Record `entries` as empty marker folders under `name`, unless `name` already exists."""

        def write_markers(path: str) -> None:
            markers_dir = Folder(self.spark, path).create()
            for entry in entries:
                (markers_dir / entry).create()

        self.write_once(name, write_markers)
        return self / name

    def text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def text_once(self, name: str, content_fn: Callable[[], str]) -> str:
        """Read the text file `name`, first creating it from `content_fn` if it does not exist."""

        def write_text(path: str) -> None:
            stream = self._files.create(Folder(self.spark, path)._location)
            try:
                stream.write(content_fn().encode())
            finally:
                stream.close()

        self.write_once(name, write_text)
        return (self / name).text()
