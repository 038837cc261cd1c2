"""Record schema and file I/O shared by the ARC and WARC formats.

Each task loads a whole archive file and decompresses it as a stream, so executors need enough
memory for the largest file. All I/O goes through Spark, so any file system it supports works, and
failed or retried tasks leave no partial or duplicate output.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.sources.folders import Folder

Record = dict[str, Any]

# `offset` is in decompressed bytes. A row with a non-null `fault` marks an unreadable section.
RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("fault", pa.string()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("date", pa.timestamp("us", "UTC")),
        ("target_uri", pa.string()),
        ("ip_address", pa.string()),
        ("content_type", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("http_headers", pa.binary()),
        ("payload", pa.binary()),
    ]
)

_BATCH_BYTES = 2**21
_RECORD_OVERHEAD = 1024
_INFLATE_BYTES = 2**13
_BLANK_LINE = re.compile(rb"\n\r?\n")
_NOT_PADDING = re.compile(rb"[^\0]")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path`, which may be a directory or a glob, as (path, content) rows."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_archives(
    files_df: DataFrame, parse: Callable[[str, BinaryIO], Iterable[Record]]
) -> DataFrame:
    """Parse each plain or gzipped file with `parse` and return one row per record."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _safe_parse(parse, path or "", content.as_buffer()):
                    rows.append({"archive": path, **record})
                    buffered_bytes += _RECORD_OVERHEAD + len(
                        record.get("payload") or b""
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files_df = files_df.select("path", "content").where(F.col("content").isNotNull())
    return files_df.mapInArrow(parse_batches, from_arrow_schema(RECORD_SCHEMA))


def _safe_parse(parse: Callable, path: str, content: pa.Buffer) -> Iterator[Record]:
    data = memoryview(content)
    raw = (
        _MultiMemberGzipReader(data)
        if bytes(data[:2]) == b"\x1f\x8b"
        else pa.BufferReader(content)
    )
    try:
        yield from parse(path, io.BufferedReader(raw, 2**16))
    except (EOFError, zlib.error):
        yield {"fault": "bad_compression"}


class _MultiMemberGzipReader(io.RawIOBase):
    """Read concatenated gzip members as one stream, skipping zero padding between them.

    Unlike `gzip.GzipFile`, this delegates header parsing and checksums to zlib, which matters when
    every record is its own member. Corruption raises only after all earlier members have been read.
    """

    def __init__(self, stored: memoryview):
        self._rest = stored
        self._member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._member.eof:
                if not (match := _NOT_PADDING.search(self._rest)):
                    return 0
                self._rest, self._member = self._rest[
                    match.start() :
                ], zlib.decompressobj(31)
            decompressor = self._member
            chunk = self._rest[:_INFLATE_BYTES]
            data = decompressor.decompress(chunk, len(buffer))
            unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._rest = self._rest[len(chunk) - len(unread) :]
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not chunk and not decompressor.eof:
                raise EOFError("the file ends inside a gzip member")


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid over-allocating if the file is shorter."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the final blank line, and its payload."""
    header_end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    return block[:header_end], block[header_end:]


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress `data` as a gzip member ending in a zero byte, as `write_members` requires.

    A member ends with its uncompressed length, so the last byte is already zero below 16 MiB.
    If it is nonzero, an empty member is appended.
    """
    member = zlib.compress(data, level, wbits=31)
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=31)


def write_members(
    members_df: DataFrame, path: str, suffix: str, max_per_file: int
) -> None:
    """Write a column of `gzip_member` values to a new directory, up to `max_per_file` per file.

    Spark's text writer copies bytes unchanged but appends a separator to every row, so each
    member's trailing zero byte is stripped and written back as the line separator.
    """
    member = members_df[0]
    trimmed = F.substring(member, 1, F.octet_length(member) - 1).cast("string")
    members_df.select(trimmed).write.option("maxRecordsPerFile", max_per_file).text(
        path, lineSep="\0"
    )
    folder = Folder(members_df.sparkSession, path)
    for name in folder.names("part-"):
        (folder / name).move_to(folder / (name.removesuffix(".txt") + suffix))
