"""Read and write WARC 1.1 archives, and convert legacy ARC archives to WARC.

Records are rows with the schema `archive_files.RECORD_SCHEMA`. Each record is compressed
separately, as the standard recommends, so that readers can seek to any record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arc import read_arc
from kerbside.llm.archive_files import (
    RECORD_SCHEMA,
    Record,
    gzip_member,
    parse_archives,
    read_up_to,
    split_http,
    write_members,
)
from kerbside.llm.bloom import BloomFilter
from kerbside.llm.election import select_survivors
from kerbside.operators.frames import named_struct
from kerbside.session import broadcast_if_small, materialize, materialize_with_count

# The standard WARC profile URI for revisits based on an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SHA1 = re.compile(
    r"sha1:(?:(?P<base32>[A-Z2-7]{32})|(?P<hex>[0-9A-F]{40}))", re.I | re.A
)
# Maps the Base32 alphabet used in digests to the digits that `int(..., 32)` expects.
_BASE32 = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", b"0123456789abcdefghijklmnopqrstuv"
)
_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_ROWS_PER_BATCH = 256
_HEADER_FIELDS = [name for name in RECORD_SCHEMA.names if name != "payload"]


def convert_arc(
    files: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> None:
    """Convert ARC files (path, content) to WARC files in the new directory `path`.

    Payloads are deduplicated as described in `mark_revisits`. Each corrupt section of the input
    produces a `metadata` record with its location.
    """

    def reread(archives_df: DataFrame) -> DataFrame:
        join_condition = F.col("path").eqNullSafe(F.col("archive"))
        return read_arc(
            files.select("path", "content").join(archives_df, join_condition, "semi")
        )

    write_warc(
        mark_revisits(read_arc(files), min_revisit_bytes, precedence, reread), path
    )


def mark_revisits(
    records: DataFrame,
    min_bytes: int = 1000,
    precedence: Column | None = None,
    reread: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return all records, converting responses with duplicate payloads to `revisit` records.

    Among responses with identical payloads of at least `min_bytes`, the one with the highest
    `precedence` (by default the earliest) is kept as the original. Nulls rank lowest, ties are
    broken by record id, and only one of a set of duplicate rows stays a response. A revisit keeps
    its HTTP headers and digest, has an empty payload and references the original in `refers_to`.

    The first pass identifies revisits using every field except the payload. The second passes
    through, without a shuffle, the records that do not match a Bloom filter of the revisits. The
    rare false positives are read again, either from `records` or through `reread`, which takes a
    DataFrame with an `archive` column and returns only the records of those archives.
    """
    if precedence is None:
        precedence = -F.unix_micros("date")
    digest = F.col("payload_digest")
    is_eligible = (F.col("record_type") == "response") & (
        F.col("payload_bytes") >= min_bytes
    )
    fingerprint = named_struct(digest=digest, head=F.xxhash64(*_HEADER_FIELDS))
    key = F.when(is_eligible & digest.isNotNull(), fingerprint).alias("key")
    rank = named_struct(precedence=precedence, record_id=F.col("record_id")).alias(
        "rank"
    )
    headers_df, row_count = materialize_with_count(
        records.select(*_HEADER_FIELDS, key, rank).dropna(subset="key")
    )

    candidates_df, _ = BloomFilter.of_repeats(headers_df, digest).split(
        headers_df, digest
    )
    candidates_df = candidates_df.withColumn("group", digest)
    revisits_df = materialize(
        select_survivors(candidates_df, candidates_df.limit(0)).filter("not kept")
    )
    revisit_filter = BloomFilter.of(revisits_df, "key", row_count)
    unchanged_df_split_unused, unchanged_df = revisit_filter.split(
        records.select(*RECORD_SCHEMA.names, key), "key"
    )

    matched_df, unchanged_df_split_unused = revisit_filter.split(
        headers_df.select("archive", "key"), "key"
    )
    missing_df, row_count = materialize_with_count(
        matched_df.exceptAll(revisits_df.select("archive", "key"))
    )
    if row_count:
        reread_df = (
            reread(broadcast_if_small(missing_df.select("archive").distinct()))
            if reread
            else records
        )
        reread_df = reread_df.select(*RECORD_SCHEMA.names, key).join(
            broadcast_if_small(missing_df.select("key")), "key", "semi"
        )
        unchanged_df = unchanged_df.unionByName(reread_df.dropDuplicates(["key"]))
    revisit_cols = {
        "record_type": F.lit("revisit"),
        "refers_to": F.col("winner.record_id"),
        "payload": F.lit(b""),
        "payload_bytes": F.lit(0).cast("long"),
    }
    return unchanged_df.select(*RECORD_SCHEMA.names).union(
        revisits_df.withColumns(revisit_cols).select(*RECORD_SCHEMA.names)
    )


def write_warc(
    records: DataFrame, path: str, per_file: int = 20_000, level: int = 3
) -> None:
    """Write `.warc.gz` files of at most `per_file` records each to the new directory `path`.

    `level` is the gzip compression level. Null fields are omitted, and a null payload is written as
    empty. Mandatory fields default to a content-derived id, the type `resource` and the date
    1970-01-01. Line breaks in a field are percent-encoded. Empty input produces a directory with no
    records.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
                members = [gzip_member(_serialise_record(row), level) for row in rows]
                yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    members_df = records.select(*RECORD_SCHEMA.names).mapInArrow(
        compress_batches, "member binary"
    )
    write_members(members_df, path, ".warc.gz", per_file)


def read_warc(files: DataFrame) -> DataFrame:
    """Read records from WARC 1.0 or 1.1 files (path, content) and verify their SHA-1 digests.

    `payload_digest` is unprefixed hex. A revisit has its declared digest and an empty payload.
    Corrupt input produces a row whose `fault` is `bad_header`, `bad_length`, `bad_digest` or
    `bad_compression`, and parsing resumes where possible. Null and empty files yield no records.
    """
    return parse_archives(files, _iter_records)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record a revisit refers to, or null if none.

    `records` is scanned twice, so drop the payload column first unless it is needed.
    """
    originals_df = records.filter(F.col("record_type") != "revisit")
    originals_df = originals_df.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals_df = materialize(originals_df.dropDuplicates(["refers_to"]))
    df = records.drop("original")
    revisits_df = df.filter(F.col("refers_to").isNotNull())
    revisits_df = revisits_df.join(originals_df.hint("merge"), "refers_to", "left")
    non_revisits_df = df.filter(F.col("refers_to").isNull())
    return non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)


def _serialise_record(row: Record) -> bytes:
    if row["fault"]:
        error_details = "".join(
            f"{name}: {row[name]}\r\n" for name in ("fault", "archive", "offset")
        )
        row = dict.fromkeys(row) | {
            "record_type": "metadata",
            "target_uri": row["target_uri"],
            "content_type": "application/warc-fields",
            "payload": error_details.encode(),
        }
    block = (row["http_headers"] or b"") + (row["payload"] or b"")
    digest = hashlib.sha1(block).hexdigest()
    date = (row["date"] or _EPOCH).astimezone(timezone.utc).replace(tzinfo=None)
    if not (record_id := row["record_id"]):
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{row['target_uri']} {date} {digest}"
        ).urn
    fields = {
        "WARC-Type": row["record_type"] or "resource",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": f"{date.isoformat()}Z",
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip_address"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if row["record_type"] == "revisit" else None,
        "WARC-Block-Digest": _format_digest(digest),
        "WARC-Payload-Digest": row["payload_digest"]
        and _format_digest(row["payload_digest"]),
        "Content-Type": row["content_type"],
        "Content-Length": str(len(block)),
    }
    if fields["WARC-Type"] in ("warcinfo", "metadata"):
        del fields["WARC-Payload-Digest"]
    lines = [
        f"{name}: {_escape_newlines(text)}\r\n" for name, text in fields.items() if text
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _escape_newlines(text: str) -> str:
    return text.replace("\r", "%0D").replace("\n", "%0A")


def _format_digest(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _parse_digest(header_value: str | None) -> str | None:
    """Return a declared SHA-1 digest as lowercase hex, or None if it is not a valid SHA-1."""
    if not (match := _SHA1.fullmatch(header_value or "")):
        return None
    if match["hex"]:
        return match["hex"].lower()
    return f"{int(match['base32'].upper().encode().translate(_BASE32), 32):040x}"


def _iter_records(path: str, stream: BinaryIO) -> Iterator[Record]:
    needs_resync, offset = False, 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        fields: dict[str, str] = {}
        if line.startswith(b"WARC/1."):
            header_bytes = bytearray()
            while (line := stream.readline()).strip():
                header_bytes += line
            offset += len(header_bytes) + len(line)
            fields = _parse_headers(header_bytes.decode(errors="replace"))
        elif not line.strip():
            continue
        if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
            if not needs_resync:
                yield {"offset": start, "fault": "bad_header"}
            needs_resync = True
            continue
        block = read_up_to(stream, int(length))
        offset += len(block)
        needs_resync = len(block) < int(length) or stream.peek(1)[:1] not in (
            b"",
            b"\r",
            b"\n",
        )
        yield {"offset": start} | (
            {"fault": "bad_length"} if needs_resync else _parse_record(fields, block)
        )


def _parse_headers(header_text: str) -> dict[str, str]:
    if "\n " in header_text or "\n\t" in header_text:
        header_text = re.sub(r"\r?\n[ \t]+", " ", header_text)
    lines = [line.partition(":") for line in header_text.split("\n")]
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_record(fields: dict[str, str], block: bytes) -> Record:
    def get_uri(name: str) -> str | None:
        value = fields.get(name)
        return value[1:-1] if value and value[0] + value[-1] == "<>" else value

    record_type = fields.get("warc-type")
    content_type = fields.get("content-type")
    is_http = (content_type or "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    declared_digest = _parse_digest(fields.get("warc-payload-digest"))
    digest = (
        declared_digest
        if record_type == "revisit"
        else hashlib.sha1(payload).hexdigest()
    )
    block_digest = _parse_digest(fields.get("warc-block-digest"))
    digests_match = declared_digest in (None, digest) and block_digest in (
        None,
        hashlib.sha1(block).hexdigest(),
    )
    try:
        date = datetime.fromisoformat(fields.get("warc-date", ""))
    except ValueError:
        date = None
    return {
        "fault": None if digests_match else "bad_digest",
        "record_id": get_uri("warc-record-id"),
        "record_type": record_type,
        "date": date,
        "target_uri": get_uri("warc-target-uri"),
        "ip_address": fields.get("warc-ip-address"),
        "content_type": content_type,
        "refers_to": get_uri("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "http_headers": http_headers,
        "payload": payload,
    }
