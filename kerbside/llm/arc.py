"""Parsing of legacy ARC archives (versions 1 and 2) into equivalent WARC records.

An ARC record starts with a header line whose last field is the length of the content in bytes.
The archive's first record declares the header format version. ARC has no record ids, types or
digests, so they are derived here deterministically.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import DataFrame

from kerbside.llm.archive_files import Record, parse_archives, read_up_to, split_http

# Old crawlers left spaces in URIs and content types, so the date field anchors the match.
_COMMON_HEADER_PATTERN = (
    rb"(?P<uri>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.*)"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
# Version 2 adds the result code, checksum, redirect location, offset and file name.
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_HEADER_PATTERN + _LENGTH_PATTERN),
    b"2": re.compile(
        _COMMON_HEADER_PATTERN + rb" \S+ \S+ \S+ \S+ \S+" + _LENGTH_PATTERN
    ),
}
_VERSION_PATTERN = re.compile(rb"(\d+) \S+ [^\n]*\nURL ")
_NULL_SENTINELS = {"", "-", "0.0.0.0", "no-type"}


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files (path, content) into records matching `archive_files.RECORD_SCHEMA`.

    The version block becomes a `warcinfo` record, an HTTP or DNS response a `response`, and anything
    else a `resource`. Payloads may be empty or of any length. Corrupt data never fails the job: it
    produces a row whose `fault` is `bad_header`, `bad_date`, `bad_length`, `unknown_version` or
    `bad_compression`, and parsing resumes where possible. Null and empty files produce no records,
    and a file that is listed twice produces duplicate records with the same ids.
    """
    return parse_archives(files, _parse_records)


def _parse_records(path: str, stream: BinaryIO) -> Iterator[Record]:
    version, is_resyncing, offset = b"1", False, 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        is_file_header = line.startswith(b"filedesc://")
        # A version block's header can be parsed as version 1, which is enough to locate its body.
        if not (
            header := _HEADER_PATTERNS[b"1" if is_file_header else version].fullmatch(
                line
            )
        ):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": start, "fault": "bad_header"}
            continue
        block = read_up_to(stream, int(header["length"]))
        is_resyncing, offset = False, offset + len(block)
        if version_match := is_file_header and _VERSION_PATTERN.match(block):
            if (version := version_match[1]) not in _HEADER_PATTERNS:
                yield {"offset": start, "fault": "unknown_version"}
                return
        elif len(block) < int(header["length"]) or stream.peek(1)[:1] not in (
            b"",
            b"\r",
            b"\n",
        ):
            is_resyncing = True
            yield {
                "offset": start,
                "fault": "bad_length",
                "target_uri": _decode_field(header["uri"]),
            }
            continue
        yield _to_warc_record(path, start, header, block, bool(version_match))


def _to_warc_record(
    path: str, offset: int, header: re.Match, block: bytes, is_warcinfo: bool
) -> Record:
    uri = _decode_field(header["uri"])
    timestamp = header["date"].ljust(14, b"0")
    try:
        date_parts = [
            int(timestamp[:4]),
            *(int(timestamp[i : i + 2]) for i in range(4, 14, 2)),
        ]
        date = datetime(*date_parts, tzinfo=timezone.utc)
    except ValueError:
        return {"offset": offset, "fault": "bad_date", "target_uri": uri}
    http_headers, payload = b"", block
    if is_warcinfo:
        record_type = "warcinfo"
        content_type = "text/plain"
        uri = None
    elif block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = "application/http; msgtype=response"
        http_headers, payload = split_http(block)
    else:
        record_type = "response" if header["uri"].startswith(b"dns:") else "resource"
        content_type = _decode_field(header["type"]) or "application/octet-stream"
    digest = hashlib.sha1(payload).hexdigest()
    record_key = (
        f"arc:{path.rpartition('/')[2]}#{offset} {timestamp.decode()} {uri} {digest}"
    )
    return {
        "offset": offset,
        "record_id": uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn,
        "record_type": record_type,
        "date": date,
        "target_uri": uri and uri.replace(" ", "%20"),
        "ip_address": _decode_field(header["ip"]),
        "content_type": content_type,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "http_headers": http_headers,
        "payload": payload,
    }


def _decode_field(field: bytes) -> str | None:
    text = field.decode(errors="backslashreplace")
    return None if text in _NULL_SENTINELS else text
