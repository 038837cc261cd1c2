"""Tests for ARC parsing, conversion and WARC round trips, using synthetic archives."""

import gzip
import hashlib
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm.arc import read_arc
from kerbside.llm.archive_files import RECORD_SCHEMA, read_archive_files, gzip_member
from kerbside.llm.warc import (
    convert_arc,
    mark_revisits,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.compare import assert_same_rows, collect_records, utc
from tests.llm.corpus import get_physical_plan

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
BINARY_BODY = (
    random.Random(1).randbytes(3000)
    + b"\nhttp://a.example/ 1.1.1.1 20000101000000 a/b 3\n\0"
)
CONTENT_COLUMNS = [
    name for name in RECORD_SCHEMA.names if name not in ("archive", "offset")
]


def make_arc_record(
    version, url, block, date="19961104142103", kind="text/html", length=None
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    header = f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block) if length is None else length}\n"
    return header.encode() + block + b"\n"


def make_arc_header(version) -> bytes:
    version_block = (
        f"{version} 0 Example Crawler\nURL IP-address Archive-date and more\n".encode()
    )
    return make_arc_record(
        version, "filedesc://old.arc", version_block, kind="text/plain"
    )


def create_archives_df(spark, *contents):
    rows = [(f"archive-{n}.arc", content, "own") for n, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary, payload string")


def collect_sorted_records(df) -> list[dict]:
    return sorted(
        collect_records(df),
        key=lambda x: (x["archive"], x["offset"] is None, x["offset"]),
    )


def make_crawl_records(version) -> list[bytes]:
    return [
        make_arc_header(version),
        make_arc_record(
            version,
            "http://example.org/a b",
            HTTP_HEADER + BINARY_BODY,
            kind="text/html; charset=latin-1",
        ),
        make_arc_record(
            version,
            "dns:example.org",
            b"example.org. 60 IN A 192.0.2.7",
            kind="text/dns",
        ),
        make_arc_record(
            version, "ftp://example.org/empty", b"", "199611041421", kind="no-type"
        ),
    ]


def test_plain_v1_and_gzipped_v2_parse_to_equivalent_records(spark):
    archives_df = create_archives_df(
        spark,
        b"".join(make_crawl_records(1)),
        b"".join(map(gzip.compress, make_crawl_records(2))),
        None,
        b"",
    )
    actual = collect_sorted_records(read_arc(archives_df))
    assert [(x["record_type"], x["target_uri"], x["content_type"]) for x in actual] == [
        ("warcinfo", None, "text/plain"),
        ("response", "http://example.org/a%20b", "application/http; msgtype=response"),
        ("response", "dns:example.org", "text/dns"),
        ("resource", "ftp://example.org/empty", "application/octet-stream"),
    ] * 2
    for page in actual[1::4]:
        assert (page["http_headers"], page["payload"]) == (HTTP_HEADER, BINARY_BODY)
        assert page["payload_digest"] == hashlib.sha1(BINARY_BODY).hexdigest()
        assert (page["date"], page["ip_address"]) == (
            utc("1996-11-04 14:21:03"),
            "192.0.2.7",
        )
    assert len({row["record_id"] for row in actual}) == 8
    assert collect_sorted_records(read_arc(archives_df.repartition(3))) == actual


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid_record = make_arc_record(1, "http://example.org/good", HTTP_HEADER + b"fine")
    corrupt_archives = [
        make_arc_header(1) + b"no header\nnor this\n" + valid_record,
        make_arc_header(1)
        + make_arc_record(1, "http://example.org/", HTTP_HEADER + b"a\nb", length=7)
        + valid_record,
        make_arc_header(1)
        + make_arc_record(1, "http://example.org/", b"x", date="19961399000000")
        + valid_record,
        make_arc_header(1)
        + valid_record
        + make_arc_record(1, "http://example.org/", b"cut", length=10**17),
        make_arc_header(3) + valid_record,
        gzip.compress(make_arc_header(1)) + gzip.compress(valid_record)[:-30],
    ]
    actual = collect_sorted_records(
        read_arc(create_archives_df(spark, *corrupt_archives))
    )
    assert " ".join(row["fault"] or row["record_type"] for row in actual) == (
        "warcinfo bad_header response warcinfo bad_length response warcinfo bad_date response "
        "warcinfo response bad_length unknown_version warcinfo bad_compression"
    )


def test_reads_arbitrarily_split_padded_and_empty_gzip_members(spark):
    large_record = make_arc_record(
        1, "http://example.org/large", HTTP_HEADER + random.Random(2).randbytes(200_000)
    )
    plain = (
        b"".join(make_crawl_records(1))
        + large_record
        + make_arc_record(1, "http://example.org/0", HTTP_HEADER + bytes(2**20))
    )
    members = [
        gzip.compress(plain[offset : offset + 777])
        for offset in range(0, len(plain), 777)
    ]
    padded = (gzip.compress(b"") + bytes(3)).join(members) + bytes(9000)
    actual = collect_sorted_records(
        read_arc(
            create_archives_df(
                spark, plain, gzip.compress(plain), b"".join(members), padded
            )
        )
    )
    actual = [(row["offset"], row["fault"], row["payload"]) for row in actual]
    assert actual == actual[:6] * 4 and not any(fault for _, fault, _ in actual)


def test_preserves_members_before_bad_checksum_or_trailing_garbage(spark):
    header, page = (gzip.compress(record) for record in make_crawl_records(1)[:2])
    corrupt_page = page[:-8] + bytes([page[-8] ^ 1]) + page[-7:]
    actual = collect_sorted_records(
        read_arc(
            create_archives_df(
                spark, header + page + corrupt_page, header + page + b"junk"
            )
        )
    )
    outcomes = [row["fault"] or row["record_type"] for row in actual]
    assert outcomes == ["warcinfo", "response", "bad_compression"] * 2


def test_warc_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    large_record = make_arc_record(
        1, "http://example.org/huge", HTTP_HEADER + b"long " * 3_500_000
    )
    original_df = read_arc(
        create_archives_df(
            spark,
            b"".join(make_crawl_records(1)) + large_record,
            b"".join(make_crawl_records(2)),
        )
    )
    write_warc(original_df, f"{tmp_path}/out", per_file=3)
    warc_df = read_warc(read_archive_files(spark, f"{tmp_path}/out"))
    assert_same_rows(warc_df, collect_records(original_df.select(CONTENT_COLUMNS)))
    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    members = [member for member in members if member]
    assert len(members) == 9
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert (
        sum(b"Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n" in m for m in members)
        == 2
    )


def test_large_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    captures = [
        make_arc_record(
            1,
            f"http://example.org/{size}/{year}",
            HTTP_HEADER + b"x" * size,
            f"{year}0101000000",
        )
        for size in (999, 1000)
        for year in (2003, 2001, 2002)
    ]
    convert_arc(
        create_archives_df(
            spark, make_arc_header(1) + b"".join(captures) + b"damage\n"
        ),
        f"{tmp_path}/out",
    )
    warc_df = read_warc(read_archive_files(spark, f"{tmp_path}/out"))
    actual = collect_records(resolve_revisits(warc_df, "target_uri", "payload"))
    expected_types = ["metadata", *["response"] * 4, *["revisit"] * 2, "warcinfo"]
    assert sorted(row["record_type"] for row in actual) == expected_types
    for row in (row for row in actual if row["record_type"] == "revisit"):
        assert (row["http_headers"], row["payload"], row["fault"]) == (
            HTTP_HEADER,
            b"",
            None,
        )
        assert row["original"]["target_uri"] == "http://example.org/1000/2001"
        assert (
            row["payload_digest"]
            == hashlib.sha1(row["original"]["payload"]).hexdigest()
        )


def make_archives_with_duplicates() -> list[bytes]:
    """Build 12 archives of 40 pages; a third share one payload and the rest are duplicate pairs."""

    def make_page(page_id: int) -> bytes:
        payload = b"%04d" % (page_id // 3 if page_id % 3 else 9999) * 250
        return make_arc_record(
            1,
            f"http://example.org/{page_id}",
            HTTP_HEADER + payload,
            f"{2000 + page_id}0101",
        )

    return [
        make_arc_header(1) + b"".join(map(make_page, range(n, 480, 12)))
        for n in range(12)
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_deduplicates_payloads_regardless_of_bloom_filter_saturation(
    spark, tmp_path, request, crowded
):
    if crowded:
        request.getfixturevalue("saturated_filters")
    archives_df = create_archives_df(spark, *make_archives_with_duplicates()).replace(
        "archive-1.arc", None
    )
    convert_arc(
        archives_df.union(archives_df.filter("path = 'archive-0.arc'")),
        f"{tmp_path}/out",
    )
    warc_df = read_warc(read_archive_files(spark, f"{tmp_path}/out")).filter(
        "record_type != 'warcinfo'"
    )
    expected = []
    for page_id in [*range(480), *range(0, 480, 12)]:
        original_id = page_id // 3 * 3 + 1 if page_id % 3 else 0
        original = {"target_uri": f"http://example.org/{original_id}"}
        is_original = page_id == original_id and len(expected) < 480
        expected.append(
            (
                f"http://example.org/{page_id}",
                1000 * is_original,
                None if is_original else original,
            )
        )
    actual = collect_records(resolve_revisits(warc_df, "target_uri"))
    actual = [
        (row["target_uri"], len(row["payload"]), row["original"]) for row in actual
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rereads_only_archives_with_deferred_responses(spark):
    pages_df = read_arc(create_archives_df(spark, *make_archives_with_duplicates()))
    requested_archives = []

    def reread(archives_df):
        requested_archives.extend(row.archive for row in archives_df.collect())
        return pages_df

    assert "hashpartitioning" not in get_physical_plan(
        mark_revisits(pages_df, reread=reread)
    )
    assert requested_archives == []
    duplicated_df = pages_df.union(pages_df.filter("archive = 'archive-4.arc'"))
    assert (
        mark_revisits(duplicated_df, reread=reread)
        .filter("record_type = 'response'")
        .count()
        == 161
    )
    assert requested_archives == ["archive-4.arc"]


def test_handles_duplicate_records_null_fields_and_column_name_collisions(
    spark, tmp_path, saturated_filters
):
    pages_df = read_arc(create_archives_df(spark, b"".join(make_crawl_records(1)[1:])))
    null_fields_df = spark.createDataFrame(
        pa.Table.from_pylist([{}, {"target_uri": "a\r\nb"}], RECORD_SCHEMA)
    )
    extra_columns = {
        name: F.lit("own") for name in ("row", "group", "rank", "kept", "member")
    }
    write_warc(
        mark_revisits(
            pages_df.union(pages_df).union(null_fields_df).withColumns(extra_columns)
        ),
        f"{tmp_path}/out",
    )
    actual = collect_records(read_warc(read_archive_files(spark, f"{tmp_path}/out")))
    expected_types = [*["resource"] * 4, *["response"] * 3, "revisit"]
    assert sorted(row["record_type"] for row in actual) == expected_types
    assert all(row["record_id"] and row["date"] and not row["fault"] for row in actual)
    assert "a%0D%0Ab" in {row["target_uri"] for row in actual}


def test_reads_third_party_and_corrupt_warc_records(spark):
    def make_warc_record(digest: str, length: int | str = 4) -> bytes:
        head = (
            "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <urn:example>\r\n"
        )
        tail = f"WARC-Payload-Digest: {digest}\r\nContent-Length: {length}\r\n\r\nbody\r\n\r\n"
        return (head + tail).encode()

    valid_digest, bad_digest = (
        f"sha1:{hashlib.sha1(body).hexdigest()}" for body in (b"body", b"other")
    )
    records = [
        make_warc_record(valid_digest),
        make_warc_record(bad_digest),
        make_warc_record("md5:x"),
        make_warc_record(valid_digest, "?"),
        make_warc_record(valid_digest, 99),
    ]
    actual = collect_sorted_records(
        read_warc(
            create_archives_df(
                spark, b"".join(gzip_member(record, 1) for record in records)
            )
        )
    )
    assert [row["fault"] for row in actual] == [
        None,
        "bad_digest",
        None,
        "bad_header",
        "bad_length",
    ]
    assert (actual[0]["target_uri"], actual[0]["payload"]) == ("urn:example", b"body")


def test_handles_empty_input(spark, tmp_path):
    convert_arc(create_archives_df(spark), f"{tmp_path}/out")
    assert read_warc(read_archive_files(spark, f"{tmp_path}/out")).count() == 0
