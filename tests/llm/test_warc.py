"""Tests for WARC write/read round trips and reads from every possible split boundary."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib

import pyarrow as pa
import pytest

from growthlens.llm import queries
from growthlens.llm.gzip_members import InvalidMemberError, read_members_in_range
from growthlens.llm.warc import read_warc, write_warc
from growthlens.llm.warc_records import is_record, build_response_record
from tests.llm.corpora import random_text, sample_table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(page_id: int, payload: bytes, level: int = 6) -> bytes:
    return zlib.compress(
        build_response_record(
            page_id, "http://a.test/", "2026-01-01T00:00:00Z", payload
        ),
        level,
        wbits=31,
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def find_member_offsets(content: bytes, split_bytes: int) -> list[int]:
    ranges = (
        (start, start + split_bytes) for start in range(0, len(content), split_bytes)
    )
    return [
        member.start
        for span in ranges
        for member in read_members_in_range(pa.BufferReader(content), *span, is_record)
    ]


@pytest.mark.parametrize("split", [1, 2, 97, 1_000, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    rng = random.Random(0)
    # These payloads are stored uncompressed, so a scan sees their gzip magic bytes and complete, valid members.
    false_positives = [
        b"\x1f\x8b\x08" * 5,
        gzip.compress(b"not a record"),
        make_gzip_member(98, b"inner") + make_gzip_member(99, b"archive"),
    ]
    members = [
        make_gzip_member(page_id, payload, 0)
        for page_id, payload in enumerate(
            [b"", *false_positives, rng.randbytes(900)] * 2
        )
    ]
    expected_offsets = [sum(map(len, members[:i])) for i in range(len(members))]
    assert find_member_offsets(b"".join(members), split) == expected_offsets


def test_large_nested_archive_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_gzip_member(page_id, random.Random(page_id).randbytes(2_000))
        for page_id in range(100)
    )
    outer_member = make_gzip_member(1, nested_archive, 0)
    assert find_member_offsets(
        outer_member + make_gzip_member(2, b"after"), 30_000
    ) == [0, len(outer_member)]


@pytest.mark.parametrize("split", [150, 10**6])
def test_corrupt_or_truncated_archive_raises(split):
    content = b"".join(
        make_gzip_member(page_id, b"page %d" % page_id) for page_id in range(6)
    )
    # Deliberately corrupt the archive in two ways: a flipped byte and a truncated end.
    for corrupted in (
        content[:700] + bytes([content[700] ^ 0xFF]) + content[701:],
        content[:-3],
    ):
        with pytest.raises(InvalidMemberError):
            find_member_offsets(corrupted, split)


def test_round_trip_with_revisits(spark, tmp_path):
    long_html = random_text(random.Random(1), 200_000)
    header_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (1, "http://a.test/", "same"),
        (7, "http://b.test/é", "same"),
        (7, "http://b.test/é", "same"),
    ]
    rows += [
        (None, "x", "same"),
        (2, None, None),
        (3, "a b\r\nWARC-Type: x", ""),
        (4, "", long_html),
        (-5, "y", header_like_html),
    ]
    rows += [(None, "z", "no id")]
    target = str(tmp_path / "with space")
    write_warc(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "original"
        ),
        target,
        file_bytes=500,
    )
    records = read_warc(spark, target, split_bytes=100_000).collect()

    original_ids = [7, None, None, 7, 3, None, None, None, None]
    expected = [
        (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            len(payload),
            digest(html),
            None if original_id else payload,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids)
        for payload in [(html or "").encode()]
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert sorted(
        (tuple(row[name] for name in columns) for row in records), key=repr
    ) == sorted(expected, key=repr)
    assert {"about:blank", "a%20b%0D%0AWARC-Type:%20x", "http://b.test/é"} <= {
        row.url for row in records
    }
    responses = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    assert all(
        responses[row.refers_to_record] == row.refers_to
        for row in records
        if row.refers_to
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=4)
    assert [
        row.refers_to
        for row in read_warc(spark, str(tmp_path)).sort("page_id").collect()
    ] == [None, None, 4, None]


def test_reads_third_party_archives(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Date:\r\n 2020-01-01\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n"
    (tmp_path / "a crawl.warc.gz").write_bytes(
        gzip.compress(warcinfo) + make_gzip_member(1, b"page")
    )
    records = (
        read_warc(spark, str(tmp_path), split_bytes=100).orderBy("offset").collect()
    )
    assert [(row.record_type, row.date[:4], row.payload) for row in records] == [
        ("warcinfo", "2020", b"note"),
        ("response", "2026", b"page"),
    ]


def test_round_trip_with_empty_input(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_archived_pages_query_on_sample_data(spark, small_source):
    pages = sample_table(spark, "pages").orderBy("page_id").collect()
    max_id_by_html = {page.html: page.page_id for page in pages}
    actual = queries.archived_pages(spark, small_source).orderBy("page_id").collect()
    assert [row[:3] for row in actual] == [
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    ]
    assert [row.refers_to or row.page_id for row in actual] == [
        max_id_by_html[page.html] for page in pages
    ]
