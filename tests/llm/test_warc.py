"""Tests for WARC reading and writing. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import random
from base64 import b32encode
from pathlib import Path

import pytest

from clicktide.llm.warc import extract_page_id, read_warc, write_warc
from clicktide.llm.warc_records import encode_record, read_records
from tests.llm.support import (
    random_text,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import assert_rows, create_dataframe, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = [
        "WARC/1.0",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    output_dir = str(tmp_path / "with space %41")
    long_page = random_text(random.Random(1), 200_000)
    warc_like_page = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né\x00"
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: forged", "same"),
        (3, None, "same"),
        (3, None, "same"),
        (None, "http://b.example/", "same"),
        (-4, "", None),
        (5, "http://c.example/", ""),
        (6, "http://d.example/", long_page),
        (7, "http://e.example/", warc_like_page),
    ]
    with disable_broadcast_joins(spark):
        write_warc(
            with_conflicting_columns(create_dataframe(spark, PAGES_SCHEMA, rows)),
            output_dir,
            file_bytes=800,
        )
    records = read_warc(spark, output_dir)

    def make_expected_row(page_id, html, original_id=None):
        digest = b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type, payload = (
            ("response", html) if original_id is None else ("revisit", "")
        )
        return (
            page_id,
            record_type,
            original_id,
            len(html.encode()),
            digest,
            payload.encode(),
            None,
        )

    payload_columns = ["payload_bytes", "payload_digest", "payload", "error"]
    assert_rows(
        records.select(
            extract_page_id("record_id"),
            "record_type",
            extract_page_id("refers_to"),
            *payload_columns,
        ),
        [
            *(make_expected_row(page_id, "same", 3) for page_id in (1, None)),
            *[make_expected_row(3, "same")] * 2,
            make_expected_row(-4, "", 5),
            make_expected_row(5, ""),
            make_expected_row(6, long_page),
            make_expected_row(7, warc_like_page),
        ],
    )
    for file, offset, length, uri in collect_tuples(
        records["file", "offset", "length", "target_uri"]
    ):
        content = Path(file.removeprefix("file:")).read_bytes()[
            offset : offset + length
        ]
        assert f"\r\nWARC-Target-URI: {uri}\r\n".encode() in gzip.decompress(content)


def test_small_payloads_are_not_deduplicated(spark, target):
    rows = [
        (1, None, "tiny"),
        (2, None, "tiny"),
        (3, None, "large"),
        (4, None, "large"),
    ]
    write_warc(create_dataframe(spark, PAGES_SCHEMA, rows), target, revisit_min_bytes=5)
    revisits = read_warc(spark, target).filter("record_type = 'revisit'")
    assert collect_tuples(revisits.select(extract_page_id("record_id"))) == [(3,)]


def test_empty_input_produces_empty_archive(spark, target):
    write_warc(create_dataframe(spark, PAGES_SCHEMA, []), target)
    assert read_warc(spark, target).count() == 0


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    digest_header = (
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    )
    response = b"HTTP/1.0 200 OK\nVary: a\nVary: b\n\nbody"
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl" / "one.warc.gz").write_bytes(
        member(b"software: x", "warc-type: warcinfo", "Note: folded\r\n  line")
        + member(
            response,
            "WARC-Type: response",
            "Content-Type: application/http",
            digest_header,
        )
    )
    records = read_warc(spark, str(tmp_path))
    assert_rows(
        records.select(
            "record_type", "headers.note", "http_headers.vary", "payload", "error"
        ),
        [
            ("warcinfo", "folded line", None, b"software: x", None),
            ("response", None, "a, b", b"body", None),
        ],
    )


VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound " * 500)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
@pytest.mark.parametrize(
    "damaged, problem",
    [
        (member(b"abc", length=2), "Content-Length"),
        (member(b"abc", length=4), "Content-Length"),
        (member(b"abc", length=-1), "Content-Length"),
        (member(b"abc", "WARC-Block-Digest: sha1:AAAA"), "block digest"),
        (member(b"abc", "WARC-Payload-Digest: sha1:AAAA"), "payload digest"),
        (member(b"abc", "WARC-Block-Digest: rot13:nop"), "unknown algorithm"),
        (gzip.compress(b"not a record"), "no WARC header"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"stray bytes", "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem, chunk_bytes):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD), chunk_bytes
    )
    assert problem in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(VALID_RECORD),
        len(damaged),
    )
    assert (
        first.error is last.error is None
        and first.payload == last.payload == b"sound " * 500
    )


def test_truncated_file_ends_with_error_record():
    assert [
        record.error
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-5]))
    ] == [
        None,
        "the file ends inside a record",
    ]
