"""Tests that WARC archives round-trip exactly and that simulated corruption affects only the damaged record."""

from __future__ import annotations

import hashlib
import struct
from pathlib import Path
from random import Random

import pytest
import zstandard

from citytraits.llm.warc import read_archives, resolve_revisits, write_archives
from citytraits.llm.warc_records import read_record
from citytraits.llm.zstd_frames import FormatError
from tests.compare import to_sorted_rows
from tests.llm.corpus import make_documents, sort_rows, generate_random_text

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_number: int = 0, body: bytes = b"hello") -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_number}>\r\n"
        "WARC-Date: 2024-03-05T17:23:15Z\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def test_pages_round_trip(spark, tmp_path):
    rng = Random(15)
    duplicate_html = "é" * 500
    below_threshold_html = "x" * 999
    long_html = generate_random_text(rng, 600_000)
    rows = [
        (i, f"https://example.org/{i}", generate_random_text(rng, 300))
        for i in range(100, 400)
    ]
    rows += [
        (1, "https://example.org/a b\r\nWARC-Type: x", duplicate_html),
        (2, None, duplicate_html),
        (2, None, duplicate_html),
    ]
    rows += [
        (3, "u", duplicate_html),
        (3, "u", duplicate_html),
        (None, "u", duplicate_html),
        (4, "u", below_threshold_html),
        (5, "u", below_threshold_html),
    ]
    rows += [
        (6, "u", None),
        (7, "u", ""),
        (-8, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
        (2**63 - 1, "u", long_html),
    ]
    write_archives(
        make_documents(spark, rows, PAGE_SCHEMA), path := str(tmp_path / "two words")
    )
    expected = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        record_fields = (
            ("revisit", 3, None) if page_id in (1, 2) else ("response", None, body)
        )
        expected.append(
            (page_id, len(body), hashlib.sha1(body).hexdigest(), *record_fields)
        )
    for streaming_threshold in (0, 1 << 30):
        actual = resolve_revisits(
            read_archives(spark, path, streamed_from=streaming_threshold)
        ).toArrow()
        columns = (
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "original_page_id",
            "payload",
        )
        assert sort_rows(to_sorted_rows(actual, *columns)) == sort_rows(expected)
    urls = dict(to_sorted_rows(actual, "page_id", "url"))
    assert (urls[1], urls[2]) == (
        "https://example.org/a%20b%0D%0AWARC-Type:%20x",
        "about:blank",
    )
    assert {file.read_bytes()[:4] for file in Path(path).glob("*.warc.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }
    with pytest.raises(FileExistsError):
        write_archives(make_documents(spark, [], PAGE_SCHEMA), path)


@pytest.mark.parametrize("rows", [[], [(1, "u", "too little for a dictionary")]])
def test_handles_zero_or_one_page(spark, tmp_path, rows):
    write_archives(
        make_documents(spark, rows, PAGE_SCHEMA), path := str(tmp_path / "archives")
    )
    assert to_sorted_rows(read_archives(spark, path), "page_id", "error") == [
        (row[0], None) for row in rows
    ]


def test_deduplicates_frequent_payload_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("citytraits.execution.BROADCAST_BYTES", 0)
    rows = [
        (page_id, "u", "x" * 1000 if page_id < 200 else "small")
        for page_id in range(300)
    ]
    write_archives(
        make_documents(spark, rows, PAGE_SCHEMA), path := str(tmp_path / "archives")
    )
    actual = to_sorted_rows(
        resolve_revisits(read_archives(spark, path)),
        "page_id",
        "payload_bytes",
        "original_page_id",
    )
    assert actual == [
        (page_id, len(html), 199 if page_id < 199 else None)
        for page_id, _, html in rows
    ]


def test_reader_continues_after_corrupt_frames(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2000, [make_warc_record(i, b"text %d" % i) for i in range(300)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, write_content_size=False
    ).compress
    corrupt_frame = bytearray(compress(make_warc_record(2)))
    corrupt_frame[-1] ^= 1
    segments = [
        (struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes(), ()),
        (compress(make_warc_record(1)), ("<urn:test:1>", None)),
        (bytes(corrupt_frame), (None, "corrupt_frame")),
        (
            compress(make_warc_record(3) + make_warc_record(4)),
            (None, "length_mismatch"),
        ),
        (struct.pack("<II", 0x184D2A51, 3) + b"abc", ()),
        (b"garbage", (None, "not_a_frame")),
        (compress(make_warc_record(5, b"x" * 300_000)), ("<urn:test:5>", None)),
        (
            zstandard.compress(make_warc_record(6, b"x" * 2_000_000)),
            (None, "frame_too_large"),
        ),
        (compress(make_warc_record(7))[:-9], (None, "truncated_frame")),
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(data for data, _ in segments))
    (tmp_path / "empty.warc.zst").touch()
    actual = to_sorted_rows(
        read_archives(spark, str(tmp_path), 1 << 20),
        "offset",
        "frame_bytes",
        "record_id",
        "error",
    )
    assert [row[1:] for row in actual] == [
        (len(data), *expected) for data, expected in segments if expected
    ]


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.0", b"WARC/2.0", "bad_version"),
        (b"warc-type", b"other", "missing_header"),
        (b"Length: 5", b"Length: five", "bad_header"),
        (b"2024-03", b"March", "bad_header"),
        (b"\r\nContent", b"\r\nno colon\r\nContent", "bad_header"),
        (b"Length: 5", b"Length: 4", "length_mismatch"),
        (b"hello\r\n\r\n", b"hello\r\n", "length_mismatch"),
        (b"hello", b"jello", "digest_mismatch"),
    ],
)
def test_malformed_record_raises_format_error(old, new, reason):
    assert read_record(make_warc_record())["payload"] == b"hello"
    with pytest.raises(FormatError, match=reason):
        read_record(make_warc_record().replace(old, new))
