"""Serialize and parse single WARC records, validating headers, lengths and digests on read."""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections.abc import Mapping
from urllib.parse import quote

from citytraits.llm.zstd_frames import FormatError

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DATE_PATTERN = r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"


def write_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record without a payload if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_record(record: bytes) -> dict:
    """Parse exactly one record into its fields. Raise ``FormatError`` on the first failed validation."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, headers = _parse_headers(header_bytes)
    if version not in _VERSIONS:
        raise FormatError("bad_version")
    if not all(headers.get(name) for name in _REQUIRED_HEADERS):
        raise FormatError("missing_header")
    length = _parse_int64(headers["content-length"])
    if (
        None in headers.values()
        or length is None
        or not re.fullmatch(_DATE_PATTERN, headers["warc-date"])
    ):
        raise FormatError("bad_header")
    if length != len(rest) - len(_BLANK_LINE) or not rest.endswith(_BLANK_LINE):
        raise FormatError("length_mismatch")
    payload, status = rest[:length], None
    _check_digest(headers.get("warc-block-digest"), payload)
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
        status = (status_match := re.match(rb"HTTP/\S+ (\d{3})", http_headers)) and int(
            status_match[1]
        )
    is_revisit = headers["warc-type"] == "revisit"
    digest_header = headers.get("warc-payload-digest")
    if not is_revisit and "warc-truncated" not in headers:
        _check_digest(digest_header, payload)
    algorithm, digest = (
        _parse_digest(digest_header)
        if is_revisit
        else ("sha1", hashlib.sha1(payload).digest())
    )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id", "")),
        "refers_to": headers.get("warc-refers-to"),
        "http_status": status,
        "payload_digest": digest.hex() if algorithm == "sha1" else None,
        "payload_bytes": None if is_revisit else len(payload),
        "payload": None if is_revisit else payload,
    }


def _parse_headers(header_bytes: bytes) -> tuple[str, dict[str, str | None]]:
    """Return the version line and the headers keyed by lowercase name. A line without a colon maps to None."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return version, {
        name.lower(): value.strip() if colon else None for name, colon, value in fields
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_digest(digest_header: str | None) -> tuple[str | None, bytes]:
    """Parse a base32 or hex digest into (algorithm, bytes). The algorithm is None if missing or unsupported."""
    algorithm, _, value = (digest_header or "").lower().partition(":")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return None, b""
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise FormatError("bad_header") from error


def _check_digest(digest_header: str | None, data: bytes) -> None:
    algorithm, digest = _parse_digest(digest_header)
    if algorithm and hashlib.new(algorithm, data).digest() != digest:
        raise FormatError("digest_mismatch")
