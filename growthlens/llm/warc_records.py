"""Serialize and parse individual WARC 1.1 records (ISO 28500). Page ids are stored in two extension fields."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class MalformedRecord(ValueError):
    """Raised when bytes cannot be parsed as a WARC record."""


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no `payload`, but carries the size and digest of the referenced payload."""

    record_id: str | None
    record_type: str
    url: str | None
    date: str | None
    page_id: int | None
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_response_record(
    page_id: int | None, url: str | None, date: str, payload: bytes
) -> bytes:
    """Build a response record containing the page's payload."""
    digest = payload_digest(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page_id, digest)}
    return _build_record(
        fields, page_id, url, date, digest, _build_http_header(len(payload)) + payload
    )


def build_revisit_record(
    page_id: int | None, url: str | None, date: str, payload: bytes, original_id: int
) -> bytes:
    """Build a revisit record for a page whose payload is stored in the response for page `original_id`."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return _build_record(
        fields, page_id, url, date, digest, _build_http_header(len(payload))
    )


def is_record(content: bytes) -> bool:
    """Return whether `content` starts with a well-formed header and a block of the declared length."""
    try:
        _split_record(content, 0)
    except MalformedRecord:
        return False
    return True


def parse_records(content: bytes) -> Iterator[Record]:
    """Parse the records in `content`. Sizes and digests are computed from the payload when it is present."""
    offset = 0
    while offset < len(content):
        fields, block, offset = _split_record(content, offset)
        http_fields = {}
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, block = block.partition(_BLANK_LINE)
            http_fields = _fields(http_header)
        if fields["warc-type"] == "revisit":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            payload_fields = (
                _parse_int(http_fields.get("content-length")),
                digest or None,
                None,
            )
        else:
            payload_fields = len(block), payload_digest(block), block
        yield Record(
            *map(
                fields.get,
                ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
            ),
            _parse_int(fields.get("page-id")),
            _parse_int(fields.get("refers-to-page-id")),
            fields.get("warc-refers-to"),
            *payload_fields,
        )


def _build_record(
    fields: dict,
    page_id: int | None,
    url: str | None,
    date: str,
    digest: str,
    block: bytes,
) -> bytes:
    fields = fields | {
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _build_http_header(size: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
    )


def _split_record(content: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Return the header fields and block of the record at `start`, and the offset of the next record."""
    header_end = (
        content.find(_BLANK_LINE, start) if _VERSION.match(content, start) else -1
    )
    fields = _fields(content[start:header_end]) if header_end > 0 else {}
    length = _parse_int(fields.get("content-length"))
    if "warc-type" not in fields or length is None or length < 0:
        raise MalformedRecord("A record lacks its version, type or length.")
    block_end = header_end + len(_BLANK_LINE) + length
    if not content.startswith(_BLANK_LINE, block_end):
        raise MalformedRecord("A record does not end where its length says.")
    return fields, content[block_end - length : block_end], block_end + len(_BLANK_LINE)


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
