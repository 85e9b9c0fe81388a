"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records for HTML pages."""

import base64
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

# The version line and revisit profile required by the standard.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_PLACEHOLDER_URL = "about:invalid"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A parsed record. A revisit has no payload and references its response in ``refers_to``."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def record_id(page_id: int | None, url: str | None, sha1: bytes) -> str:
    """Return a deterministic record id that is stable across runs and task retries."""
    return uuid.uuid5(uuid.NAMESPACE_URL, ascii((page_id, url, sha1.hex()))).urn


def serialize_record(
    page_id: int | None,
    url: str | None,
    sha1: bytes,
    size: int,
    payload: bytes | None,
    refers_to: str | None,
    date: str,
) -> bytes:
    """Serialize a response, or a revisit with only the HTTP header if ``refers_to`` is set."""
    target_uri = (
        _PLACEHOLDER_URL
        if url is None
        else _INVALID_HEADER_CHARS.sub(lambda m: quote(m[0]), url)
    )
    block = (
        _HTTP_HEADER_TEMPLATE.format(size).encode()
        + _BLANK_LINE
        + (b"" if refers_to else payload)
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id(page_id, url, sha1)}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
    }
    if refers_to:
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Truncated"] = "length"
    if page_id is not None:
        fields["Page-ID"] = page_id
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_WARC_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(content: bytes, start: int) -> tuple[WarcRecord, int]:
    """Parse the record at ``start`` and return it with its end offset.

    The block is delimited by ``Content-Length``, so the payload may contain any bytes.
    """
    header_end = content.index(_BLANK_LINE, start)
    version, *lines = content[start:header_end].decode().split("\r\n")
    if version != _WARC_VERSION:
        raise ValueError(f"no WARC record starts at byte {start}")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    if not content.startswith(_BLANK_LINE, block_end):
        raise ValueError(
            f"the record at byte {start} does not have its declared length"
        )
    url = fields["WARC-Target-URI"]
    _, payload = content[block_start:block_end].split(_BLANK_LINE, 1)
    record = WarcRecord(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=None if url == _PLACEHOLDER_URL else url,
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        refers_to=fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload=payload if fields["WARC-Type"] == "response" else None,
    )
    return record, block_end + len(_BLANK_LINE)


def parse_records(content: bytes) -> Iterator[WarcRecord]:
    start = 0
    while start < len(content):
        record, start = parse_record(content, start)
        yield record
