"""Serialize and parse individual WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from typing import Any
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to string, payload binary"
)

# Standard WARC profile for revisits with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def record_id(key: str) -> str:
    """Return the deterministic WARC record id for `key`."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>"


def format_record(page: dict[str, Any], captured_at: str) -> bytes:
    """Serialize a page as a revisit record if it has an `original`, otherwise as a response."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original := page["original"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["key"]),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": captured_at,
        }
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into `RECORD_SCHEMA` fields. Raise ValueError on a bad length or digest."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"record {fields['WARC-Record-ID']} is malformed")

    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[:length].partition(_BLANK_LINE)[2]
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"record {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "payload_digest": digest.hex(),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": payload,
    }


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any URL characters that could break a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
