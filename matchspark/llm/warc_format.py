"""Serialization and parsing helpers for WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Mapping

_CRLF = b"\r\n"
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message describes the problem."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are None. Control characters in values are percent-encoded."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {_escape_control_chars(str(value))}"
            for name, value in headers.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), 2 * _CRLF, block, 2 * _CRLF])


def number(text: str | None) -> int | None:
    """Parse a header value as a non-negative integer, or return None if it is missing or invalid."""
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTML payload as a chunked HTTP response. If the payload is None, return only the header section."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        *(
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    return header + b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def parse_response(message: bytes) -> tuple[int, dict[str, str], bytes]:
    """Parse an HTTP response into its status code, header fields and payload, decoding any chunked transfer encoding.

    Raises:
        CorruptRecordError: If the message is not an HTTP response or its chunk framing is invalid.
    """
    header, separator, body = message.partition(2 * _CRLF)
    status_match = re.match(rb"HTTP/[0-9.]+ +([0-9]{3})", header)
    if not (status_match and separator):
        raise CorruptRecordError("no HTTP response")
    fields = parse_header_fields(header.split(_CRLF)[1:])
    is_chunked = fields.get("transfer-encoding", "").lower().endswith("chunked")
    return (
        int(status_match[1]),
        fields,
        _decode_chunked_body(body) if is_chunked and body else body,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = chunk_header.end() + size + len(_CRLF)
        if body[chunk_header.end() + size : position] != _CRLF:
            break
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
    raise CorruptRecordError("broken chunk framing")


def parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header lines, including folded ones, into a dict keyed by lowercase field name."""
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else re.sub(r"[\x00-\x1F\x7F]", lambda match: f"%{ord(match[0]):02X}", value)
    )
