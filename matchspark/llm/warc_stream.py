"""Streaming parser for a single WARC file that reads in bounded chunks and recovers from corrupt data."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO

from matchspark.llm.warc_format import CorruptRecordError, parse_header_fields, number

Record = tuple[dict[str, str], bytes]

_READ_CHUNK_BYTES = _MAX_HEAD_BYTES = 2**16

# The magic bytes that start a gzip member, and the zlib wbits value for decompressing one.
_MEMBER_START = b"\x1f\x8b\x08"
_GZIP = 16 + zlib.MAX_WBITS

_VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9]{1,2}\r?\n")
_VERSION_BYTES = 11
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_BLOCK_END_PATTERN = re.compile(rb"\r?\n\r?\n|[\r\n]*(?:WARC/|\Z)")


def iter_archive_records(
    source: BinaryIO, max_block_bytes: int
) -> Iterator[Record | CorruptRecordError]:
    """Yield each record's header fields (keyed by lowercase name) and block, and one error per corrupt byte range.

    The file may be uncompressed or any number of gzip members. After an error, reading resumes at the next member or record.
    """
    for is_error, group in groupby(
        _iter_records_and_errors(source, max_block_bytes),
        lambda item: isinstance(item, Exception),
    ):
        yield from [next(group)] if is_error else group


def _iter_records_and_errors(
    source: BinaryIO, max_block_bytes: int
) -> Iterator[Record | CorruptRecordError]:
    is_uncompressed = _find_marker(source, b"WARC/", 0, _MAX_HEAD_BYTES) < _find_marker(
        source, _MEMBER_START, 0, _MAX_HEAD_BYTES
    )
    source.seek(0)
    chunks = (
        iter(partial(source.read, _READ_CHUNK_BYTES), b"")
        if is_uncompressed
        else _decompress_gzip_members(source)
    )
    for is_corrupt, group in groupby(chunks, lambda chunk: chunk is None):
        yield from (
            [CorruptRecordError("a gzip member is damaged")]
            if is_corrupt
            else _RecordParser(group, max_block_bytes)
        )


def _decompress_gzip_members(source: BinaryIO) -> Iterator[bytes | None]:
    """Yield decompressed chunks from each gzip member, and None where a member is corrupt or truncated."""
    decompressor = zlib.decompressobj(_GZIP)
    member_start = 0
    compressed = b""
    while (
        compressed := compressed or source.read(_READ_CHUNK_BYTES)
    ) or source.tell() > member_start:
        try:
            chunk = (
                decompressor.decompress(compressed, _READ_CHUNK_BYTES)
                if compressed
                else None
            )
        except zlib.error:
            chunk = None
        yield chunk
        if chunk is None:
            source.seek(_find_marker(source, _MEMBER_START, member_start + 1))
            compressed = b""
        else:
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        if chunk is None or decompressor.eof:
            decompressor = zlib.decompressobj(_GZIP)
            member_start = source.tell() - len(compressed)


def _find_marker(
    source: BinaryIO, marker: bytes, start: int, max_scan_bytes: float = float("inf")
) -> int:
    """Return the offset of the marker's next occurrence, or the offset where the scan stopped if there is none."""
    source.seek(start)
    window = b""
    while source.tell() - start < max_scan_bytes and (
        chunk := source.read(_READ_CHUNK_BYTES)
    ):
        window = window[-len(marker) :] + chunk
        if marker in window:
            return source.tell() - len(window) + window.index(marker)
    return source.tell()


class _RecordParser:
    """Parses records from byte chunks. A block stays buffered until its end is verified, so a bad length loses no other record."""

    def __init__(self, chunks: Iterator[bytes], max_block_bytes: int):
        self._pieces = chunks
        self._max_block_bytes = max_block_bytes
        self._held = bytearray()

    def __iter__(self) -> Iterator[Record | CorruptRecordError]:
        while (has_more := self._holds(_MAX_HEAD_BYTES)) or self._held:
            version_match = _VERSION_LINE.search(self._held)
            skip_bytes = (
                version_match.start()
                if version_match
                else len(self._held) - has_more * _VERSION_BYTES
            )
            if self._held[:skip_bytes].strip():
                yield CorruptRecordError("no record starts here")
            del self._held[:skip_bytes]
            if version_match:
                try:
                    yield self._record()
                except CorruptRecordError as error:
                    yield error
                    del self._held[:1]

    def _record(self) -> Record:
        while not (blank_line := _BLANK_LINE_PATTERN.search(self._held)):
            scanned_bytes = len(self._held)
            self._holds(min(2 * scanned_bytes, self._max_block_bytes))
            if len(self._held) == scanned_bytes:
                raise CorruptRecordError("a record's head does not end")
        if (
            _VERSION_LINE.search(self._held, 1, blank_line.end())
            and b"\nWARC/" in self._held[: blank_line.end()]
        ):
            raise CorruptRecordError("a record's head is cut short")
        fields = parse_header_fields(
            bytes(self._held[: blank_line.start()]).split(b"\n")[1:]
        )
        content_length = number(fields.get("content-length"))
        if content_length is None or content_length > self._max_block_bytes:
            raise CorruptRecordError(
                f"a record has no length of at most {self._max_block_bytes}"
            )
        block_end = blank_line.end() + content_length
        self._holds(block_end + _VERSION_BYTES)
        if len(self._held) < block_end or not _BLOCK_END_PATTERN.match(
            self._held, block_end
        ):
            raise CorruptRecordError("a record does not end where its length says")
        block = bytes(self._held[blank_line.end() : block_end])
        del self._held[:block_end]
        return fields, block

    def _holds(self, min_bytes: int) -> bool:
        while (
            len(self._held) < min_bytes
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= min_bytes
