"""Parse and encode WARC records (ISO 28500) for the data source, uncompressed or with one gzip member per record.

Headers are parsed eagerly and content blocks are read on demand. Unread blocks are skipped by seeking, both in
uncompressed files and in gzip members that declare their length in an extra field, as those written here do. Other
members must be decompressed to find their end, but the skipped data is discarded without parsing.
"""

import io
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from http.client import responses
from struct import calcsize, pack, unpack
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
MAX_LINE_BYTES = 2**26
MAX_INFLATED_BYTES = 2**28

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_OR_ZLIB_WINDOW = 32 + zlib.MAX_WBITS
# A gzip header with one extra field, "ML", which holds the member length. Other gzip readers ignore it.
MEMBER_HEADER = "<4s6x6sQ"
WITH_EXTRA_FIELD = GZIP_MAGIC + b"\x08\x04"
LENGTH_FIELD = b"\x0c\x00ML\x08\x00"
MEMBER_TRAILER = "<II"
HEADER_READ_BYTES = 1024
INFLATE_BYTES = 2**12


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read content block."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise WarcError("a record has no valid Content-Length")
        self.headers = headers
        self.unread = int(headers["content-length"])
        self._stream = stream

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, before advancing to the next record."""
        block = self._stream.read(self.unread)
        if len(block) < self.unread:
            raise WarcError("a record is cut short")
        self.unread = 0
        return block

    def finish(self) -> None:
        """Skip any unread content, then consume and validate the record terminator."""
        if self._stream.seekable():
            self._stream.seek(self.unread, io.SEEK_CUR)
        else:
            while self.unread and (
                skipped := self._stream.read(min(self.unread, INFLATE_BYTES))
            ):
                self.unread -= len(skipped)
        if self._stream.read(len(RECORD_END)) != RECORD_END:
            raise WarcError("a record doesn't end where its Content-Length says")


def read_records(
    stream: BinaryIO, start: int, stop: int
) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` for records starting in bytes ``[start, stop)``. A record must begin at ``start``."""
    stream.seek(start)
    while (offset := stream.tell()) < stop:
        header = stream.read(calcsize(MEMBER_HEADER))
        stream.seek(offset)
        if header.startswith(GZIP_MAGIC):
            yield from (
                (offset, record)
                for record in _read_member_records(
                    stream, _declared_member_end(header, offset), stop
                )
            )
        elif record := _next_record(stream):
            yield offset, record
            record.finish()
        else:
            return


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode headers and a content block as a complete WARC record."""
    return b"".join(
        [
            VERSION_LINE,
            _encode_fields({**headers, "Content-Length": len(block)}),
            block,
            RECORD_END,
        ]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header declares the member length."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + pack(
        MEMBER_TRAILER, zlib.crc32(record), len(record)
    )
    return (
        pack(
            MEMBER_HEADER,
            WITH_EXTRA_FIELD,
            LENGTH_FIELD,
            calcsize(MEMBER_HEADER) + len(body),
        )
        + body
    )


def encode_http_response(status: int, headers: Mapping[str, str], body: bytes) -> bytes:
    """Build an HTTP response from a decoded body. If the body is empty, as in a revisit, headers are unchanged."""
    if body:
        stale_headers = ("content-encoding", "transfer-encoding", "content-length")
        headers = {
            name: value
            for name, value in headers.items()
            if name.lower() not in stale_headers
        }
        headers["Content-Length"] = len(body)
    return (
        f"HTTP/1.1 {status} {responses.get(status, '')}\r\n".encode()
        + _encode_fields(headers)
        + body
    )


def parse_http_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP response into its status, headers and decoded body. An undecodable body is returned as is."""
    stream = io.BytesIO(block)
    status = b"".join(stream.readline().split()[1:2])
    headers = _read_fields(stream)
    body = stream.read()
    with suppress(ValueError, OverflowError, zlib.error):
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = b"".join(_read_http_chunks(io.BytesIO(body)))
        if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            inflater = zlib.decompressobj(GZIP_OR_ZLIB_WINDOW)
            inflated = inflater.decompress(body, MAX_INFLATED_BYTES)
            body = inflated if inflater.eof else body
    return int(status) if status.isdigit() and len(status) == 3 else None, headers, body


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the current stream position, leaving the stream just past the member at EOF."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.inflater = zlib.decompressobj(GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.stream.read(
                INFLATE_BYTES
            )
            try:
                data = self.inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(f"a gzip member is damaged: {error}") from error
            if self.inflater.eof:
                self.stream.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise WarcError("a gzip member is cut short")
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


def _declared_member_end(header: bytes, offset: int) -> int | None:
    magic, field, length = unpack(MEMBER_HEADER, header.ljust(calcsize(MEMBER_HEADER)))
    return (
        offset + length
        if (magic, field) == (WITH_EXTRA_FIELD, LENGTH_FIELD) and length
        else None
    )


def _read_member_records(
    stream: BinaryIO, declared_end: int | None, stop: int
) -> Iterator[Record]:
    member_stream = io.BufferedReader(_GzipMemberReader(stream), HEADER_READ_BYTES)
    while record := _next_record(member_stream):
        yield record
        if record.unread and declared_end and declared_end <= stop:
            stream.seek(declared_end)
            return
        record.finish()


def _next_record(stream: BinaryIO) -> Record | None:
    while (line := stream.readline(MAX_LINE_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise WarcError(f"expected a record, found {line[:20]!r}")
    return Record(_read_fields(stream), stream) if line else None


def _encode_fields(fields: Mapping[str, object]) -> bytes:
    """Encode header lines and the closing blank line. CR and LF are percent-encoded to prevent header injection."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in [*lines, ""]
    ).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line, unfolding folded lines and joining repeated fields with commas."""
    fields, name = {}, None
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_http_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size := int(stream.readline().partition(b";")[0], 16):
        yield stream.read(size)
        stream.readline()
