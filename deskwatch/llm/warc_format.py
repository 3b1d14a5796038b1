"""Serialization and parsing of individual WARC (ISO 28500) records."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_FIRST_BYTE = b"\x1f"
_BLANK_LINES = (b"\r\n", b"\n")


class Record(NamedTuple):
    """A parsed WARC record. The payload is the block without any HTTP head, and is not decoded."""

    record_id: str
    record_type: str | None
    target_uri: str | None
    date: str | None
    concurrent_to: list[str]
    refers_to: str | None
    http_status: int | None
    http_head: str | None
    fields: dict[str, str] | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, so that a reader can start at any record."""
    header_lines = "".join([f"{name}: {value}\r\n" for name, value in headers.items()])
    warc_header = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(warc_header + block + b"\r\n\r\n", level, wbits=31)


def parse_records(pieces: Iterable[bytes]) -> Iterator[Record]:
    """Lazily parse the records of a plain or gzipped archive, regardless of chunk boundaries.

    Raises:
        ValueError: if the archive is corrupt or truncated.
    """
    stream = io.BufferedReader(_ChunkedStream(pieces))
    if stream.peek().startswith(_GZIP_FIRST_BYTE):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line not in _BLANK_LINES:
                raise ValueError(f"expected a record, found {line[:40]!r}")
    except (EOFError, KeyError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"damaged record: {error!r}") from error


class _ChunkedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks, which are fetched lazily."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _read_record(stream: BinaryIO) -> Record:
    header_pairs = _read_fields(stream)
    headers = dict(header_pairs)
    content_length = int(headers["content-length"])
    payload = stream.read(max(content_length, 0))
    if len(payload) != content_length:
        raise EOFError("the block is shorter than its stated length")

    status = http_head = fields = None
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_head, payload = _split_message(payload)
        tokens = http_head.split(maxsplit=2)
        if (
            http_head.startswith("HTTP/")
            and tokens[1:]
            and tokens[1].isdecimal()
            and len(tokens[1]) == 3
        ):
            status = int(tokens[1])
    elif content_type.startswith("application/warc-fields"):
        fields = dict(_read_fields(io.BytesIO(payload)))
    return Record(
        headers["warc-record-id"],
        headers.get("warc-type"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        [value for name, value in header_pairs if name == "warc-concurrent-to"],
        headers.get("warc-refers-to"),
        status,
        http_head,
        fields,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload,
    )


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to a blank line, lowercasing names and joining continuation lines."""
    fields = []
    for line in stream:
        if line in _BLANK_LINES:
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {text.strip()}".strip()))
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.strip(" \t\r\n")))
    return fields


def _split_message(message: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body, accepting CRLF or LF line endings."""
    stream = io.BytesIO(message)
    for line in stream:
        if line in _BLANK_LINES:
            break
    return message[: stream.tell()].decode(errors="replace").rstrip(), stream.read()
