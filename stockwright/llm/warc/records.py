"""Stream records to and from a single WARC archive, one chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 20
MAX_HEAD_BYTES = 16 << 20
RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Header names are case-insensitive. They are normalized to title case, except for these parts.
_UPPER_CASE_PARTS = {"id", "ip", "uri", "warc"}


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, malformed, or inconsistent with its headers."""


class Chunk(NamedTuple):
    """A row of a chunk table. The cumulative payload size and hex SHA-1 are populated on read."""

    record_id: str
    chunk_no: int
    data: bytes
    headers: list[tuple[str, str]]
    http_head: bytes
    bytes_so_far: int | None = None
    digest_so_far: str | None = None
    is_last: bool | None = None


def read_chunks(archive: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Yield all record chunks in an uncompressed stream. An empty payload is one empty chunk."""
    while version := archive.readline(64):
        if version.strip():
            if not version.startswith(b"WARC/"):
                raise CorruptRecordError(f"a record cannot begin with {version!r}")
            headers = _parse_headers(_read_head(archive, MAX_HEAD_BYTES))
            yield from _read_record(archive, headers, chunk_bytes)


def write_record(
    archive: BinaryIO, chunks: Iterable[Chunk], compression_level: int
) -> None:
    """Write one record's ordered chunks as a gzip member, skipping duplicate chunks."""
    chunks = iter(chunks)
    first = next(chunks)
    headers = dict(first.headers)
    http_head = first.http_head or b""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in first.headers if value is not None
    )
    compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
    archive.write(compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + http_head))
    digest = hashlib.sha1()
    size = len(http_head)
    next_chunk_no = 0
    for chunk in chain([first], chunks):
        if chunk.chunk_no == next_chunk_no:
            data = chunk.data or b""
            digest.update(data)
            archive.write(compressor.compress(data))
            size = size + len(data)
            next_chunk_no = next_chunk_no + 1
    if size != _parse_content_length(headers):
        raise CorruptRecordError(
            f"the chunks of {first.record_id} do not add up to its length"
        )
    _check_digest(headers, digest.digest())
    archive.write(compressor.compress(RECORD_END) + compressor.flush())


def _read_record(
    archive: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = headers.get("WARC-Record-ID")
    remaining = _parse_content_length(headers)
    is_http = headers.get("Content-Type", "").startswith("application/http")
    http_head = _read_head(archive, min(remaining, MAX_HEAD_BYTES)) if is_http else b""
    remaining -= len(http_head)
    fields = list(headers.items())
    digest = hashlib.sha1()
    size = 0
    for i in count():
        data = archive.read(min(remaining, chunk_bytes))
        if remaining and not data:
            raise CorruptRecordError(f"{record_id} is cut short")
        digest.update(data)
        size = size + len(data)
        remaining = remaining - len(data)
        yield Chunk(
            record_id,
            i,
            data,
            fields,
            http_head,
            size,
            digest.hexdigest(),
            not remaining,
        )
        if not remaining:
            return _check_digest(headers, digest.digest())


def _read_head(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block, up to and including the terminating blank line."""
    lines = []
    while line := archive.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers, normalizing names, unfolding lines and merging repeated fields."""
    text = header_block.decode(errors="replace").replace("\r\n", "\n")
    headers = {}
    for line in filter(None, text.replace("\n ", " ").replace("\n\t", " ").split("\n")):
        name, _, value = line.partition(":")
        name = _normalize_header_name(name)
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


@lru_cache(256)
def _normalize_header_name(name: str) -> str:
    parts = name.strip().lower().split("-")
    return "-".join(
        part.upper() if part in _UPPER_CASE_PARTS else part.title() for part in parts
    )


def _parse_content_length(headers: dict[str, str]) -> int:
    length = headers.get("Content-Length") or ""
    if not length.isdecimal():
        raise CorruptRecordError(f"{headers.get('WARC-Record-ID')} has no length")
    return int(length)


def _check_digest(headers: dict[str, str], digest: bytes) -> None:
    """Verify the declared payload SHA-1, except for revisit, truncated or segmented records."""
    algorithm, _, expected = (
        (headers.get("WARC-Payload-Digest") or "").upper().partition(":")
    )
    is_partial = headers.get("WARC-Type") == "revisit" or any(
        name in headers for name in ("WARC-Truncated", "WARC-Segment-Number")
    )
    if algorithm == "SHA1" and not is_partial and expected != digest.hex().upper():
        if expected != base64.b32encode(digest).decode():
            raise CorruptRecordError(
                f"the payload of {headers.get('WARC-Record-ID')} has another digest"
            )
