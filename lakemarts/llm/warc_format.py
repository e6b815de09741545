"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_VERSION = b"WARC/1.1"
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the conventional "sl" (skip lengths) extra field, excluding its two sizes.
_SIZED_HEADER = struct.pack("<2sBBIBBH2sH", _GZIP_MAGIC, 8, 4, 0, 0, 255, 12, b"sl", 8)
_UINT32_PAIR = struct.Struct("<II")
_READ_BYTES = 1024


class WarcError(ValueError):
    """Raised when an archive is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record with lower-case header names and a lazy block reader.

    ``read_block`` is only valid until the next record is read.
    """

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, percent-encoding line breaks that would otherwise terminate a header."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}".encode() for name, value in fields.items())
    escaped = (line.replace(b"\r", b"%0D").replace(b"\n", b"%0A") for line in lines)
    return (
        b"\r\n".join([_VERSION, *escaped])
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with its size in the header, so readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = _UINT32_PAIR.pack(
        len(_SIZED_HEADER) + len(body) + 2 * _UINT32_PAIR.size, len(record)
    )
    return (
        _SIZED_HEADER
        + sizes
        + body
        + _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive, skipping blocks that the caller does not read.

    Skipped blocks only need to be decompressed when the gzip members do not declare their size.
    """
    position = 0
    while True:
        file.seek(position)
        prefix = file.read(len(_SIZED_HEADER) + _UINT32_PAIR.size)
        if (
            prefix[:4] != _SIZED_HEADER[:4]
            or prefix[10 : -_UINT32_PAIR.size] != _SIZED_HEADER[10:]
        ):
            break
        size, _ = _UINT32_PAIR.unpack_from(prefix, len(_SIZED_HEADER))
        if size <= len(prefix):
            raise WarcError(
                f"the gzip member at byte {position} states an impossible size"
            )
        member = io.BufferedReader(_GzipMember(file, prefix, size), _READ_BYTES)
        headers = _read_headers(member) or {}
        yield Record(
            headers, _block_reader(member, _block_length(headers), to_the_end=True)
        )
        position += size
    if position > file.seek(0, io.SEEK_END):
        raise WarcError("the last record is cut off")
    file.seek(position)
    yield from _read_plain(
        gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
    )


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lower-case name, joining folded and repeated headers."""
    fields: dict[str, str] = {}
    name = None
    for line in lines:
        text = line.decode(errors="replace")
        if text[:1] in " \t" and name is not None:
            fields[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Split an HTTP message into status code, headers and body. The body is not decoded."""
    stream = io.BytesIO(block)
    parts = stream.readline().split()
    has_status = len(parts) > 1 and parts[0].startswith(b"HTTP/") and parts[1].isdigit()
    lines = list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
    return int(parts[1][:3]) if has_status else None, parse_fields(lines), stream.read()


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member of a file."""

    def __init__(self, file: BinaryIO, gzip_header: bytes, size: int) -> None:
        self._file = file
        self._unread = size - len(gzip_header)
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._inflater.decompress(gzip_header)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(
                    min(self._unread, max(len(buffer), _READ_BYTES))
                )
                self._unread -= len(compressed)
            if not compressed:
                raise WarcError("a gzip member is cut off")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _read_plain(stream: BinaryIO) -> Iterator[Record]:
    while (headers := _read_headers(stream)) is not None:
        length = _block_length(headers)
        block_end = stream.tell() + length
        yield Record(headers, _block_reader(stream, length))
        stream.seek(block_end)
        if stream.read(1) not in (b"\r", b"\n"):
            raise WarcError("a record does not end where its Content-Length says")


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    version = next((line for line in iter(stream.readline, b"") if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {version[:20]!r}")
    return parse_fields(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))


def _block_length(headers: Mapping[str, str]) -> int:
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return int(headers["content-length"])


def _block_reader(
    stream: BinaryIO, length: int, to_the_end: bool = False
) -> Callable[[], bytes]:
    def read_block() -> bytes:
        block = stream.read(length)
        if len(block) < length:
            raise WarcError("a record is cut off")
        if to_the_end:
            # Read to the end of the gzip member to verify its checksum.
            stream.read()
        return block

    return read_block
