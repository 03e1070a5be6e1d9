"""Locate ZIP members by parsing the central directory with byte-range reads."""

import gzip
import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts; unused fields are skipped as padding.
_END = b"PK\5\6"
_END_LAYOUT = struct.Struct("<4s6xHLLH")
_LOCATOR = b"PK\6\7"
_LOCATOR_LAYOUT = struct.Struct("<4s4xQ4x")
_END64 = b"PK\6\6"
_END64_LAYOUT = struct.Struct("<4s28xQQQ")
_ENTRY = b"PK\1\2"
_ENTRY_LAYOUT = struct.Struct("<4s4xHH4xLLLHHH8xL")
_LOCAL = b"PK\3\4"
_LOCAL_LAYOUT = struct.Struct("<4s22xHH")
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_GZIP_HEADER = b"\x1f\x8b\x08" + bytes(7)
_READ_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when a package is corrupt or uses a feature that prevents byte-range reads."""


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


class ZipDirectory:
    """The central directory of a ZIP or ZIP64 file, with ``members`` keyed by name."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        count, size, offset = self._locate()
        entries = io.BytesIO(source.read_at(size, offset))
        members = (_read_entry(entries) for _ in range(count))
        self.members = {member.name: member for member in members}

    def data_offset(self, member: Member) -> int:
        """Return the data offset using the local header, which may differ from the central one."""
        header = self._source.read_at(_LOCAL_LAYOUT.size, member.header_offset)
        return (
            member.header_offset
            + len(header)
            + sum(_unpack(_LOCAL, _LOCAL_LAYOUT, header))
        )

    def open(self, member: Member) -> BinaryIO:
        """Open the member as a binary stream, decompressing it if needed."""
        chunks = self._pieces(self.data_offset(member), member.stored_size)
        if member.method == STORED:
            return _open_chunk_stream(chunks)
        if member.method != DEFLATED:
            raise ArchiveError(
                f"{member.name} has the unknown compression {member.method}"
            )
        # Wrap the DEFLATE data in a gzip header and trailer so gzip verifies its CRC and size.
        trailer = struct.pack("<LL", member.crc32, member.size & 0xFFFFFFFF)
        return gzip.open(
            _open_chunk_stream(iter([_GZIP_HEADER]), chunks, iter([trailer]))
        )

    def _pieces(self, offset: int, size: int) -> Iterator[bytes]:
        for bytes_read in range(0, size, _READ_BYTES):
            yield self._source.read_at(
                min(_READ_BYTES, size - bytes_read), offset + bytes_read
            )

    def _locate(self) -> tuple[int, int, int]:
        """Return the central directory's entry count, size and offset."""
        size = self._source.size()
        start = max(
            0, size - _LOCATOR_LAYOUT.size - _END_LAYOUT.size - _MAX_COMMENT_BYTES
        )
        tail = self._source.read_at(size - start, start)
        pos = len(tail) - _END_LAYOUT.size + 1
        # The signature may also appear in the ZIP comment, but only the real record ends at EOF.
        while (pos := tail.rfind(_END, 0, max(0, pos + len(_END) - 1))) >= 0:
            *directory_info, comment_size = _unpack(_END, _END_LAYOUT, tail[pos:])
            if pos + _END_LAYOUT.size + comment_size == len(tail):
                break
        else:
            raise ArchiveError("no end of central directory")
        locator = tail[max(0, pos - _LOCATOR_LAYOUT.size) : pos]
        if not locator.startswith(_LOCATOR):
            return tuple(directory_info)
        (offset,) = _unpack(_LOCATOR, _LOCATOR_LAYOUT, locator)
        return _unpack(
            _END64, _END64_LAYOUT, self._source.read_at(_END64_LAYOUT.size, offset)
        )


def _unpack(signature: bytes, layout: struct.Struct, data: bytes) -> tuple[int, ...]:
    if len(data) < layout.size or not data.startswith(signature):
        raise ArchiveError(f"expected the ZIP record {signature!r}")
    return layout.unpack_from(data)[1:]


def _read_entry(stream: BinaryIO) -> Member:
    fixed_fields = _unpack(_ENTRY, _ENTRY_LAYOUT, stream.read(_ENTRY_LAYOUT.size))
    flags, method, crc32, stored_size, size, *variable_sizes, offset = fixed_fields
    raw_name, extra, _ = map(stream.read, variable_sizes)
    name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
    if flags & _ENCRYPTED:
        raise ArchiveError(f"{name} is encrypted")
    zip64_values = _read_zip64_values(extra)
    sizes = [
        next(zip64_values, n) if n == _ZIP64_SENTINEL else n
        for n in (size, stored_size, offset)
    ]
    return Member(name, method, crc32, *sizes)


def _read_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 values of entry fields that overflowed 32 bits, in field order."""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


class _LazyChunkStream(io.RawIOBase):
    """A readable stream over lazily fetched byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _open_chunk_stream(*parts: Iterator[bytes]) -> BinaryIO:
    return io.BufferedReader(
        _LazyChunkStream(chunk for part in parts for chunk in part)
    )
