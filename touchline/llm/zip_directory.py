"""Locate the members of a ZIP file with a few range reads, following the ZIP specification."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

_STORED, _DEFLATED = 0, 8
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of the fields this module uses."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)[1:]

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(read_range(file, offset, self.size))


_END = _RecordLayout(b"PK\5\6", "<4s6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\6\7", "<4s4xQ4x")
_ZIP64_END = _RecordLayout(b"PK\6\6", "<4s28xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\1\2", "<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<4s22xHH")


@dataclass(frozen=True)
class Member:
    """A central directory entry."""

    name: str
    method: int
    crc: int
    stored_bytes: int
    header_offset: int

    def stored_range(self, file: pa.NativeFile) -> range:
        """Return the byte range of the member's content, which must be stored uncompressed."""
        if self.method != _STORED:
            raise ValueError(
                f"{self.name} is compressed, so its records cannot be read by range"
            )
        return self._data(file)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the content of a stored or deflated member in chunks, then verify its CRC."""
        if self.method not in (_STORED, _DEFLATED):
            raise ValueError(
                f"{self.name} uses the unknown compression method {self.method}"
            )
        data_range = self._data(file)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        crc = 0
        for start in data_range[::_READ_BYTES]:
            chunk = read_range(file, start, min(_READ_BYTES, data_range.stop - start))
            chunk = (
                decompressor.decompress(chunk) if self.method == _DEFLATED else chunk
            )
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ValueError(f"{self.name} is damaged")

    def _data(self, file: pa.NativeFile) -> range:
        """Locate the data using the local header, whose lengths may differ from the directory's."""
        lengths = _LOCAL_HEADER.read(file, self.header_offset)
        start = self.header_offset + _LOCAL_HEADER.size + sum(lengths)
        return range(start, start + self.stored_bytes)


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at offset ``start``."""
    if start < 0 or len(data := file.read_at(length, start)) < length:
        raise ValueError("the file is cut short")
    return data


def list_members(file: pa.NativeFile) -> list[Member]:
    """List all central directory entries, resolving ZIP64 sizes and offsets beyond 4 GB."""
    count, size, offset = _locate_central_directory(file)
    directory = read_range(file, offset, size)
    position = 0
    members = []
    for _ in range(count):
        (
            flags,
            method,
            crc,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _CENTRAL_HEADER.parse(directory, position)
        name_start = position + _CENTRAL_HEADER.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        if flags & 1:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members.append(Member(name, method, crc, compressed_size, header_offset))
        position = name_start + sum(lengths)
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    length = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - length, length)
    position = length - _END.size + 1
    # The signature may also appear in the archive comment; the real record's comment ends at EOF.
    while (
        position > 0
        and (
            position := tail.rfind(
                _END.signature, 0, position + len(_END.signature) - 1
            )
        )
        >= 0
    ):
        *directory_info, comment_length = _END.parse(tail, position)
        if position + _END.size + comment_length != length:
            continue
        locator = tail[:position][-_ZIP64_LOCATOR.size :]
        if locator.startswith(_ZIP64_LOCATOR.signature):
            return _ZIP64_END.read(file, *_ZIP64_LOCATOR.parse(locator))
        return tuple(directory_info)
    raise ValueError("the file has no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
