"""Read the members of a gzip file (RFC 1952), validating each one before any of its content is used."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

READ_BYTES = 4 << 20
MEMBER_START = b"\x1f\x8b\x08"
# A member whose content exceeds this size is decompressed a second time instead of being buffered during validation.
HELD_BYTES = 64 << 20

_INFLATE_BYTES = 16 << 10


class BufferedFile:
    """A random-access reader that buffers large blocks. Multiple instances can share one stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._start = 0
        self._block = b""

    def read(self, position: int, max_bytes: int) -> bytes:
        """Read up to `max_bytes` bytes at `position`. The result is empty only at EOF."""
        if not 0 <= position - self._start < len(self._block):
            self._stream.seek(position)
            self._start, self._block = position, self._stream.read(READ_BYTES)
        return self._block[position - self._start : position - self._start + max_bytes]

    def pieces(self, position: int, max_bytes: int) -> Iterator[bytes]:
        while chunk := self.read(position, max_bytes):
            position += len(chunk)
            yield chunk

    def find(self, pattern: bytes, position: int) -> int:
        """Return the offset of the next occurrence of `pattern`, or the EOF offset if there is none."""
        window = b""
        for chunk in self.pieces(position, _INFLATE_BYTES):
            window = window[1 - len(pattern) :] + chunk
            position = position + len(chunk)
            if (match_index := window.find(pattern)) >= 0:
                return position - len(window) + match_index
        return position


class GzipMember:
    """The gzip member at `offset`. `content` yields decompressed chunks, and `end` is where the next member may start.

    A truncated member (`is_cut_off`) yields the content available before EOF. A member with corrupt data or a bad
    checksum (`is_broken`) yields no content and ends at the next gzip signature.
    """

    def __init__(self, file: BufferedFile, offset: int):
        self._file = file
        self.offset = offset
        self.end = offset
        self.is_cut_off = self.is_broken = False
        chunks, size = [], 0
        try:
            for chunk in self._inflate():
                size += len(chunk)
                if size <= HELD_BYTES:
                    chunks.append(chunk)
        except zlib.error:
            self.is_broken, self.end, chunks, size = (
                True,
                file.find(MEMBER_START, offset + 1),
                [],
                0,
            )
        self.content = iter(chunks) if size <= HELD_BYTES else self._inflate()

    def _inflate(self) -> Iterator[bytes]:
        if self._file.read(self.offset, 1) != MEMBER_START[:1]:
            raise zlib.error("not a gzip member")
        decompressor = zlib.decompressobj(wbits=31)
        position = self.offset
        while not decompressor.eof and (
            compressed := self._file.read(position, _INFLATE_BYTES)
        ):
            yield decompressor.decompress(compressed)
            position += len(compressed)
        self.end, self.is_cut_off = (
            position - len(decompressor.unused_data),
            not decompressor.eof,
        )


def is_single_member_gzip(file: BufferedFile) -> bool:
    """Return whether the file's first gzip member is so large that it is probably the only one."""
    decompressor = zlib.decompressobj(wbits=31)
    size = 0
    try:
        for compressed in file.pieces(0, _INFLATE_BYTES):
            size += len(decompressor.decompress(compressed))
            if decompressor.eof or size > HELD_BYTES:
                break
    except zlib.error:
        return False
    return not decompressor.eof
