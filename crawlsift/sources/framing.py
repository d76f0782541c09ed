"""Find record boundaries in a WARC file (ISO 28500). Header parsing is left to Spark."""

import math
import re
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from crawlsift.sources.members import GzipMember, BufferedFile
from crawlsift.values import MAX_VALUE_BYTES, CHUNK_BYTES, TOO_LARGE, Value, hold

# Archive packaging formats, detected from the file's magic bytes.
EMPTY = "empty"
GZIP = "gzip"
PLAIN = "plain"
OTHER = "other"
SIGNATURES = {GZIP: b"\x1f\x8b", PLAIN: b"WARC/"}

# Reasons for skipping a file or byte range. A record is `TOO_LARGE` only if its head alone exceeds the size limit.
UNREADABLE = "unreadable"
NOT_WARC = "not_warc"
CUT_OFF = "cut_off"
DAMAGED = "damaged"

_RECORD_LINE = b"\nWARC/"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_LINE_ENDS = re.compile(rb"[\r\n]*")


class Frame(NamedTuple):
    """A complete WARC record."""

    offset: int
    head: bytes
    block: Value


class SkippedRange(NamedTuple):
    """The byte range skipped between `offset` and the next record."""

    offset: int
    reason: str


class _UnreadableRangeError(Exception):
    """Raised with the offset and reason of a `SkippedRange`."""


class ArchiveReader:
    """Iterate over an archive, yielding a `Frame` per record and a `SkippedRange` per byte range without records.

    After corrupt data, reading resumes at the next valid gzip member (or line, in a plain file) that starts a record.
    Reading begins at `start` and ends before the first record at or after `stop` where another reader could start;
    `resume_at` is then set to that record's offset. If EOF is reached first, `cut_off` indicates whether the file was
    truncated inside a record or a gzip member.
    """

    def __init__(
        self,
        stream: BinaryIO,
        start: int = 0,
        stop: float = math.inf,
        limit: int = MAX_VALUE_BYTES,
    ):
        stream.seek(0)
        signature = stream.read(5)
        matching_formats = (
            name for name, prefix in SIGNATURES.items() if signature.startswith(prefix)
        )
        self.packaging = next(matching_formats, OTHER if signature else EMPTY)
        self.cut_off = False
        self.resume_at: int | None = None
        self._stream = stream
        self._file = BufferedFile(stream)
        self._stop = stop
        self._limit = limit
        # The buffer starts `_used` bytes into the data at `_origin`: a decompressed gzip member or plain bytes.
        self._buffer = bytearray()
        self._origin = start
        self._used = 0
        self._next_member = start
        self._pieces = (
            self._file.pieces(start, CHUNK_BYTES)
            if self.packaging == PLAIN
            else iter(())
        )

    def __iter__(self) -> Iterator[Frame | SkippedRange]:
        if self.packaging == OTHER:
            yield SkippedRange(0, NOT_WARC)
        is_skipping = False
        while True:
            offset = None
            try:
                self._skip_line_ends()
                offset, offset_in_member = self._place()
                head, block_length = self._take_head(offset)
                if offset >= self._stop and not offset_in_member:
                    self.resume_at = offset
                    return
                yield Frame(offset, head, self._take_block(block_length))
                is_skipping = False
            except _UnreadableRangeError as error:
                skipped_range = SkippedRange(*error.args)
                if not is_skipping:
                    yield skipped_range
                is_skipping = True
                self._skip_from(skipped_range.offset)
            except EOFError:
                self.cut_off |= offset is not None
                if self.cut_off:
                    yield SkippedRange(
                        self._origin if offset is None else offset, CUT_OFF
                    )
                return

    def _place(self) -> tuple[int, int]:
        """Return the buffer's position as a file offset and the number of decompressed bytes to skip from there."""
        return (
            (self._origin, self._used)
            if self.packaging == GZIP
            else (self._origin + self._used, 0)
        )

    def _fill(self) -> None:
        """Append the next chunk of content to the buffer. Raises EOFError if there is none."""
        while (chunk := next(self._pieces, None)) is None:
            first_byte = self.packaging == GZIP and self._file.read(
                self._next_member, 1
            )
            if not first_byte:
                raise EOFError
            if first_byte in b"\r\n":
                self._next_member += 1
                continue
            member = GzipMember(self._file, self._next_member)
            self._pieces, self._next_member, self.cut_off = (
                member.content,
                member.end,
                member.is_cut_off,
            )
            self._origin, self._used = member.offset, -len(self._buffer)
            if member.is_broken:
                raise _UnreadableRangeError(member.offset, DAMAGED)
        self._buffer += chunk

    def _drop(self, count: int) -> None:
        del self._buffer[:count]
        self._used += count

    def _skip_line_ends(self) -> None:
        self._drop(_LINE_ENDS.match(self._buffer).end())
        while not self._buffer:
            self._fill()
            self._drop(_LINE_ENDS.match(self._buffer).end())

    def _take_head(self, offset: int) -> tuple[bytes, int]:
        """Consume the record head at the start of the buffer and return it with the length of its block."""
        search_start = 0
        while (end := self._buffer.find(b"\r\n\r\n", search_start)) < 0:
            self._check_head(offset, search_start, len(self._buffer))
            search_start = max(len(self._buffer) - len(_RECORD_LINE), 0)
            self._fill()
        self._check_head(offset, search_start, end)
        length_match = _CONTENT_LENGTH.search(self._buffer, 0, end + 2)
        if not length_match:
            raise _UnreadableRangeError(offset, DAMAGED)
        head = bytes(self._buffer[:end])
        block_length = int(length_match[1])
        self._drop(end + 4)
        return head, block_length

    def _check_head(self, offset: int, start: int, end: int) -> None:
        if (
            not SIGNATURES[PLAIN].startswith(self._buffer[:5])
            or self._buffer.find(_RECORD_LINE, start, end) >= 0
        ):
            raise _UnreadableRangeError(offset, DAMAGED)
        if end > self._limit:
            raise _UnreadableRangeError(offset, TOO_LARGE)

    def _take(self, length: int) -> Iterator[bytes]:
        while length:
            if not self._buffer:
                self._fill()
            chunk = self._buffer[:length]
            self._drop(len(chunk))
            length -= len(chunk)
            yield chunk

    def _take_block(self, length: int) -> Value:
        if length <= self._limit:
            return b"".join(self._take(length))
        start, offset_in_member = self._place()

        def reread_block() -> Iterator[bytes]:
            reader = ArchiveReader(self._stream, start)
            deque(reader._take(offset_in_member), maxlen=0)
            return reader._take(length)

        return hold(lambda: self._take(length), limit=0)._replace(pieces=reread_block)

    def _skip_from(self, offset: int) -> None:
        """Advance to the first gzip member after `offset`, or to the next line that looks like a record start."""
        if self.packaging == GZIP:
            self._buffer, self._pieces = bytearray(), iter(())
            if self._origin > offset:
                self._next_member = self._origin
            return
        try:
            while (match_index := self._buffer.find(_RECORD_LINE)) < 0:
                self._drop(max(len(self._buffer) - len(_RECORD_LINE), 0))
                self._fill()
            self._drop(match_index + 1)
        except EOFError:
            self._drop(len(self._buffer))
