"""Parsers for compound files (the Office 97-2003 container) and their Word documents (see [MS-CFB] and [MS-DOC])."""

import re
from collections.abc import Callable, Iterator
from struct import iter_unpack, unpack_from

from pyspark.sql import Column

from crawlsift.formats.base import PARSED_SCHEMA, DamagedDocument, try_call, parsed
from crawlsift.media import COMPOUND, DOC, XLS
from crawlsift.schemas import STRING
from crawlsift.workers import value_udf

_LAST_SECTOR_NUMBER = 0xFFFFFFFA
_MINI_SECTOR_BYTES = 64
_STREAM_ENTRY = 2
_TYPE_BY_STREAM = {"WordDocument": DOC, "Workbook": XLS}

_WORD_SIGNATURE, _WORD_97 = 0xA5EC, 0xC0
_ENCRYPTED, _SECOND_TABLE = 0x0100, 0x0200
_SINGLE_BYTE_PIECE = 1 << 30
_FIELD_BEGIN = "\x13"
_FIELD_RESULT = "\x14"
_FIELD_END = "\x15"
# Map cell, line, page, paragraph and column marks to newlines. Strip picture, note and comment anchors.
_WORD_MARKS = str.maketrans("\x07\x0b\x0c\x0d\x0e", "\n\n\n\n\n", "\x01\x02\x05\x08")


class CompoundFile:
    """A compound file's directory. Streams are read lazily, so type detection works on files truncated after it."""

    def __init__(self, payload: bytes):
        self._payload = memoryview(payload)
        self._sector_bytes = {9: 512, 12: 4096}[payload[30]]
        directory_start, self._mini_limit, self._mini_table, difat_start = unpack_from(
            "<I4xII4xI", payload, 48
        )
        self._table = list(unpack_from("<109I", payload, 76))
        for sector_id in self._chain(
            difat_start,
            lambda sector_id: unpack_from("<I", self._sector(sector_id), -4)[0],
        ):
            self._table += unpack_from(
                f"<{self._sector_bytes // 4 - 1}I", self._sector(sector_id)
            )
        sectors = [
            self._sector(sector_id)
            for sector_id in self._chain(directory_start, self._next_sector)
        ]
        if not sectors or any(len(sector) < self._sector_bytes for sector in sectors):
            raise DamagedDocument("the directory is cut off")
        entries = list(iter_unpack("<64sHB49xII4x", b"".join(sectors)))
        self._mini_stream = entries[0][3]
        self._streams = {
            name[: name_length - 2].decode("utf-16-le", "replace"): (start_sector, size)
            for name, name_length, entry_type, start_sector, size in reversed(entries)
            if entry_type == _STREAM_ENTRY
        }
        self.media_type = next(
            (
                media_type
                for name, media_type in _TYPE_BY_STREAM.items()
                if name in self._streams
            ),
            COMPOUND,
        )

    def stream(self, name: str) -> bytes:
        if name not in self._streams:
            raise DamagedDocument(f"the stream {name} is missing")
        start_sector, size = self._streams[name]
        if size >= self._mini_limit:
            content = self._sectors_from(start_sector)
        else:
            mini_fat = self._sectors_from(self._mini_table)
            mini_stream = self._sectors_from(self._mini_stream)
            chain = self._chain(
                start_sector,
                lambda sector_id: unpack_from("<I", mini_fat, 4 * sector_id)[0],
            )
            content = b"".join(
                unpack_from("64s", mini_stream, sector_id * _MINI_SECTOR_BYTES)[0]
                for sector_id in chain
            )
        if len(content) < size:
            raise DamagedDocument(f"the stream {name} is cut off")
        return content[:size]

    def _sector(self, sector_id: int) -> memoryview:
        return self._payload[
            (sector_id + 1) * self._sector_bytes : (sector_id + 2) * self._sector_bytes
        ]

    def _next_sector(self, sector_id: int) -> int:
        index, slot = divmod(sector_id, self._sector_bytes // 4)
        return unpack_from("<I", self._sector(self._table[index]), 4 * slot)[0]

    def _sectors_from(self, start_sector: int) -> bytes:
        return b"".join(
            self._sector(sector_id)
            for sector_id in self._chain(start_sector, self._next_sector)
        )

    @staticmethod
    def _chain(sector_id: int, get_next_sector: Callable[[int], int]) -> Iterator[int]:
        seen = set()
        while sector_id <= _LAST_SECTOR_NUMBER:
            if sector_id in seen:
                raise DamagedDocument("a chain of sectors loops")
            seen.add(sector_id)
            yield sector_id
            sector_id = get_next_sector(sector_id)


def _read_word_characters(container: CompoundFile) -> str:
    """Read the main document text in piece table order, excluding the notes and page headers that follow it."""
    word_stream = container.stream("WordDocument")
    signature, version, flags = unpack_from("<HH6xH", word_stream)
    if signature != _WORD_SIGNATURE or version < _WORD_97:
        raise DamagedDocument("the document is older than Word 97")
    if flags & _ENCRYPTED:
        raise DamagedDocument("the document is encrypted")
    table_stream = container.stream("1Table" if flags & _SECOND_TABLE else "0Table")
    [body_length], [offset] = unpack_from("<I", word_stream, 0x4C), unpack_from(
        "<I", word_stream, 0x1A2
    )
    while table_stream[offset] == 1:
        offset += 3 + unpack_from("<H", table_stream, offset + 1)[0]
    piece_count = (unpack_from("<I", table_stream, offset + 1)[0] - 4) // 12
    bounds = unpack_from(f"<{piece_count + 1}I", table_stream, offset + 5)
    utf16_bytes = bytearray()
    for index in range(piece_count):
        length = max(0, min(bounds[index + 1], body_length) - bounds[index])
        [start] = unpack_from(
            "<2xI", table_stream, offset + 5 + 4 * len(bounds) + 8 * index
        )
        if start & _SINGLE_BYTE_PIECE:
            [piece] = unpack_from(
                f"{length}s", word_stream, (start - _SINGLE_BYTE_PIECE) // 2
            )
            utf16_bytes += piece.decode("windows-1252", "replace").encode("utf-16-le")
        else:
            utf16_bytes += unpack_from(f"{2 * length}s", word_stream, start)[0]
    return utf16_bytes.decode("utf-16-le", "replace")


def _extract_word_body(container: CompoundFile) -> Iterator[str]:
    visible_tokens, in_instruction = [], []
    for token in re.split(
        f"([{_FIELD_BEGIN}-{_FIELD_END}])", _read_word_characters(container)
    ):
        if token == _FIELD_BEGIN:
            in_instruction.append(True)
        elif token in (_FIELD_RESULT, _FIELD_END):
            in_instruction[-1:] = [False] if token == _FIELD_RESULT else []
        elif not any(in_instruction):
            visible_tokens.append(token)
    yield "".join(visible_tokens).translate(_WORD_MARKS)


def identify_compound(payload: bytes) -> str | None:
    container, _ = try_call(CompoundFile, payload)
    return container and container.media_type


def parse_compound(payload: bytes) -> dict:
    container, cause = try_call(CompoundFile, payload)
    if cause:
        return {"message": "cannot read the compound file's directory", "cause": cause}
    result = (
        parsed("Word document", _extract_word_body, container)
        if container.media_type == DOC
        else {}
    )
    return {"content_type": container.media_type, **result}


def detect_compound_type(payload: Column) -> Column:
    """Return a compound file's Office media type or `application/x-ole-storage`; null if its directory is unreadable."""
    return value_udf(identify_compound, STRING)(payload)


def read_compound(payload: Column) -> Column:
    """Return a compound file's media type and, for Word documents, the body with field results but no field codes."""
    return value_udf(parse_compound, PARSED_SCHEMA)(payload)
