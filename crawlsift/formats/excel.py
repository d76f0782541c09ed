"""Parse records and strings from binary Excel 97-2003 workbooks (see [MS-XLS]). `functions.cells` decodes the values."""

from collections import deque
from collections.abc import Iterator
from struct import pack, unpack_from

from pyspark.sql import Column
from pyspark.sql.types import ArrayType

from crawlsift.formats.base import DamagedDocument, try_call
from crawlsift.formats.compound import CompoundFile
from crawlsift.functions.cells import CELL_RECORDS, LABEL
from crawlsift.schemas import BYTES, INT, STRING, schema_of
from crawlsift.workers import value_udf

_RECORDS_TYPE = ArrayType(schema_of(kind=INT, data=BYTES, text=STRING))
_WORKBOOK_SCHEMA = schema_of(
    shared=ArrayType(STRING),
    sheets=ArrayType(schema_of(name=STRING, records=_RECORDS_TYPE)),
)

# Record types.
_BEGIN = 0x0809
_END = 0x000A
_CONTINUE = 0x003C
_PASSWORD = 0x002F
_SHEET = 0x0085
_SHARED_STRINGS = 0x00FC
_FORMULA_TEXT = 0x0207


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, deque[bytes]]]:
    """Yield each record of the substream at `offset` with its continuations, skipping nested substreams (charts)."""
    depth = 0
    while True:
        [record_type], chunks = unpack_from("<H", stream, offset), deque()
        while not chunks or stream[offset : offset + 2] == pack("<H", _CONTINUE):
            [length] = unpack_from("<H", stream, offset + 2)
            chunks += unpack_from(f"{length}s", stream, offset + 4)
            offset += 4 + length
        depth += (record_type == _BEGIN) - (record_type == _END)
        if depth <= 0:
            return
        if depth == 1:
            yield record_type, chunks


def _take(chunks: deque[bytes], size: int) -> bytes:
    buffer = b""
    while len(buffer) + len(chunks[0]) < size:
        buffer += chunks.popleft()
    buffer, chunks[0] = (
        buffer + chunks[0][: size - len(buffer)],
        chunks[0][size - len(buffer) :],
    )
    return buffer


def _read_string(chunks: deque[bytes], length_bytes: int = 2) -> str:
    """Read a string. Each continuation record it spans starts with a new flag for one- or two-byte characters."""

    def read_uint(size: int) -> int:
        return int.from_bytes(_take(chunks, size), "little")

    remaining_chars = read_uint(length_bytes)
    flags = read_uint(1)
    formatting_bytes = (4 * read_uint(2) if flags & 8 else 0) + (
        read_uint(4) if flags & 4 else 0
    )
    utf16_bytes = b""
    while remaining_chars:
        char_width = 1 + ((flags if chunks[0] else read_uint(1)) & 1)
        char_count = max(1, min(remaining_chars, len(chunks[0]) // char_width))
        raw_bytes = _take(chunks, char_count * char_width)
        utf16_bytes += (
            raw_bytes
            if char_width == 2
            else raw_bytes.decode("latin-1").encode("utf-16-le")
        )
        remaining_chars -= char_count
    _take(chunks, formatting_bytes)
    return utf16_bytes.decode("utf-16-le", "replace")


def _read_cell_records(stream: bytes, offset: int) -> list[tuple]:
    """Read a sheet's cell records. A formula followed by a string result is replaced by a label with that string."""
    records = []
    for record_type, chunks in _iter_records(stream, offset):
        if record_type in (LABEL, _FORMULA_TEXT):
            records.append(
                (
                    LABEL,
                    _take(chunks, 6) if record_type == LABEL else records.pop()[1],
                    _read_string(chunks),
                )
            )
        elif record_type in CELL_RECORDS:
            records.append((record_type, chunks[0], None))
    return records


def _parse_workbook(payload: bytes) -> tuple:
    stream = CompoundFile(payload).stream("Workbook")
    sheets, shared_strings = [], []
    for record_type, chunks in _iter_records(stream, 0):
        if record_type == _PASSWORD:
            raise DamagedDocument("the workbook is encrypted")
        if record_type == _SHEET:
            sheets.append(
                (
                    unpack_from("<I", _take(chunks, 6))[0],
                    _read_string(chunks, length_bytes=1),
                )
            )
        elif record_type == _SHARED_STRINGS:
            shared_strings = [
                _read_string(chunks)
                for _ in range(unpack_from("<4xI", _take(chunks, 8))[0])
            ]
    return shared_strings, [
        (name, _read_cell_records(stream, offset)) for offset, name in sheets
    ]


def parse_workbook(payload: bytes) -> tuple | None:
    return try_call(_parse_workbook, payload)[0]


def read_workbook(payload: Column) -> Column:
    """Return a workbook's `shared` strings and the cell records of its `sheets`; null if it is encrypted or corrupt."""
    return value_udf(parse_workbook, _WORKBOOK_SCHEMA)(payload)
