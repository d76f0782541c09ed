"""Parse text strings and their surrounding operators from PDF content streams (ISO 32000, chapter 9).

Line breaks, word spacing and positions are derived from them by the expressions in `functions.pdf`.
"""

from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Callable
from struct import unpack_from

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crawlsift.formats.base import DamagedDocument, try_call, build_parsed_column
from crawlsift.formats.pdf_syntax import PdfFile, iter_statements
from crawlsift.functions.pdf import (
    OPERATORS,
    SHOW_TEXT_OPERATORS,
    STEP_SCHEMA,
    page_text,
)
from crawlsift.schemas import STRING, schema_of
from crawlsift.values import MAX_VALUE_BYTES
from crawlsift.workers import streaming_value_udf, value_udf

_DRAWING_SCHEMA = schema_of(pages=ArrayType(ArrayType(STEP_SCHEMA)), cause=STRING)
# Size of one step in a Spark value, excluding its strings.
_STEP_BYTES = 128
_WINDOWS_1252 = dict(enumerate(bytes(range(256)).decode("windows-1252", "replace")))
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def _build_decoder(to_unicode: bytes) -> Callable[[bytes], str]:
    """Build a decoder from a font's ToUnicode CMap. Unmapped single-byte codes fall back to Windows-1252."""
    cmap: dict[bytes, bytes] = {}
    for operator, entries, _ in iter_statements(to_unicode):
        if operator == b"endbfchar":
            cmap.update(zip(entries[::2], entries[1::2]))
        elif operator == b"endbfrange":
            for low, high, target in zip(entries[::3], entries[1::3], entries[2::3]):
                if len(high) > 2:
                    raise DamagedDocument("a font has codes of more than two bytes")
                codes = range(int.from_bytes(low), int.from_bytes(high) + 1)
                if isinstance(target, bytes):
                    target = [
                        (int.from_bytes(target) + offset).to_bytes(len(target))
                        for offset in range(len(codes))
                    ]
                cmap.update(zip((code.to_bytes(len(low)) for code in codes), target))
    text_by_code = {
        int.from_bytes(code): target.decode("utf-16-be", "replace")
        for code, target in cmap.items()
    }
    if all(len(code) == 1 for code in cmap):
        single_byte_map = _WINDOWS_1252 | text_by_code
        return lambda data: charmap_decode(data, "strict", single_byte_map)[0]
    lookup_code = defaultdict(lambda: _REPLACEMENT_CHAR, text_by_code).__getitem__
    return lambda data: "".join(
        map(lookup_code, unpack_from(f">{len(data) // 2}H", data))
    ) + _REPLACEMENT_CHAR * (len(data) % 2)


def _parse_steps(
    pdf: PdfFile, content: bytes, resources: dict, cache: dict, size: int = 0
) -> tuple[list[tuple], int]:
    """Return the steps of a page or form, and `size` plus their byte size. `cache` avoids reparsing fonts and forms."""
    steps, decoder_stack = [], [cache[id(None)]]
    for name, operands, _ in iter_statements(content):
        operator, strings = name.decode("latin-1"), ()
        if operator in SHOW_TEXT_OPERATORS:
            operands = operands[-1] if operator == "TJ" else operands[-1:]
            strings = [
                decoder_stack[-1](item) if isinstance(item, bytes) else None
                for item in operands
            ]
            size += sum(map(len, filter(None, strings)))
        elif operator == "Tf":
            cmap = pdf.resolve(resources, "Font", operands[0], "ToUnicode")
            if id(cmap) not in cache:
                cache[id(cmap)] = _build_decoder(
                    pdf.stream(cmap) if isinstance(cmap, dict) else b""
                )
            decoder_stack[-1] = cache[id(cmap)]
        elif operator == "q":
            decoder_stack.append(decoder_stack[-1])
        elif operator == "Q" and len(decoder_stack) > 1:
            decoder_stack.pop()
        elif operator == "Do" and (form := pdf.form(resources, operands[0])):
            form_resources = pdf.resolve(form, "Resources") or resources
            if (key := (id(form), id(form_resources))) not in cache:
                form_steps, form_size = _parse_steps(
                    pdf, pdf.stream(form), form_resources, cache, 3 * _STEP_BYTES
                )
                wrapped_steps = [
                    ("q", (), ()),
                    ("cm", _numeric_operands(pdf.listed(form, "Matrix")), ()),
                    *form_steps,
                    ("Q", (), ()),
                ]
                cache[key] = (
                    (wrapped_steps, form_size)
                    if any(texts for _, _, texts in form_steps)
                    else ([], 0)
                )
            steps += cache[key][0]
            size += cache[key][1]
        if operator in OPERATORS:
            steps.append((operator, _numeric_operands(operands), strings))
            size += _STEP_BYTES
        if size > MAX_VALUE_BYTES:
            raise DamagedDocument("the pages draw more than a Spark value can hold")
    return steps, size


def _numeric_operands(operands: list) -> list[float | None]:
    return [item if isinstance(item, float) else None for item in operands]


def page_steps(payload: bytes) -> list[list[tuple]]:
    pdf = PdfFile(payload)
    cache = {id(None): _build_decoder(b"")}
    pages = []
    size = 0
    for content, resources in pdf.pages():
        steps, size = _parse_steps(pdf, content, resources, cache, size)
        pages.append(steps)
    return pages


def parse_pdf(payload: bytes) -> tuple:
    return try_call(page_steps, payload)


def read_drawing(payload: Column) -> Column:
    """Return each page's steps in `pages`, or only the failure `cause` if the file is encrypted, truncated or corrupt."""
    return value_udf(parse_pdf, _DRAWING_SCHEMA)(payload)


def stream_drawing(payload: Column) -> Column:
    """Lower-memory variant of `read_drawing`, for pipeline steps that parse only PDFs."""
    return streaming_value_udf(parse_pdf, _DRAWING_SCHEMA)(payload)


def pdf_parts(payload: Column, drawing: Column) -> Column:
    return build_parsed_column(
        "PDF file",
        F.transform(drawing["pages"], lambda steps: page_text(steps)),
        drawing["cause"],
    )
