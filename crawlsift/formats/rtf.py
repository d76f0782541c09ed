"""Text extraction for Rich Text Format (RTF) documents."""

import codecs
import re
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column

from crawlsift.formats.base import PARSED_SCHEMA, DamagedDocument, parsed
from crawlsift.workers import value_udf

_TOKEN = re.compile(
    rb"\\([a-zA-Z]+)(-?\d+)? ?|((?:[^\\{}\r\n]++|\\'[0-9a-fA-F]{2})++)|\\(.)|([{}])",
    re.DOTALL,
)
_CODE_PAGE = re.compile(rb"(?<!\\)\\ansicpg(\d+)")

# Control words and symbols that map to text, followed by the destinations that have no visible text.
_TEXT_BY_CONTROL = {
    b"par": "\n",
    b"line": "\n",
    b"row": "\n",
    b"tab": " ",
    b"cell": " ",
    b"~": " ",
    b"{": "{",
    b"}": "}",
    b"\\": "\\",
}
_HIDDEN_DESTINATIONS = {b"*", b"fonttbl", b"colortbl", b"stylesheet", b"info", b"pict"}

# Windows code pages whose Python codec is not named `cp<number>`.
_CODECS = {
    10000: "mac-roman",
    10006: "mac-greek",
    10007: "mac-cyrillic",
    10029: "mac-latin2",
    10079: "mac-iceland",
    10081: "mac-turkish",
    20866: "koi8-r",
    21866: "koi8-u",
    **{28590 + part: f"iso-8859-{part}" for part in (*range(1, 10), 13, 15)},
    51932: "euc-jp",
    51949: "euc-kr",
    54936: "gb18030",
}


def _detect_codec(payload: bytes) -> str:
    """Return the codec for the declared code page, falling back to Windows-1252 if it is missing or unknown."""
    match = _CODE_PAGE.search(payload)
    code_page = int(match[1]) if match else 1252
    try:
        return codecs.lookup(_CODECS.get(code_page, f"cp{code_page}")).name
    except LookupError:
        return "cp1252"


def _iter_visible_fragments(payload: bytes) -> Iterator[bytes | str]:
    """Yield visible text as bytes in the document's code page, or as str when a control word or symbol produces it."""
    group_stack: list[tuple[bool, int]] = []
    is_hidden = False
    fallback_length = 1
    skip_count = 0
    position = 0
    while token := _TOKEN.search(payload, position):
        position = token.end()
        word, parameter, text, symbol, brace = token.groups()
        control = word or symbol
        if brace == b"{":
            group_stack.append((is_hidden, fallback_length))
            skip_count = 0
        elif brace:
            (is_hidden, fallback_length), skip_count = group_stack.pop(), 0
            if not group_stack:
                return
        elif control == b"bin":
            position += max(0, int(parameter or 0))
        elif is_hidden or control in _HIDDEN_DESTINATIONS:
            is_hidden = True
        elif text:
            text_bytes = (
                text.replace(b"\\'", b"\\x").decode("unicode-escape").encode("latin-1")
            )
            yield text_bytes[skip_count:]
            skip_count = max(0, skip_count - len(text_bytes))
        elif skip_count:
            skip_count -= 1
        elif control == b"u" and parameter:
            yield chr(int(parameter) & 0xFFFF)
            skip_count = fallback_length
        elif control == b"uc":
            fallback_length = max(0, int(parameter or 1))
        elif control in _TEXT_BY_CONTROL:
            yield _TEXT_BY_CONTROL[control]
    raise DamagedDocument("the outermost group never closes")


def _extract_body(payload: bytes) -> Iterator[str]:
    codec = _detect_codec(payload)
    code_units = "".join(
        (
            b"".join(fragments).decode(codec, "replace")
            if fragment_type is bytes
            else "".join(fragments)
        )
        for fragment_type, fragments in groupby(_iter_visible_fragments(payload), type)
    )
    yield code_units.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def parse_rtf(payload: bytes) -> dict:
    return parsed("RTF document", _extract_body, payload)


def read_rtf(payload: Column) -> Column:
    """Extract the visible text, skipping font, colour and style tables, document metadata and images."""
    return value_udf(parse_rtf, PARSED_SCHEMA)(payload)
