"""Minimal PDF syntax parser (ISO 32000, chapter 7), covering only what is needed to read page content."""

import re
import zlib
from binascii import unhexlify
from collections.abc import Iterator
from typing import NamedTuple

from crawlsift.formats.base import DamagedDocument, try_call
from crawlsift.values import MAX_VALUE_BYTES

_TOKEN = re.compile(
    rb"""[\s\0]*+
    (?: / (?P<name> [^\s\0()<>\[\]{}/%]*+ )
      | \( (?P<literal> [^()\\]*+ (?: \\. [^()\\]*+ )*+ ) \)
      | < (?P<hex> [0-9a-fA-F\s]*+ ) >
      | (?P<operator> [A-Za-z'"] [^\s\0()<>\[\]{}/%]*+ )
      | (?P<link> \d++ ) \s++ \d++ \s++ R \b
      | (?P<number> [+-]? (?: \d++ \.? \d*+ | \.\d++ ) )
      | (?P<open> << | \[ )
      | (?P<close> >> | \] )
      | (?P<nested> \( )
      | (?P<ignored> %[^\r\n]*+ | .? ) )""",
    re.VERBOSE | re.DOTALL,
)
_PARENTHESIS = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
_ESCAPED = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\r\n": b"",
    b"\r": b"",
    b"\n": b"",
}
_ESCAPED |= {
    b"%0*o" % (width, code): bytes([code & 0xFF])
    for width in (1, 2, 3)
    for code in range(8**width)
}
_INLINE_IMAGE_END = re.compile(rb"\sEI(?!\S)|\Z")
_SECTION = re.compile(rb"(?<!\d)(\d++)\s++\d++\s++obj|trailer(?=\s*+<<)")
_SECTION_END = re.compile(rb">>\s*+stream|(?=%s)|\Z" % _SECTION.pattern)
_STREAM_START = re.compile(rb"\r?\n?")
_STREAM_END = re.compile(rb"\s*endstream")


class Link(NamedTuple):
    """An indirect reference to a PDF object, by object number."""

    number: int


def _unescape(literal: bytes) -> bytes:
    parts = _ESCAPE.split(literal)
    parts[1::2] = map(_ESCAPED.get, parts[1::2], parts[1::2])
    return b"".join(parts)


def _find_closing_parenthesis(data: bytes, position: int) -> int:
    depth = 1
    for match in _PARENTHESIS.finditer(data, position):
        depth += (match[0] == b"(") - (match[0] == b")")
        if not depth:
            return match.start()
    raise DamagedDocument("a string never closes")


def iter_statements(data: bytes) -> Iterator[tuple[bytes, list, int]]:
    """Yield (operator, operands, end offset) tuples. PDF names are parsed as str and PDF strings as bytes."""
    operands: list = []
    container_stack: list[list] = []
    tokens = _TOKEN.finditer(data)
    while token := next(tokens, None):
        token_type = token.lastgroup
        text = token[token_type]
        if token_type == "operator" and not container_stack:
            yield text, operands, token.end()
            operands = []
            if text == b"ID":
                tokens = _TOKEN.finditer(
                    data, _INLINE_IMAGE_END.search(data, token.end()).end()
                )
        elif token_type == "number":
            operands.append(float(text))
        elif token_type == "name":
            operands.append(text.decode("latin-1"))
        elif token_type == "hex":
            digits = b"".join(text.split())
            operands.append(unhexlify(digits + b"0" * (len(digits) % 2)))
        elif token_type == "literal":
            operands.append(_unescape(text))
        elif token_type == "link":
            operands.append(Link(int(text)))
        elif token_type == "open":
            container_stack.append(operands)
            operands = []
        elif token_type == "close":
            items, operands = operands, container_stack.pop()
            operands.append(
                items if text == b"]" else dict(zip(items[::2], items[1::2]))
            )
        elif token_type == "operator":
            operands.append(None)
        elif token_type == "nested":
            end = _find_closing_parenthesis(data, token.end())
            operands.append(_unescape(data[token.end() : end]))
            tokens = _TOKEN.finditer(data, end + 1)


class PdfFile:
    """A PDF's objects, located by a full scan because crawled files often have a broken cross-reference table."""

    def __init__(self, data: bytes):
        if b"%%EOF" not in data[-1024:]:
            raise DamagedDocument("the file has no end marker")
        self._objects: dict[int, object] = {}
        self._trailer: dict = {}
        position = 0
        last_stream_end = data.rfind(b"endstream") + len(b"endstream")
        while section := _SECTION.search(data, position):
            end, _ = try_call(self._read_section, data, section, last_stream_end)
            position = end or section.end()
        if self._trailer.get("Encrypt") is not None:
            raise DamagedDocument("the file is encrypted")

    def _read_section(
        self, data: bytes, section: re.Match, last_stream_end: int
    ) -> int:
        """Parse an object or trailer and return its end offset.

        An unterminated object ends at the next header, which avoids repeatedly scanning the same bytes.
        """
        body = data[section.end() : _SECTION_END.search(data, section.end()).end()]
        operator, operands, length = next(iter_statements(body + b"\nendobj"))
        position = section.end() + min(length, len(body))
        value = operands[0] if operands else None
        if not section[1]:
            self._trailer.update(value)
            return position
        if operator == b"stream":
            start = _STREAM_START.match(data, position).end()
            length = value.get("Length")
            is_valid_length = (
                isinstance(length, float)
                and length >= 0
                and _STREAM_END.match(data, start + int(length))
            )
            position = (
                start + int(length)
                if is_valid_length
                else data.index(b"endstream", start, last_stream_end)
            )
            value[b"stream"] = data[start:position]
            if value.get("Type") == "XRef":
                self._trailer.update(value)
            elif value.get("Type") == "ObjStm":
                try_call(self._unpack, value)
        self._objects[int(section[1])] = value
        return position

    def _unpack(self, stream_dict: dict) -> None:
        _, [items], _ = next(
            iter_statements(b"[" + self.stream(stream_dict) + b"\n] end")
        )
        header_length = 2 * int(stream_dict["N"])
        self._objects.update(
            zip(map(int, items[:header_length:2]), items[header_length:])
        )

    def resolve(self, value, *keys: str):
        """Look up the optional key path in `value`, resolving indirect references. Return None if a key is missing."""
        if isinstance(value, Link):
            if value.number not in self._objects:
                raise DamagedDocument(f"object {value.number} is missing")
            value = self._objects[value.number]
        return (
            self.resolve(value.get(keys[0]), *keys[1:])
            if keys and value is not None
            else value
        )

    def listed(self, value, *keys: str) -> list:
        """Like `resolve`, but normalize a missing entry, a single value or an array to a list."""
        entry = self.resolve(value, *keys)
        return (
            [self.resolve(item) for item in entry]
            if isinstance(entry, list)
            else [entry] if entry else []
        )

    def form(self, resources: dict, name: str) -> dict | None:
        """Return the named form XObject, or None for an image. Missing XObjects are treated as images."""
        xobject, _ = try_call(self.resolve, resources, "XObject", name)
        return (
            xobject
            if isinstance(xobject, dict) and xobject.get("Subtype") == "Form"
            else None
        )

    def stream(self, stream_dict: dict) -> bytes:
        content = stream_dict[b"stream"]
        for name in self.listed(stream_dict, "Filter"):
            if name != "FlateDecode":
                raise DamagedDocument(f"the filter {name} is not supported")
            decompressor = zlib.decompressobj()
            content = decompressor.decompress(content, MAX_VALUE_BYTES)
            if not decompressor.eof:
                raise DamagedDocument("a stream is cut off or too large")
        return content

    def pages(self) -> Iterator[tuple[bytes, dict]]:
        """Yield the content and resources of each page, in page tree order."""
        [root] = self.listed(self._trailer, "Root", "Pages")
        stack, visited = [(root, {})], set()
        while stack:
            node, inherited_resources = stack.pop()
            resources = self.resolve(node, "Resources") or inherited_resources
            if "Kids" not in node:
                yield b"\n".join(
                    map(self.stream, self.listed(node, "Contents"))
                ), resources
            elif id(node) in visited:
                raise DamagedDocument("the page tree loops")
            else:
                visited.add(id(node))
                stack += [
                    (child, resources) for child in reversed(self.listed(node, "Kids"))
                ]
