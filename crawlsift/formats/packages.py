"""Text extraction for zipped XML office formats: DOCX, XLSX, PPTX and ODT."""

import posixpath
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile, ZipInfo

from pyspark.sql import Column

from crawlsift.formats.base import PARSED_SCHEMA, DamagedDocument, try_call, parsed
from crawlsift.media import DOCX, ODT, PPTX, XLSX, ZIP
from crawlsift.schemas import STRING
from crawlsift.values import MAX_VALUE_BYTES
from crawlsift.workers import value_udf


class ElementTextRules(NamedTuple):
    """Text extraction rules for a format's XML elements, keyed by local name."""

    holding_text: set[str]
    hidden: set[str]
    separators: dict[str, str]
    characters: dict[str, str] = {}


_DOCX_RULES = ElementTextRules(
    holding_text={"t"},
    hidden={"pPr", "del", "moveFrom", "Fallback"},
    separators={"p": "\n", "br": "\n", "cr": "\n", "tab": " ", "ptab": " "},
    characters={"noBreakHyphen": "-"},
)
_ODT_RULES = ElementTextRules(
    holding_text={"p", "h"},
    hidden={"tracked-changes", "note", "annotation", "binary-data", "desc"},
    separators={"p": "\n", "h": "\n", "line-break": "\n", "tab": " ", "s": " "},
)
_SLIDE_RULES = ElementTextRules(
    holding_text={"t"}, hidden={"Fallback"}, separators={"p": "\n", "br": "\n"}
)
_CELL_STRING_RULES = ElementTextRules(holding_text={"t"}, hidden={"rPh"}, separators={})


def _read_member(package: ZipFile, member: ZipInfo) -> bytes:
    if member.file_size > MAX_VALUE_BYTES:
        raise DamagedDocument(
            f"{member.filename} inflates to more than a Spark value can hold"
        )
    return package.read(member)


def _parse_member_xml(package: ZipFile, name: str) -> Element:
    return fromstring(_read_member(package, package.getinfo(name)))


def _extract_text(root: Element, rules: ElementTextRules) -> str:
    """Extract the text under `root`. An explicit stack of pending elements and strings avoids the recursion limit."""
    fragments, stack = [], [(root, False)]
    while stack:
        item, within_text = stack.pop()
        if isinstance(item, str):
            fragments.append(item)
        elif (name := item.tag.rpartition("}")[2]) not in rules.hidden:
            within_text |= name in rules.holding_text
            separator = rules.separators.get(name, "")
            fragments += (
                separator,
                rules.characters.get(name, ""),
                within_text and item.text or "",
            )
            stack.append((separator, False))
            for child in reversed(item):
                stack += (within_text and child.tail or "", False), (child, within_text)
    return "".join(fragments)


def _iter_referenced_members(
    package: ZipFile, main_path: str, entry_xpath: str
) -> Iterator[tuple[Element, Element]]:
    """Yield each sheet or slide entry in the main member, paired with the parsed member it references."""
    folder, name = posixpath.split(main_path)
    entries = _parse_member_xml(package, main_path).findall(entry_xpath)
    relationships = (
        _parse_member_xml(package, f"{folder}/_rels/{name}.rels") if entries else []
    )
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    for entry in entries:
        [rel_id] = (value for key, value in entry.items() if key.endswith("}id"))
        yield entry, _parse_member_xml(
            package,
            posixpath.normpath(posixpath.join(folder, targets[rel_id])).lstrip("/"),
        )


def _extract_docx_body(package: ZipFile) -> Iterator[str]:
    yield _extract_text(_parse_member_xml(package, "word/document.xml"), _DOCX_RULES)


def _extract_odt_body(package: ZipFile) -> Iterator[str]:
    yield "".join(
        _extract_text(body, _ODT_RULES)
        for body in _parse_member_xml(package, "content.xml").findall("{*}body")
    )


def _extract_slides(package: ZipFile) -> Iterator[str]:
    for _, slide in _iter_referenced_members(
        package, "ppt/presentation.xml", "{*}sldIdLst/{*}sldId"
    ):
        yield _extract_text(slide, _SLIDE_RULES)


def _sort_cells_by_column(cells: list[Element]) -> list[Element]:
    """Sort a row's cells by address (only the column letters differ). Keep document order if any address is missing."""
    has_addresses = all("r" in cell.attrib for cell in cells)
    return (
        sorted(cells, key=lambda cell: (len(cell.get("r")), cell.get("r")))
        if has_addresses
        else cells
    )


def _extract_sheets(package: ZipFile) -> Iterator[str]:
    shared_strings: list[str] = []

    def get_cell_value(cell: Element) -> str:
        cell_type = cell.get("t")
        raw_value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return _extract_text(cell, _CELL_STRING_RULES)
        if cell_type == "b" and raw_value:
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "s" and raw_value:
            if not shared_strings:
                shared_strings.extend(
                    _extract_text(item, _CELL_STRING_RULES)
                    for item in _parse_member_xml(package, "xl/sharedStrings.xml")
                )
            return shared_strings[int(raw_value)]
        return raw_value

    for entry, sheet in _iter_referenced_members(
        package, "xl/workbook.xml", "{*}sheets/{*}sheet"
    ):
        rows = (
            _sort_cells_by_column(row.findall("{*}c"))
            for row in sheet.iterfind("{*}sheetData/{*}row")
        )
        lines = ("\t".join(filter(None, map(get_cell_value, cells))) for cells in rows)
        yield "\n".join([entry.get("name", ""), *filter(None, lines)])


_TYPE_BY_MEMBER = {
    "word/document.xml": DOCX,
    "xl/workbook.xml": XLSX,
    "ppt/presentation.xml": PPTX,
}
_READERS = {
    DOCX: _extract_docx_body,
    ODT: _extract_odt_body,
    XLSX: _extract_sheets,
    PPTX: _extract_slides,
}


def open_package(payload: bytes) -> tuple[ZipFile, str]:
    """Open a zip file and return it with the media type detected from its members."""
    package = ZipFile(BytesIO(payload))
    names = set(package.namelist())
    for name, media_type in _TYPE_BY_MEMBER.items():
        if name in names:
            return package, media_type
    declared_type, _ = try_call(
        lambda: _read_member(package, package.getinfo("mimetype")).strip().decode()
    )
    return package, ODT if declared_type == ODT else ZIP


def identify_package(payload: bytes) -> str | None:
    package_and_type, _ = try_call(open_package, payload)
    return package_and_type and package_and_type[1]


def parse_package(payload: bytes) -> dict:
    package_and_type, cause = try_call(open_package, payload)
    if cause:
        return {"message": "cannot read the zip directory", "cause": cause}
    package, media_type = package_and_type
    result = (
        parsed("office document", _READERS[media_type], package)
        if media_type in _READERS
        else {}
    )
    return {"content_type": media_type, **result}


def detect_package_type(payload: Column) -> Column:
    """Return a zip file's office media type or `application/zip`; null if its directory is unreadable."""
    return value_udf(identify_package, STRING)(payload)


def read_package(payload: Column) -> Column:
    """Return a zip file's media type and, for office documents, the text of the body, slides or sheets.

    Deleted text, notes, comments, page headers and metadata are excluded. Each sheet is rendered as its name followed
    by one line of tab-separated stored values per non-empty row.
    """
    return value_udf(parse_package, PARSED_SCHEMA)(payload)
