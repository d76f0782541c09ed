"""Builders for small test documents and archives. All content that the tests build with them is synthetic."""

import gzip
import struct
import zipfile
import zlib
from io import BytesIO

WORD_NS = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK_NS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
SLIDE_NS = (
    'xmlns:p="http://schemas.openxmlformats.org/presentationml/2006/main" '
    'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main"'
)
OPEN_NS = (
    'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
    'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
)
END_OF_CHAIN, FREE_SECTOR = 0xFFFFFFFE, 0xFFFFFFFF


def gzipped(content: bytes, level: int = 6) -> bytes:
    return gzip.compress(content, level, mtime=0)


def zip_archive(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def docx(body: str) -> bytes:
    return zip_archive(
        (
            "word/document.xml",
            f"<w:document {WORD_NS}><w:body>{body}</w:body></w:document>",
        )
    )


def paragraph(text: str) -> str:
    return f"<w:p><w:r><w:t>{text}</w:t></w:r></w:p>"


def odt(body: str) -> bytes:
    text = f"<office:body><office:text>{body}</office:text></office:body>"
    content = f"<office:document-content {OPEN_NS}>{text}</office:document-content>"
    return zip_archive(
        ("mimetype", "application/vnd.oasis.opendocument.text"),
        ("content.xml", content),
    )


def _relationships_xml(targets: list[str]) -> str:
    rels = "".join(
        f'<Relationship Id="rId{index}" Target="{target}"/>'
        for index, target in enumerate(targets)
    )
    return f"<Relationships>{rels}</Relationships>"


def xlsx(sheets: dict[str, str], shared_strings: str | None = None) -> bytes:
    """Build an XLSX file. Sheet files are numbered in reverse so a reader cannot infer their order from file names."""
    targets = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="9" r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    return zip_archive(
        (
            "xl/workbook.xml",
            f"<workbook {SHEET_NS} {LINK_NS}><sheets>{sheets_xml}</sheets></workbook>",
        ),
        ("xl/_rels/workbook.xml.rels", _relationships_xml(targets)),
        *(
            [("xl/sharedStrings.xml", f"<sst {SHEET_NS}>{shared_strings}</sst>")]
            if shared_strings
            else []
        ),
        *(
            (
                f"xl/{target}",
                f"<worksheet {SHEET_NS}><sheetData>{rows}</sheetData></worksheet>",
            )
            for target, rows in zip(targets, sheets.values())
        ),
    )


def pptx(*slides: str) -> bytes:
    targets = [
        f"/ppt/slides/slide{len(slides) - index}.xml" for index in range(len(slides))
    ]
    slide_ids = "".join(
        f'<p:sldId id="{256 + index}" r:id="rId{index}"/>'
        for index in range(len(slides))
    )
    presentation = f"<p:presentation {SLIDE_NS} {LINK_NS}><p:sldIdLst>{slide_ids}</p:sldIdLst></p:presentation>"
    return zip_archive(
        ("ppt/presentation.xml", presentation),
        ("ppt/_rels/presentation.xml.rels", _relationships_xml(targets)),
        (
            "ppt/notesSlides/notesSlide1.xml",
            f"<p:notes {SLIDE_NS}><a:p><a:r><a:t>note</a:t></a:r></a:p></p:notes>",
        ),
        *(
            (target[1:], f"<p:sld {SLIDE_NS}>{slide}</p:sld>")
            for target, slide in zip(targets, slides)
        ),
    )


def pdf_stream(content: bytes, entries: bytes = b"", deflate: bool = True) -> bytes:
    encoded = zlib.compress(content) if deflate else content
    entries += b" /Filter /FlateDecode" if deflate else b""
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (
        len(encoded),
        entries,
        encoded,
    )


def pdf_objects(
    objects: dict[int, bytes], trailer: bytes | None = b"/Root 1 0 R"
) -> bytes:
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return (
        b"%PDF-1.5\n"
        + body
        + (b"trailer\n<< %s >>\n" % trailer if trailer else b"")
        + b"startxref\n0\n%%EOF\n"
    )


def pdf(
    *contents: bytes,
    to_unicode: bytes | None = None,
    extra: dict[int, bytes] | None = None,
) -> bytes:
    """Build a PDF with its page objects stored in reverse order.

    Font F1 has no ToUnicode CMap and F2 uses `to_unicode`. Object 6 is reserved for the form XObject X1.
    """
    page_ids = [10 + 2 * index for index in range(len(contents))]
    resources = (
        b"/Resources << /Font << /F1 3 0 R /F2 4 0 R >> /XObject << /X1 6 0 R >> >>"
    )
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] %s >>"
        % (b" ".join(b"%d 0 R" % page_id for page_id in page_ids), resources),
        3: b"<< /Type /Font /BaseFont /Helvetica >>",
        4: b"<< /Type /Font /Subtype /Type0 /ToUnicode 5 0 R >>",
        5: pdf_stream(to_unicode or b""),
    }
    for page_id, content in reversed(list(zip(page_ids, contents))):
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = pdf_stream(content)
    return pdf_objects(objects | (extra or {}))


def pdf_page_content(*lines: tuple) -> bytes:
    """Build a page content stream that draws each `(x, y, text)` or `(x, y, text, size)`."""
    return b"\n".join(
        b"BT /F1 %d Tf 1 0 0 1 %d %d Tm (%s) Tj ET"
        % (size[0] if size else 10, x, y, text.encode("windows-1252"))
        for x, y, text, *size in lines
    )


def compound_file(streams: dict[str, bytes]) -> bytes:
    """Build an OLE compound file with the FAT and directory first. Streams under 4,096 bytes use the mini stream."""
    directory_sectors = (len(streams) + 4) // 4
    fat = [0xFFFFFFFD, *range(2, directory_sectors + 1), END_OF_CHAIN]
    sectors = bytearray()
    mini_fat = []
    mini_stream = bytearray()

    def allocate(
        content: bytes, allocation_table: list[int], buffer: bytearray, sector_size: int
    ) -> int:
        start = len(allocation_table)
        count = -(-len(content) // sector_size)
        allocation_table += [*range(start + 1, start + count), END_OF_CHAIN][:count]
        buffer += content.ljust(count * sector_size, b"\0")
        return start if count else END_OF_CHAIN

    def pack_entry(
        name: str,
        kind: int,
        start: int,
        size: int,
        sibling: int,
        child: int = FREE_SECTOR,
    ) -> bytes:
        encoded = (name + "\0").encode("utf-16-le")
        return struct.pack(
            "<64sHBB3I36xII4x",
            encoded,
            len(encoded),
            kind,
            1,
            FREE_SECTOR,
            sibling,
            child,
            start,
            size,
        )

    entries = b""
    for stream_id, (name, content) in enumerate(streams.items(), 1):
        destination = (
            (mini_fat, mini_stream, 64) if len(content) < 4096 else (fat, sectors, 512)
        )
        sibling = stream_id + 1 if stream_id < len(streams) else FREE_SECTOR
        entries += pack_entry(
            name, 2, allocate(content, *destination), len(content), sibling
        )
    root = pack_entry(
        "Root Entry",
        5,
        allocate(bytes(mini_stream), fat, sectors, 512),
        len(mini_stream),
        FREE_SECTOR,
        1,
    )
    mini_fat_start = allocate(
        struct.pack(f"<{len(mini_fat)}I", *mini_fat), fat, sectors, 512
    )
    header = bytes.fromhex("d0cf11e0a1b11ae1") + struct.pack(
        "<16x5H10x9I",
        0x3E,
        3,
        0xFFFE,
        9,
        6,
        1,
        1,
        0,
        4096,
        mini_fat_start,
        1,
        END_OF_CHAIN,
        0,
        0,
    )
    return b"".join(
        [
            header.ljust(512, b"\xff"),
            struct.pack(f"<{len(fat)}I", *fat).ljust(512, b"\xff"),
            (root + entries).ljust(512 * directory_sectors, b"\0"),
            sectors,
        ]
    )


def word97(
    *pieces: str,
    notes: str = "",
    flags: int = 0x0200,
    version: int = 0xC1,
    size: int = 0,
) -> bytes:
    """Build a Word 97 document with `notes` following the body text.

    Text pieces are stored in reverse order, encoded as Windows-1252 where possible and UTF-16 otherwise.
    """
    main_stream, offsets = bytearray(1024), {}
    for index, piece in reversed(list(enumerate([*pieces, notes]))):
        is_cp1252 = (
            piece.encode("windows-1252", "ignore").decode("windows-1252") == piece
        )
        offsets[index] = (
            2 * len(main_stream) + (1 << 30) if is_cp1252 else len(main_stream)
        )
        main_stream += piece.encode("windows-1252" if is_cp1252 else "utf-16-le")
    bounds = [0]
    for piece in [*pieces, notes]:
        bounds.append(bounds[-1] + len(piece.encode("utf-16-le")) // 2)
    descriptors = b"".join(
        struct.pack("<HIH", 0, offsets[index], 0) for index in sorted(offsets)
    )
    piece_table = struct.pack(f"<{len(bounds)}I", *bounds) + descriptors
    table = (
        b"\0" * 7
        + b"\x01\x02\x00xx\x02"
        + struct.pack("<I", len(piece_table))
        + piece_table
    )
    struct.pack_into("<HH6xH", main_stream, 0, 0xA5EC, version, flags)
    struct.pack_into("<I", main_stream, 0x4C, bounds[-2])
    struct.pack_into("<II", main_stream, 0x1A2, 7, len(table) - 7)
    return compound_file(
        {
            "1Table": table.ljust(size, b"\0"),
            "WordDocument": bytes(main_stream).ljust(size, b"\0"),
        }
    )


def build_biff_record(record_type: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def build_biff_cell(record_type: int, row: int, column: int, data: bytes) -> bytes:
    return build_biff_record(record_type, struct.pack("<HHH", row, column, 0) + data)


def build_xls(sheets: dict[str, bytes], workbook_records: bytes = b"") -> bytes:
    bof = build_biff_record(0x0809, bytes(16))
    eof = build_biff_record(0x000A)
    offset = len(bof + workbook_records + eof) + sum(12 + len(name) for name in sheets)
    sheet_entries = body = b""
    for name, records in sheets.items():
        sheet_entries += build_biff_record(
            0x0085,
            struct.pack("<IHBB", offset + len(body), 0, len(name), 0) + name.encode(),
        )
        body += bof + records + eof
    return compound_file(
        {"Workbook": bof + sheet_entries + workbook_records + eof + body}
    )


def build_http_response(
    body: bytes, *headers: str, status: str = "200 OK", line_end: str = "\r\n"
) -> bytes:
    return line_end.join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body


def encode_chunked(body: bytes, size: int = 7) -> bytes:
    chunks = [body[start : start + size] for start in range(0, len(body), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def warc_record(
    block: bytes,
    uri: str | None = "http://a.example/",
    content_type: str | None = "application/http; msgtype=response",
    date: str | None = "2021-03-04T05:06:07Z",
    extra: tuple[str, ...] = (),
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "Content-Type": content_type,
    }
    lines = [
        "WARC/1.0",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        *extra,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def make_warc_record(
    offset: int,
    payload: bytes | None = b"text",
    headers: dict | list | None = None,
    **overrides,
) -> dict:
    """Build a `warc_records` row for a valid response, then apply any column `overrides`."""
    pairs = headers.items() if isinstance(headers, dict) else headers or []
    return {
        "file_name": "a.warc",
        "file_offset": offset,
        "record_id": f"<urn:{offset}>",
        "warc_type": "response",
        "target_uri": f"http://a.example/{offset}",
        "warc_date": "2021-03-04T05:06:07Z",
        "record_content_type": "application/http; msgtype=response",
        "headers": [{"name": name, "value": value} for name, value in pairs],
        "http_status": 200,
        "http_content_type": None,
        "http_location": None,
        "payload": payload,
    } | overrides
