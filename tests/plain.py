"""Pure-Python reference implementations of the scalar Spark expressions.

Binary document formats are parsed with the library's own helpers. `test_formats.py` checks those against documents
with known text.
"""

import codecs
import email.policy
import gzip
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime
from html.entities import html5
from io import BytesIO
from typing import NamedTuple
from xml.parsers import expat

from crawlsift import media
from crawlsift.formats import compound, packages, pdf, rtf

BOM = b"\xef\xbb\xbf"
CHARSETS = (
    "utf-8",
    "iso-8859-1",
    "windows-1251",
    "windows-1252",
    "windows-1257",
    "koi8-r",
)
BLOCK_TAGS = "p|div|br|li|ul|ol|h[1-6]|article|nav|footer|header|section|table|tr|td|th|body|html"
MAGIC_BYTES = [
    (b"%PDF-", media.PDF),
    (b"GIF8", media.GIF),
    (b"{\\rtf", media.RTF),
    (bytes.fromhex("89504E47"), media.PNG),
    (bytes.fromhex("FFD8FF"), media.JPEG),
    (bytes.fromhex("504B0304"), media.ZIP),
    (bytes.fromhex("D0CF11E0"), media.COMPOUND),
    (bytes.fromhex("1F8B08"), media.GZIP),
]


def _parse_xml(payload: bytes) -> dict:
    encoding_match = re.match(rb"[^>]*encoding=.([\w.-]+)", payload)
    fragments = []
    parser = expat.ParserCreate()
    parser.CharacterDataHandler = fragments.append
    parser.StartElementHandler = parser.EndElementHandler = lambda *_: fragments.append(
        " "
    )
    try:
        parser.Parse(
            payload.removeprefix(BOM).decode(
                encoding_match[1].decode() if encoding_match else "utf-8"
            ),
            True,
        )
    except (expat.ExpatError, LookupError, ValueError):
        return {"cause": "not well-formed"}
    return {"parts": ["".join(fragments)]}


def _parse_pdf(payload: bytes) -> dict:
    def render_operation(operator: str, numbers: list, strings: list) -> str:
        gaps = [
            " " * (operator == "TJ" and number is not None and number <= -200)
            for number in numbers
        ]
        text = "".join(string or gap for string, gap in zip(strings, gaps))
        return "\n" * (operator in ("BT", "Td", "TD", "Tm", "T*", "'", '"')) + text

    pages, cause = pdf.parse_pdf(payload)
    return (
        {"cause": cause}
        if cause
        else {"parts": ["".join(render_operation(*op) for op in ops) for ops in pages]}
    )


PARSERS = {
    media.XML: _parse_xml,
    media.RSS: _parse_xml,
    media.PDF: _parse_pdf,
    media.RTF: rtf.parse_rtf,
    media.ZIP: packages.parse_package,
    media.COMPOUND: compound.parse_compound,
}


class Document(NamedTuple):
    content_type: str | None
    status: str
    text: str | None
    parts: int | None = None


def lower(text: str | None) -> str | None:
    return text and text.encode().lower().decode()


def get_header(headers: list[dict], name: str) -> str | None:
    return next(
        (
            header["value"]
            for header in headers
            if lower(header["name"]) == name.lower()
        ),
        None,
    )


def parse_url(url: str | None) -> tuple | None:
    url = (url or "").strip("".join(map(chr, range(33))))
    url = url[4:] if lower(url[:4]) == "url:" else url
    protocol, colon, rest = url.partition("#")[0].partition(":")
    if not colon or lower(protocol) not in ("http", "https", "ftp", "file"):
        return None
    path, question_mark, query = rest.partition("?")
    host = ""
    if path.startswith("//"):
        authority, slash, tail = path[2:].partition("/")
        path = slash + tail
        if authority.count("@") < 2:
            host_port = authority.rpartition("@")[2]
            host = (
                host_port[: host_port.index("]") + 1]
                if host_port[:1] == "[" and "]" in host_port
                else host_port.partition(":")[0]
            )
            if not re.fullmatch("(:[0-9]*)?", host_port[len(host) :]):
                return None
    return lower(protocol), host, path, query if question_mark else None


def build_page_key(url: str | None) -> str | None:
    parts = parse_url(url)
    return parts and "::".join("null" if part is None else part for part in parts)


def record_id(url: str | None, date: str | None) -> str | None:
    page_key = build_page_key(url)
    return (
        None
        if page_key is None or date is None
        else page_key + "::" + "".join(c for c in date if c not in "-TZ:")
    )


def parse_capture_time(date: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.\d+)?Z", date or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def sniff(payload: bytes | None) -> str | None:
    if not payload:
        return None if payload is None else media.OCTET_STREAM
    head = payload[:1024]
    for prefix, media_type in MAGIC_BYTES:
        if head.startswith(prefix):
            return media_type
    if head.removeprefix(BOM).startswith(b"<?xml"):
        root_match = re.search(
            rb"<([^!\s/>]+)([^>]*)",
            re.sub(rb"(?s)<!--.*?(-->|\Z)|<\?.*?(\?>|\Z)", b"", head),
        )
        root_tag, attributes = root_match.groups() if root_match else (b"", b"")
        is_xhtml = root_tag == b"html" and b"http://www.w3.org/1999/xhtml" in attributes
        return (
            media.RSS if root_tag == b"rss" else media.XHTML if is_xhtml else media.XML
        )
    if any(
        tag in head.lower() for tag in (b"<html", b"<!doctype html", b"<head", b"<body")
    ):
        return media.HTML
    return media.OCTET_STREAM if 0 in head else media.PLAIN


def decode(payload: bytes) -> str:
    return payload.removeprefix(BOM).decode("utf-8", "replace")


def normalize_whitespace(text: str) -> str:
    lines = (
        line.strip(" ") for line in re.sub("[ \t\r\f\xa0]+", " ", text).split("\n")
    )
    return "\n".join(line for line in lines if line)


def _decode_entity(found: re.Match) -> str:
    if not found[1].startswith("#"):
        return html5.get(found[1] + ";", found[0])
    code_point = int(found[1][2:], 16) if found[1][1] in "xX" else int(found[1][1:])
    if 128 <= code_point < 160:
        return bytes([code_point]).decode("windows-1252", "ignore") or chr(code_point)
    return chr(
        code_point
        if 0 < code_point <= 0x10FFFF and not 0xD800 <= code_point <= 0xDFFF
        else 0xFFFD
    )


def extract_html_text(html: str) -> str:
    html = re.sub("(?s)<!--.*?-->", " ", html)
    for tag in ("script", "style", "head"):
        html = re.sub(rf"(?isa)<{tag}([\s/][^>]*)?>.*?</{tag}\s*>", " ", html)
    html = re.sub(rf"(?ia)</?({BLOCK_TAGS})([\s/][^>]*)?>", "\n", html)
    html = re.sub(r"<[^>]*(>|\Z)", "", html)
    return normalize_whitespace(
        re.sub("&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);", _decode_entity, html)
    )


def document(payload: bytes | None) -> Document:
    media_type = sniff(payload)
    if media_type in (media.PLAIN, media.HTML, media.XHTML):
        return Document(
            media_type,
            "ok",
            (
                decode(payload)
                if media_type == media.PLAIN
                else extract_html_text(decode(payload))
            ),
        )
    parsed = PARSERS[media_type](payload) if media_type in PARSERS else {}
    media_type = parsed.get("content_type", media_type)
    if "parts" in parsed:
        text = "\n".join(parsed["parts"])
        return Document(
            media_type,
            "ok",
            text if media_type == media.XLSX else normalize_whitespace(text),
            len(parsed["parts"]),
        )
    failed = payload is None or "cause" in parsed
    return (
        Document(media_type, "error", None)
        if failed
        else Document(media_type, "unsupported", "")
    )


def extract_file_text(payload: bytes | None) -> str:
    text = document(payload).text
    return "FAILED" if text is None or len(text) > 100_000 else text


def transcode_to_utf8(
    payload: bytes | None, http_content_type: str | None = None
) -> bytes | None:
    """Transcode non-UTF-8 HTML, XHTML or plain text from its declared charset, falling back to Windows-1252."""
    media_type = sniff(payload)
    head = (payload or b"")[:1024].decode("latin-1")
    if media_type not in (media.PLAIN, media.HTML, media.XHTML) or payload.startswith(
        BOM
    ):
        return payload
    try:
        codecs.getincrementaldecoder("utf-8")().decode(payload)
        return payload
    except UnicodeDecodeError:
        charset_pattern = "charset=[\"']?([a-z0-9-]*)"
    matches = [
        media_type == media.XHTML
        and re.match(r"[^>]*encoding=.([\w-]*)", head.lower()),
        media_type != media.PLAIN and re.search(charset_pattern, head.lower()),
        re.search(charset_pattern, (http_content_type or "").lower()),
    ]
    return payload.decode(
        next((m[1] for m in matches if m and m[1] in CHARSETS), "windows-1252"),
        "replace",
    ).encode()


def iter_mail_parts(content: bytes | None) -> Iterator[tuple]:
    """Yield (filename, content type, status, text) for each leaf MIME part, using the standard library parser."""
    header_match = re.match(rb"(?:[!-9;-~]+:.*\n(?:[ \t].*\n)*)+\r?\n", content or b"")
    message = email.message_from_bytes(
        content if header_match else b"", policy=email.policy.default
    )
    if "From" not in message or not any(
        name in message for name in ("Date", "Subject", "MIME-Version")
    ):
        return
    parts = list(message.walk())
    boundary_pattern = "|".join(
        re.escape(part.get_boundary()) for part in parts if part.get_boundary()
    ).encode()
    boundary_suffixes = (
        re.findall(rb"(?m)^--(?:%s)(--)?[ \t\r]*$" % boundary_pattern, content)
        if boundary_pattern
        else []
    )
    for part in parts:
        declared_type = part.get_content_type()
        payload = part.get_payload(decode=True)
        filename = (
            part["Content-Disposition"].params.get("filename")
            if "Content-Disposition" in part
            else None
        )
        if part.is_multipart() or declared_type.startswith("multipart/"):
            continue
        if part is parts[-1] and boundary_suffixes[-1:] == [b""]:
            yield filename, None, "error", None
        elif declared_type in (media.PLAIN, media.HTML):
            charset = part.get_content_charset()
            text = (
                payload.decode(charset, "replace")
                if charset in CHARSETS[1:]
                else decode(payload)
            )
            yield filename, declared_type, "ok", (
                normalize_whitespace(text)
                if declared_type == media.PLAIN
                else extract_html_text(text)
            )
        else:
            yield filename, *document(payload)[:3]


def iter_archive_members(
    content: bytes | None, path_parts: tuple[str, ...] = ()
) -> Iterator[tuple]:
    doc = document(content)
    metadata = "!".join(path_parts), len(path_parts), doc.content_type
    if doc.content_type not in (media.ZIP, media.GZIP):
        yield from [(*metadata, doc.status, doc.text)] if path_parts else []
        return
    try:
        if doc.content_type == media.GZIP:
            members = [("-", gzip.decompress(content))]
        else:
            archive = zipfile.ZipFile(BytesIO(content))
            members = [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except (OSError, EOFError, RuntimeError, zlib.error, zipfile.BadZipFile):
        members = None
    if members is None or len(path_parts) == 20:
        yield *metadata, "error", None
    else:
        for name, member in members:
            yield from iter_archive_members(member, (*path_parts, name))


def parse_archive_records(
    content: bytes | None,
) -> tuple[list[tuple[int, list[dict], bytes]], bool]:
    """Return (offset, headers, block) for each complete WARC record, and whether the file is truncated."""
    data, member_offsets, is_truncated = content or b"", None, False
    if data.startswith(b"\x1f\x8b"):
        remaining, data, member_offsets = data, b"", {}
        while remaining:
            decompressor = zlib.decompressobj(31)
            member_offsets[len(data)] = len(content) - len(remaining)
            data += decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            is_truncated = not decompressor.eof
    records, position = [], 0
    while data.startswith(b"WARC/") and position < len(data):
        header_end = data.find(b"\r\n\r\n", position)
        if header_end < 0:
            return records, True
        lines = [
            line.partition(":")
            for line in data[position:header_end]
            .decode("utf-8", "replace")
            .split("\r\n")[1:]
        ]
        headers = [
            {"name": name, "value": value.strip(" \t")} for name, _, value in lines
        ]
        block_end = header_end + 4 + int(get_header(headers, "Content-Length"))
        if block_end > len(data):
            return records, True
        offset = (
            position
            if member_offsets is None
            else member_offsets[
                max(start for start in member_offsets if start <= position)
            ]
        )
        records.append((offset, headers, data[header_end + 4 : block_end]))
        position = len(data) - len(data[block_end:].lstrip(b"\r\n"))
    return records, is_truncated


def _decode_chunked(body: bytes) -> bytes:
    stream, content = BytesIO(body), b""
    while size := int(stream.readline().partition(b";")[0], 16):
        content += stream.read(size)
        stream.readline()
    return content


def parse_http_message(record_content_type: str | None, block: bytes) -> tuple:
    """Return the HTTP status code, Content-Type, Location and decoded payload of a record block."""
    if not block or not lower(record_content_type or "").startswith("application/http"):
        return None, None, None, block or None
    stream, lines = BytesIO(block), []
    while (line := stream.readline()) not in (b"", b"\n", b"\r\n"):
        lines.append(line.decode("utf-8", "replace"))
    headers = [
        {"name": line.partition(":")[0], "value": line.partition(":")[2].strip()}
        for line in lines[1:]
    ]
    payload = stream.read()
    decoders = [
        ("Transfer-Encoding", "chunked", _decode_chunked),
        ("Content-Encoding", "gzip", gzip.decompress),
    ]
    for header_name, encoding, decoder in decoders:
        try:
            payload = (
                decoder(payload)
                if lower(get_header(headers, header_name)) == encoding
                else payload
            )
        except (ValueError, OSError, EOFError, zlib.error):
            pass
    status_match = re.match(r"HTTP/\S* (\d{3})\b", "".join(lines))
    return (
        status_match and int(status_match[1]),
        get_header(headers, "Content-Type"),
        get_header(headers, "Location"),
        payload,
    )
