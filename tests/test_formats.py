"""Text extraction tests on synthetic documents with known text. Some are deliberately corrupted."""

import hashlib
import random
import struct
import time
import zipfile

import pytest

from crawlsift import media
from crawlsift.formats.pdf import parse_pdf
from crawlsift.operators import containers
from crawlsift.operators.containers import MAX_DEPTH, unpack_containers
from crawlsift.operators.documents import with_text
from crawlsift.operators.other_formats import UTF16_TEXT, extract_other_format_texts
from crawlsift.schemas import FILE_SCHEMA
from crawlsift.values import LIMIT_SETTING
from tests import builders as build
from tests.support import assert_same_rows, create_df

XML_DECLARATION = b'<?xml version="1.0"?>'
TO_UNICODE_CMAP = b"""/CIDSystemInfo << /Registry (x) >> def
    2 beginbfchar <0001> <00660069> <0002> <D83EDDED> endbfchar
    2 beginbfrange <0010> <0012> <0430> <0020> <0021> [<0041> <0042>] endbfrange"""
SHARED_STRINGS = "<si><t> kept </t></si><si><r><t>ru</t></r><r><t>ns</t></r><rPh><t>phonetic</t></rPh></si>"
PDF_OBJECT_STREAM = b"1 0 2 18 3 36 << /Pages 2 0 R >> << /Kids [3 0 R] >> << /Contents [4 0 R 5 0 R] /A true >>"
WORD_DOC = build.word97("whole", size=4096)

# This email and its addresses are synthetic test data.
MAIL = b"""date: today
FROM: a@a.example
Content-Type: Multipart/Mixed; note="; boundary=no";
\tboundary="b (1)"

preamble
--b (1)

no head
-- \n--no
--b (1) \r
Content-Type: message/rfc822\r
\r
Subject: forwarded\r
Content-Type: multipart/alternative; boundary=b\r
\r
--b\r
Content-Type: text/html; charset="ISO-8859-2"\r
Content-Transfer-Encoding: Quoted-Printable\r
\r
<p>=B1 = jo=\r
ined\r
--b--\r
--b\r
--b (1)
Content-Type: text/csv
Content-Disposition: attachment; filename*0*=utf-8''%C3%A4; filename*1="+.csv"
Content-Transfer-Encoding: base64

YSwg
IGIK
--b (1)
Content-Type: application/pdf
Content-Disposition: inline; filename="=?koi8-r?B?xME=?= =?utf-8?q?_a?=; \\"b\\""

%PDF-
--b (1)
Content-Disposition: attachment; filename=cut.txt

cut o"""

# Each case is (content, content type, expected text or None for an error), plus the page, slide or sheet count if not 1.
CASES = {
    "xml": (
        XML_DECLARATION
        + b'<a x="no">b<!-- no -->c<d/>&#228;&amp;lt;<![CDATA[<e>]]></a>',
        media.XML,
        "bc ä&lt;<e>",
    ),
    "xml with an undeclared prefix": (
        XML_DECLARATION + b"<a:b>c</a:b>",
        media.XML,
        "c",
    ),
    "xml in shift-jis": (
        b'<?xml version="1.0" encoding="Shift_JIS"?><a>\x82\xa0</a>',
        media.XML,
        "あ",
    ),
    "xml with an external entity": (
        XML_DECLARATION
        + b'<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hostname">]><a>[&e;]</a>',
        media.XML,
        "[]",
    ),
    "xml with its own entities": (
        XML_DECLARATION
        + b'<!DOCTYPE a [<!-- ]> --><!ENTITY e "b<c/>&#x64;">]><a>&e;&#150;&amp;<![CDATA[&e;]]></a>',
        media.XML,
        "b d\x96&&e;",
    ),
    "xml with odd markup": (
        XML_DECLARATION + b"<a b='>'>c\rd<?e > f?>&#x0001F9ED;</a >",
        media.XML,
        "c\nd\U0001f9ed",
    ),
    "empty feed": (XML_DECLARATION + b"<rss/>", media.RSS, ""),
    "xml cut off": (XML_DECLARATION + b"<a>b", media.XML, None),
    "xml with invalid bytes": (XML_DECLARATION + b"<a>\xff</a>", media.XML, None),
    "xml in an unknown encoding": (
        b'<?xml version="1.0" encoding="none"?><a/>',
        media.XML,
        None,
    ),
    "rtf": (
        rb"{\rtf1{\fonttbl{\f0 no;}}{\info{\title no}}{\*\any no}{\pict\bin2 }}}"
        rb"{\b a}b\tab\{c\}\\\line d\cell e\row}no",
        media.RTF,
        "ab {c}\\\nd e",
    ),
    "rtf escapes": (
        rb"{\rtf1\ansicpg1251 \'e0\u353?\u353\'3f{\uc2\u353??}\u353?x\uc0\u-10178\u-8723 y"
        + b"\r\nz}",
        media.RTF,
        "аššššx\U0001f9edyz",
    ),
    "rtf in a two-byte code page": (rb"{\rtf1\ansicpg932 \'82\'a0}", media.RTF, "あ"),
    **{
        f"rtf in code page {code_page}": (
            rb"{\rtf1\ansi\ansicpg%d Hello \'c4}" % code_page,
            media.RTF,
            f"Hello {letter}",
        )
        for code_page, letter in {
            10000: "ƒ",
            0: "Ä",
            20866: "д",
            28591: "Ä",
            28595: "Ф",
        }.items()
    },
    "rtf never closed": (rb"{\rtf1 a\}", media.RTF, None),
    "docx": (
        build.docx(
            "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t>a</w:t></w:r>\n"
            "<w:ins><w:r><w:t>b</w:t></w:r></w:ins>"
            "<w:del><w:r><w:br/><w:delText>no</w:delText></w:r></w:del><w:r><w:instrText>no</w:instrText><w:t>c</w:t>"
            f"<w:tab/><w:t>&amp;lt;</w:t><w:br/><w:t>d</w:t></w:r></w:p><w:tbl>{build.paragraph('cell')}</w:tbl>"
        ),
        media.DOCX,
        "abc &lt;\nd\ncell",
    ),
    "docx with a fixed hyphen": (
        build.docx("<w:t>e</w:t><w:noBreakHyphen/><w:t>mail</w:t>"),
        media.DOCX,
        "e-mail",
    ),
    "docx with deeply nested tables": (
        build.docx(
            "<w:tbl><w:tr><w:tc>" * 2000
            + build.paragraph("core")
            + "</w:tc></w:tr></w:tbl>" * 2000
        ),
        media.DOCX,
        "core",
    ),
    "docx not well-formed": (build.docx("<w:p>"), media.DOCX, None),
    "odt": (
        build.odt(
            "<text:tracked-changes><text:p>no</text:p></text:tracked-changes><text:h>head</text:h><text:list><text:p>"
            "a<text:span>b</text:span><text:note><text:p>no</text:p></text:note>c<text:s/>d<text:line-break/>e"
            "<office:annotation><text:p>no</text:p></office:annotation></text:p></text:list>"
        ),
        media.ODT,
        "head\nabc d\ne",
    ),
    "odt without content": (
        build.zip_archive(("mimetype", media.ODT)),
        media.ODT,
        None,
    ),
    "xlsx": (
        build.xlsx(
            {
                "first": '<row><c r="AA1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c><c r="C1"/></row>'
                "<row><c/></row>"
                '<row><c t="b"><v>1</v></c><c><f>1+1</f><v>2.0</v></c><c t="inlineStr"><is><t>in</t></is></c></row>',
                "blank": "",
            },
            SHARED_STRINGS,
        ),
        media.XLSX,
        "first\n kept \truns\nTRUE\t2.0\tin\nblank",
        2,
    ),
    "xlsx without its strings": (
        build.xlsx({"a": '<row><c t="s"><v>0</v></c></row>'}),
        media.XLSX,
        None,
    ),
    "pptx": (
        build.pptx(
            "<a:p><a:r><a:t>o</a:t></a:r><a:r><a:t>ne</a:t></a:r><a:br/><a:t>x</a:t></a:p>",
            "",
            "<a:t>3</a:t>",
        ),
        media.PPTX,
        "one\nx\n3",
        3,
    ),
    "pptx without slides": (build.pptx(), media.PPTX, "", 0),
    "pptx not well-formed": (build.pptx("", "<a:p>"), media.PPTX, None),
    "pdf": (
        build.pdf(
            b"BT /F1 9 Tf (a\\(\\344\\\\ (b)) Tj 0 g <63 6> Tj % (no) Tj\n T* [(d) -199 (e) -200 (f)] TJ (g\\\n) ' ET",
            b'BI /W 1 ID (\xff) Tj EI BT 1 0 (h) " 0 0 TD (i) Tj ET',
        ),
        media.PDF,
        "a(ä\\ (b)c`\nde f\ng\nh\ni",
        2,
    ),
    "pdf with a unicode table": (
        build.pdf(
            b"BT /F2 9 Tf <0001000200110021> Tj /F1 9 Tf (!) Tj ET",
            to_unicode=TO_UNICODE_CMAP,
        ),
        media.PDF,
        "fi\U0001f9edбB!",
    ),
    "pdf with a form": (
        build.pdf(
            b"/X1 Do",
            extra={
                6: build.pdf_stream(
                    b"BT (endstream 9 0 obj) Tj ET", b"/Subtype /Form", False
                )
            },
        ),
        media.PDF,
        "endstream 9 0 obj",
    ),
    "pdf of an image": (
        build.pdf(b"/X1 Do", extra={6: build.pdf_stream(b"(", b"/Subtype /Image")}),
        media.PDF,
        "",
    ),
    "pdf whose image is missing": (build.pdf(b"/X1 Do (a) Tj"), media.PDF, "a"),
    "pdf with codes of three bytes": (
        build.pdf(
            b"/F2 9 Tf <000001> Tj",
            to_unicode=b"1 beginbfrange <000000> <ffffff> <0041> endbfrange",
        ),
        media.PDF,
        None,
    ),
    "pdf with packed objects": (
        build.pdf_objects(
            {
                4: build.pdf_stream(b"BT (pack) Tj"),
                5: b"<< /Length 8 0 R >> stream\r\n(ed) Tj ET\nendstream",
                6: build.pdf_stream(PDF_OBJECT_STREAM, b"/Type /ObjStm /N 3 /First 14"),
                7: build.pdf_stream(b"", b"/Type /XRef /Root 1 0 R"),
                8: b"10",
            },
            trailer=None,
        ),
        media.PDF,
        "packed",
    ),
    "pdf with an update": (
        build.pdf(b"(old) Tj") + build.pdf_objects({11: build.pdf_stream(b"(new) Tj")}),
        media.PDF,
        "new",
    ),
    "pdf cut off": (build.pdf(b"(a) Tj")[:-4], media.PDF, None),
    "pdf encrypted": (
        build.pdf(b"(a) Tj").replace(b"/Root", b"/Encrypt 3 0 R /Root"),
        media.PDF,
        None,
    ),
    "pdf with a missing page": (
        build.pdf(b"(a) Tj", b"").replace(b"12 0 obj", b"99 0 obj"),
        media.PDF,
        None,
    ),
    "pdf with a bad stream": (
        build.pdf(
            b"(a) Tj",
            b"",
            extra={13: build.pdf_stream(b"x\x9c\xff", b"/Filter /FlateDecode", False)},
        ),
        media.PDF,
        None,
    ),
    "pdf whose page tree loops": (
        build.pdf(extra={2: b"<< /Kids [2 0 R] >>"}),
        media.PDF,
        None,
    ),
    "word 97": (
        build.word97(
            "ša\rb\x07c\x0b",
            "д\U0001f9ed\x0c\x13 IF \x13 A \x14no\x15 \x14e\x15\x13 B \x15f",
            notes="no",
        ),
        media.DOC,
        "ša\nb\nc\nд\U0001f9ed\nef",
    ),
    "word 97 in whole sectors": (WORD_DOC, media.DOC, "whole"),
    "word 97 cut off": (WORD_DOC[:-1], media.DOC, None),
    "word 97 encrypted": (build.word97("a", flags=0x0300), media.DOC, None),
    "word 97 without its table": (build.word97("a", flags=0), media.DOC, None),
    "word 95": (build.word97("a", version=0x68), media.DOC, None),
    "compound file cut in its directory": (WORD_DOC[:1100], media.COMPOUND, None),
    "zip file cut in its directory": (build.docx("")[:-25], media.ZIP, None),
}


def files(spark, contents: dict):
    return create_df(
        spark,
        [
            {"file_path": str(path), "content": content}
            for path, content in contents.items()
        ],
        FILE_SCHEMA,
    )


@pytest.fixture(scope="module")
def results(spark) -> dict:
    text_df = with_text(
        files(spark, {name: case[0] for name, case in CASES.items()}), "content"
    )
    return {row.file_path: row for row in text_df.collect()}


@pytest.mark.parametrize("name", CASES)
def test_document_text_extraction(results, name):
    _, content_type, expected_text, *part_count = CASES[name]
    result = results[name]
    assert (result.content_type, result.text) == (
        content_type,
        expected_text,
    ), result.error_cause
    if expected_text is None:
        assert (
            (result.status, result.part_count) == ("error", None)
            and result.error_message
            and result.error_cause
        )
    else:
        assert (result.status, result.part_count, result.error_cause) == (
            "ok",
            part_count[0] if part_count else 1,
            None,
        )


def test_long_documents_are_not_truncated(spark):
    lines = [f"line {i} ä" for i in range(300_000)]
    contents = {
        "text": "\n".join(lines).encode(),
        "html": ("<body>" + "".join(f"<p>{line}<!-- x -->" for line in lines))
        .replace("ä", "&auml;")
        .encode(),
        "broken html": ("<body><<>" + "<br>".join(lines)).encode(),
        "xml": XML_DECLARATION + ("<a>" + "\n".join(lines) + "</a>").encode(),
        "rtf": ("{\\rtf1 " + "\\par ".join(lines) + "}").replace("ä", "\\'e4").encode(),
        "docx": build.docx("".join(map(build.paragraph, lines))),
        "pdf": build.pdf(
            "".join(f"({line}) '\n" for line in lines).encode("windows-1252")
        ),
    }
    text_df = with_text(files(spark, contents).repartition(len(contents)), "content")
    expected_md5 = hashlib.md5(contents["text"]).hexdigest()
    assert_same_rows(
        text_df.selectExpr("file_path", "md5(text)"),
        [(name, expected_md5) for name in contents],
    )


def build_nested_forms_pdf(innermost_content: bytes) -> bytes:
    """Build a PDF with 30 levels of nested form XObjects, each drawing the next 10 times."""
    entries = b"/Subtype /Form /Resources << /XObject << /X1 %d 0 R >> >>"
    object_ids = [6, *range(100, 130)]
    forms = {
        parent_id: build.pdf_stream(b"/X1 Do " * 10, entries % child_id)
        for parent_id, child_id in zip(object_ids, object_ids[1:])
    }
    return build.pdf(
        b"/X1 Do (a) Tj",
        extra=forms | {129: build.pdf_stream(innermost_content, b"/Subtype /Form")},
    )


@pytest.mark.parametrize(
    "content, is_readable",
    [
        pytest.param(
            b"%PDF-" + b"99 0 obj [ " * 20_000 + build.pdf(b"(a) Tj"),
            True,
            id="unclosed arrays",
        ),
        pytest.param(
            b"%PDF-" + b"99 0 obj (( " * 20_000 + build.pdf(b"(a) Tj"),
            True,
            id="unclosed strings",
        ),
        pytest.param(
            build.pdf(b"(a) Tj") + b"99 0 obj <<>> stream " * 20_000 + b"%%EOF",
            True,
            id="unclosed streams",
        ),
        pytest.param(build_nested_forms_pdf(b"q Q"), True, id="blank forms"),
        pytest.param(build_nested_forms_pdf(b"(b) Tj"), False, id="endless text"),
    ],
)
def test_malicious_pdf_parse_time_is_bounded(content, is_readable):
    start_time = time.process_time()
    pages, _ = parse_pdf(content)
    assert time.process_time() - start_time < 3
    assert pages == ([[("Tj", [None], ["a"])]] if is_readable else None)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_unpack_containers(spark):
    def build_nested_gzip(depth: int) -> bytes:
        return build.gzipped(build_nested_gzip(depth - 1)) if depth else b"core"

    uncompressed_zip = build.zip_archive(
        ("good", "one"), ("bad", "two"), method=zipfile.ZIP_STORED
    )
    contents = {
        "twins": build.zip_archive(
            ("d/", ""),
            ("a", "first"),
            ("a", "second"),
            ("w", build.docx(build.paragraph("word"))),
        ),
        "bad member": build.zip_archive(
            ("in.zip", uncompressed_zip.replace(b"two", b"TWO")), ("fine", "text")
        ),
        "deepest": build_nested_gzip(MAX_DEPTH),
        "too deep": build_nested_gzip(MAX_DEPTH + 1),
        "cut off": uncompressed_zip[:-5],
        "no container": build.docx(""),
    }
    nested_path = "!".join("-" * MAX_DEPTH)
    assert_same_rows(
        unpack_containers(files(spark, contents)),
        [
            ("twins", "a", 1, media.PLAIN, "ok", "first"),
            ("twins", "a", 1, media.PLAIN, "ok", "second"),
            ("twins", "w", 1, media.DOCX, "ok", "word"),
            ("bad member", "in.zip", 1, media.ZIP, "error", None),
            ("bad member", "fine", 1, media.PLAIN, "ok", "text"),
            ("deepest", nested_path, MAX_DEPTH, media.PLAIN, "ok", "core"),
            ("too deep", nested_path, MAX_DEPTH, media.GZIP, "error", None),
            ("cut off", "", 0, media.ZIP, "error", None),
        ],
    )


def test_oversized_member_does_not_fail_other_members(spark, settings):
    settings(LIMIT_SETTING, 2000)
    container = build.zip_archive(
        ("large", "a" * 3000), ("image", "GIF8" * 1000), ("small", "a")
    )
    assert_same_rows(
        unpack_containers(files(spark, {"zip": container})).select(
            "member_path", "content_type", "status", "content"
        ),
        [
            ("large", media.PLAIN, "error", None),
            ("image", media.GIF, "unsupported", ""),
            ("small", media.PLAIN, "ok", "a"),
        ],
    )


@pytest.mark.parametrize(
    "kept_bytes, inflated", [(100, ["a", "b"]), (1, ["a", "b", "b"])]
)
def test_members_are_decompressed_once_if_they_fit_in_memory(
    monkeypatch, kept_bytes, inflated
):
    unzipped_names = []
    original_unzip = containers._unzip
    monkeypatch.setattr(containers, "_KEPT_BYTES", kept_bytes)
    monkeypatch.setattr(
        containers,
        "_unzip",
        lambda *args: unzipped_names.append(args[1].filename) or original_unzip(*args),
    )
    leaves = containers._iter_leaf_members(
        build.zip_archive(("a", "one"), ("b", "two")), limit=100
    )
    assert [leaf[3] for leaf in leaves] == [
        b"one",
        b"two",
    ] and unzipped_names == inflated


def test_xls_text_extraction(spark):
    # The second shared string has a formatting run and extends into a CONTINUE record, which uses two-byte characters.
    shared_strings = build.build_biff_record(
        0x00FC,
        struct.pack("<II", 2, 2) + b"\x01\x00\x00a" + b"\x03\x00\x08\x01\x00b\xe4",
    )
    shared_strings += build.build_biff_record(0x003C, b"\x01\x34\x04" + bytes(4))
    cells = [
        build.build_biff_cell(0x0203, 1, 0, struct.pack("<d", 2.5)),
        build.build_biff_cell(0x00FD, 0, 1, struct.pack("<I", 1)),
        build.build_biff_cell(0x0204, 0, 0, b"\x02\x00\x00hi"),
        build.build_biff_cell(0x027E, 1, 1, struct.pack("<i", (-7 << 2) | 2)),
        build.build_biff_cell(
            0x00BD, 1, 2, struct.pack("<iHiH", (150 << 2) | 3, 0, 0x40080000, 3)
        ),
        build.build_biff_record(0x0809)
        + build.build_biff_cell(0x0204, 9, 9, b"\x05\x00\x00chart")
        + build.build_biff_record(0x000A),
        build.build_biff_cell(0x0205, 5, 0, b"\x01\x00"),
        build.build_biff_cell(0x0006, 5, 1, struct.pack("<d", 4)),
        build.build_biff_cell(0x0006, 5, 2, bytes(6) + b"\xff\xff")
        + build.build_biff_record(0x0207, b"\x03\x00\x00sum"),
    ]
    contents = {
        "cells": build.build_xls({"One": b"".join(cells), "Two": b""}, shared_strings),
        "encrypted": build.build_xls(
            {"One": b""}, build.build_biff_record(0x002F, bytes(6))
        ),
        "word": WORD_DOC,
    }
    assert_same_rows(
        extract_other_format_texts(files(spark, contents)),
        [
            (
                "cells",
                media.XLS,
                "ok",
                "One\nhi\tbäд\n2.5\t-7\t1.5\t3\nTRUE\t4\tsum\nTwo",
            ),
            ("encrypted", media.XLS, "error", None),
        ],
    )


def test_email_and_utf16_text_extraction(spark):
    # These emails and their addresses are synthetic test data.
    header_prefix = b"From: a@a.example\nSubject: =?utf-8?q?T=C3=A4na?=\nContent-Type: "
    mime_parts = b"--b\nContent-Type: text/html\n\n<body><p>one<p>two\n--b\nContent-Type: image/gif\n\nGIF8\n--b--\n"
    contents = {
        "base64": header_prefix
        + b"text/plain; charset=koi8-r\nContent-Transfer-Encoding: base64\n\nxME=\n",
        "html": header_prefix + b"multipart/mixed; boundary=b\n\n" + mime_parts,
        "unknown charset": header_prefix + b"text/plain; charset=none\n\nx",
        "date first": b"Date: today\r\nTo: b@b.example\r\nfrom: a@a.example\r\n\r\nbody",
        "cut off": header_prefix + b"multipart/mixed; boundary=b\n\n" + mime_parts[:40],
        "no sender": b"Subject: notes\nDate: today\n\nbody",
        "broken units": b"\xfe\xff\xd8\x3e\xdd\xed\xdd\xed\x00a\xd8\x3e\x00b\x00",
        "wide": "ä  b\n".encode("utf-16"),
        "prose": b"From: here to there\nis not far.",
    }
    assert_same_rows(
        extract_other_format_texts(files(spark, contents)),
        [
            ("base64", media.MAIL, "ok", "Täna\nда"),
            ("html", media.MAIL, "ok", "Täna\none\ntwo"),
            ("unknown charset", media.MAIL, "ok", "Täna\nx"),
            ("date first", media.MAIL, "ok", "body"),
            ("cut off", media.MAIL, "error", None),
            ("broken units", UTF16_TEXT, "ok", "\U0001f9ed\ufffda\ufffdb\ufffd"),
            ("wide", UTF16_TEXT, "ok", "ä  b\n"),
        ],
    )
