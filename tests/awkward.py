"""Small input tables covering edge cases. All values, including the corrupted ones, are synthetic test data."""

import base64
import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from crawlsift.sources.tables import TABLES
from tests import builders as build

URLS = [
    *[
        "http://a.example/",
        "http://a.example:81/#top",
        "HTTP://User:pw@A.Example:8080/a/B?x=1&y=2#f",
    ],
    *[
        "http://h",
        "http://h?",
        "http://h/p?",
        "http://h/p?null",
        "http://h/p",
        "http://h/a b?q=a b",
        "http://h#a?b",
    ],
    *[
        "http://[::1]:80/x",
        "http://[::1]x/",
        "http://[::1",
        "http://h/a|b?c|d",
        "http://h/%zz",
        "http://h:/x",
    ],
    *[
        "http://h:8x/",
        "http://h:80:80/",
        "http://a@b@c:x/y",
        "http://u:p@h/a@b",
        "http://h?a@b/c:d",
        "http://",
    ],
    *[
        "http:/x",
        "http:",
        "http:x?y",
        "file:/x/y",
        "file:///x/y",
        "FTP://H/x",
        "URL:https://h/x",
        "url: http://h/",
    ],
    *[
        " \thttp://h/x \n",
        "http://h/a\nb?c\nd",
        "http://h/x ?y #z",
        "http://h/$1\\2?a::b??c",
    ],
    *[
        "http://\u0130.\u00c4X/\u00e9",
        "dns:a.example",
        "metadata://x/y",
        "<http://h/>",
        "httpx://h/",
        "",
        None,
    ],
]
DATES = [
    *[
        "2021-03-04T05:06:07Z",
        "2021-03-04T05:06:08Z",
        "2021-03-14T02:30:00Z",
        "2021-03-04T05:06:07.5Z",
    ],
    *[
        "2020-02-29T23:59:59Z",
        "1500-01-01T00:00:00Z",
        "2021-02-29T00:00:00Z",
        "2021-03-04T24:00:00Z",
    ],
    *[
        "2021-03-04T05:06:60Z",
        "2021-03-04T05:06:07+02:00",
        "0000-01-01T00:00:00Z",
        "2021-03-04T05:06:07Z\n",
        "",
        None,
    ],
]
PAGES = [
    "<html><head><title>t</title></head><body><h1>One</h1><p>two <b>three</b></p></body></html>",
    "<HTML><BODY><H1 class=x>One</H1><div>two   three</div><!-- <p>no</p> -->",
    '<body><script>var a = "</p></head>";</script>a<style>p>b{}</style >b<header>c</header><br/>d<br />e<pre>f</pre>',
    "<body>&amp;lt; &lt;b&gt; &copy; &copy &zorp; &#228; &#xE4; &#X1F9ED; &#150; &#0; &#xD800; &#99999999999; &#; &; &",
    "<body>&nbsp;a&nbsp;\u00a0\t\r\fb&#10;c&NewLine;&NotEqualTilde;&notit; &#x0000041;&#129;\u2003d\x0b",
    "<body>a<!-- never closed > b <script>c <p>d < e <p>f",
    "<body><scripts>a</scripts><style>b<script>c</script>d<head>e</head>f<a href='x",
    "<body>\U0001f9ed \n \n\n x \n",
    "<body></body>",
    "",
]
GIF = b"GIF89a\x01\x00\x01\x00"
PDF = build.pdf(
    b"BT /F1 10 Tf (first  page) Tj ET", b"BT [(sec) -10 (ond) -300 (page)] TJ ET"
)
DOCX = build.docx(build.paragraph("a  word") + build.paragraph("document"))
WORD = build.word97(
    "old \x13 PAGE \x14one\x15\r", "\u0441\u043b\u043e\u0432\u043e\r", size=4096
)
XHTML_START = b'<?xml version="1.0"?><!DOCTYPE html><html lang="en" xmlns="http://www.w3.org/1999/xhtml">'
PAYLOADS = [
    *(page.encode() for page in PAGES),
    *[
        None,
        b"FAILED",
        b"ERROR: only text",
        b" plain \r\n\r\n text ",
        b"\xef\xbb\xbfmarked",
        b"\xef\xbb\xbf",
        b"a\0b",
    ],
    *[
        b"bad \xff\xed\xa0\x80\xf0\x9f bytes",
        b"x" * 1024 + b"\0<html>",
        b" " * 1020 + b"<html>",
    ],
    *[
        b'<html><meta charset="KOI8-R">\xf0\xd2\xc9',
        b"\xef\xbb\xbf<html>\xc3\xa4",
        b"<html>charset=x \x81\x8d\xa1\xfe",
    ],
    *[
        b'<?xml version="1.0"?><a x="1">b<c/>d<![CDATA[<e>]]>&amp;</a>',
        b'<?xml version="1.0"?><a>b & c</a>',
    ],
    *[
        b'<?xml version="1.0" encoding="windows-1257"?><!-- <a> --><rss><t>\xf0</t></rss>',
        b"<?xml?><html>",
    ],
    *[
        b'<?xml version="1.0"?><a>&lt;body&gt;&lt;p&gt;quoted</a>',
        XHTML_START + b"<body>a<p>b &auml;",
    ],
    *[
        GIF,
        b"\x89PNG\r\n",
        b"\xff\xd8\xff\xe0",
        PDF,
        PDF[:-20],
        rb"{\rtf1 a\par b}",
        rb"{\rtf1 {open}",
    ],
    *[
        DOCX,
        DOCX[:-30],
        build.docx("<w:p>"),
        build.odt("<text:p>open<text:s/>text</text:p>"),
    ],
    *[
        build.xlsx({" S ": '<row><c r="A1"><v>1</v></c><c r="B1"><v>2</v></c></row>'}),
        build.pptx("<a:t>slide</a:t>"),
    ],
    *[
        WORD,
        WORD[:-600],
        WORD[:700],
        build.build_xls({"A": b""}),
        build.compound_file({"Other": b"x"}),
    ],
    *[build.gzipped(b"inflated"), build.gzipped(PDF)[:-9], build.gzipped(b"")],
    build.zip_archive(
        ("d/", b""),
        ("d/a.txt", "a"),
        ("b.docx", DOCX),
        ("c.gz", build.gzipped(build.zip_archive(("e", GIF)))),
    ),
    build.zip_archive(("cut.zip", DOCX[:-30]), ("empty", b"")),
]
LONG_TEXTS = ["\U0001f9ed".encode() * 100_000, b"y" * 100_001]
START = datetime(2021, 3, 14, 2, 30)


def _digest(payload: bytes | None) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()


def _build_records(rng: random.Random) -> list[dict]:
    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.75 else rng.choice(alternatives)

    rows = [
        build.make_warc_record(offset, payload)
        for offset, payload in enumerate(PAYLOADS)
    ]
    rows += [
        build.make_warc_record(100 + offset, target_uri=url)
        for offset, url in enumerate(URLS)
    ]
    for offset in range(200, 800):
        payload, other = rng.choice(PAYLOADS), rng.choice(PAYLOADS)
        digest = biased_choice(
            _digest(payload),
            _digest(payload).swapcase(),
            _digest(other),
            "md5:X",
            "sha1:",
            "",
            None,
        )
        headers = [
            (
                biased_choice("WARC-Payload-Digest", "warc-payload-DIGEST", "X", None),
                digest,
            ),
            (
                biased_choice("X", "WARC-Refers-To"),
                biased_choice(f"<urn:{rng.randrange(900)}>", "", None),
            ),
            *rng.sample(
                [
                    ("WARC-Truncated", None),
                    ("warc-concurrent-to", "<a>"),
                    ("WARC-Concurrent-To", None),
                ],
                2,
            ),
            ("WARC-Payload-Digest", "sha1:SECOND"),
        ]
        rows.append(
            build.make_warc_record(
                offset + rng.choice([0, 1 << 33]),
                payload,
                headers[: rng.randrange(6)],
                file_name=rng.choice(
                    ["a.warc", "B.warc", "\uff5e.warc", "\U0001f9ed.warc"]
                ),
                record_id=biased_choice(f"<urn:{offset}>", "<urn:1>", "", None),
                warc_type=biased_choice(
                    "response", "request", "revisit", "revisit", "Response", None
                ),
                target_uri=biased_choice(rng.choice(URLS[:8]), *URLS),
                warc_date=biased_choice(rng.choice(DATES[:5]), *DATES),
                record_content_type=biased_choice(
                    "application/http",
                    "text/dns",
                    "application/warc-fields",
                    "Text/DNS",
                    None,
                ),
                http_status=biased_choice(200, 301, 302, 404, None),
                http_content_type=rng.choice(
                    [
                        "text/html",
                        " TEXT/HTML\t; Charset='Windows-1251'",
                        "a/b;charset=iso-8859-1",
                        ";x",
                        "",
                        None,
                    ]
                ),
                http_location=rng.choice(
                    ["/", "/p", "//h/p", "p", *URLS[:8], "", None]
                ),
            )
        )
    redirects = {f"/hop{hop}": f"/hop{hop + 1}" for hop in range(9)} | {
        "/hop9": "/0",
        "/self": "/self",
        "/in": "/self",
    }
    for offset, (path, location) in enumerate(
        (redirects | {"/a": "/b", "/b": "/a", "/lost": "/nowhere"}).items(), 900
    ):
        rows.append(
            build.make_warc_record(
                offset,
                target_uri=f"http://a.example{path}",
                http_status=308,
                http_location=location,
            )
        )
    return rows + rng.choices(rows, k=60)


def _build_archives() -> list[bytes | None]:
    body = PAGES[0].encode()
    encoding_headers = ("Transfer-Encoding: Chunked", "content-encoding: GZIP")
    blocks = [
        *(
            build.build_http_response(
                payload, "Content-Type:  a/b\t", "Content-Type: c"
            )
            for payload in PAYLOADS
            if payload
        ),
        build.build_http_response(
            build.encode_chunked(build.gzipped(body)), *encoding_headers
        ),
        build.build_http_response(build.encode_chunked(body)[:-9], *encoding_headers),
        build.build_http_response(build.gzipped(body)[:-3], *encoding_headers),
        build.build_http_response(
            b"a\r\n\r\nb",
            "LOCATION: /\u00e4",
            "Content-Type:",
            status="301",
            line_end="\n",
        ),
        build.build_http_response(build.warc_record(b"quoted")),
        *[b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", b"HTTP/1.1 2000 no end", b""],
    ]
    records = [
        build.warc_record(block, f"http://a.example/{index % 40}")
        for index, block in enumerate(blocks)
    ]
    dns = build.warc_record(b"a.example. IN A 192.0.2.1", "dns:a.example", "text/dns")
    records += [
        dns,
        build.warc_record(b"x", content_type=None),
        build.warc_record(b"x", date=None),
    ]
    records += [
        build.warc_record(
            body,
            content_type="text/html",
            extra=("warc-type:\tsecond ", "X-\u00c4: a:b", "Y:"),
        )
    ]
    plain = b"".join(records)
    gzip_members = b"".join(map(build.gzipped, records))
    return [
        *[
            plain,
            gzip_members,
            gzip_members,
            build.gzipped(plain),
            dns * 3,
            None,
            b"",
            b"<html>Not found</html>",
            b"\x1f\x8b",
        ],
        *[
            plain[:-4],
            plain[:-30],
            plain + b"WAR",
            gzip_members[:-4],
            gzip_members[:-60],
            build.gzipped(plain)[:-900],
        ],
        *[
            build.gzipped(plain[:1000]) + build.gzipped(plain[1000:]),
            build.gzipped(body),
            build.gzipped(body)[:-9],
        ],
    ]


def _file_rows(paths: list[str], contents: list[bytes | None]) -> list[dict]:
    return [
        {
            "file_path": path,
            "modified_at": START,
            "file_size": len(content or b""),
            "content": content,
        }
        for path, content in zip(paths, contents)
    ]


def build_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        return START + timedelta(hours=rng.randint(-1, 2))

    records = _build_records(rng)
    file_names = [
        "a.PDF",
        "b, (2).txt",
        "c",
        ".d",
        "_e.",
        "f.tar.\u00c4GZ",
        "g:%20[*].txt ",
        "../h.txt",
    ]
    paths = [f"box.{index}/{rng.choice(file_names)}" for index in range(70)]
    changes = [
        {
            "change_id": change_id,
            "file_path": rng.choice(paths),
            "changed_at": random_timestamp(),
            "is_deleted": rng.random() < 0.3,
            "content": rng.choice(PAYLOADS + LONG_TEXTS[1:]),
        }
        for change_id in rng.sample(range(-20, 90), 110)
    ]

    page_keys = [
        "http::a.example::/::null",
        "http::h::/p::null",
        "http::h::/p::a::b",
        "",
    ]
    times = [
        "20210304050607",
        "20210304050609",
        "20210314023000",
        "19991231235959",
        "20210229000000",
        "20210304240000",
    ]
    ids = [f"{page}::{time}" for page in page_keys for time in times] + [
        "",
        "undated",
        "20210304050607",
    ]
    ids += [
        f"http::a.example::/{offset}::null::20210304050607"
        for offset in range(len(PAYLOADS))
    ]
    content_types = [
        "ERROR",
        "ERROR",
        "ERRORtext/html",
        "error",
        "text/html; a=b",
        "TEXT/HTML",
        "text/html, text/plain",
    ]
    content_types += [
        "text/plain",
        "application/xml-dtd",
        "application/atom+xml",
        "application/rss+xml",
        "",
        None,
    ]
    values = ["", None, "FAILED", "two\nlines\r\n", PAGES[0], "\U0001f9ed"]
    lookup_ids = [
        *ids,
        *(
            f"{page}::{time}"
            for page in [*page_keys, "new"]
            for time in ("20210304050608", "00010101000000")
        ),
    ]
    puts = [
        {
            "put_seq": put_seq,
            "id": rng.choice([*ids[:6], "new", " new", "", None]),
            "column_family": rng.choice(["cf"] * 6 + ["CF", None]),
            "qualifier": rng.choice(
                ["content", "contentType"] * 3 + ["contenttype", None]
            ),
            "cell_value": rng.choice(values),
            "put_at": random_timestamp(),
        }
        for put_seq in rng.sample(range(-5, 45), 50)
    ]
    return {
        "warc_records": records,
        "archive_files": _file_rows(paths, _build_archives()),
        "loose_files": _file_rows(paths, PAYLOADS + LONG_TEXTS + [PDF]),
        "file_changes": changes + changes[:10],
        "text_store": [
            {
                "id": key,
                "content_type": rng.choice(content_types),
                "content": rng.choice(values),
                "stored_at": random_timestamp(),
            }
            for key in ids
            if rng.random() < 0.9
        ],
        "store_puts": puts + puts[:10],
        "store_gets": [
            {"request_id": request_id, "id": key, "requested_at": random_timestamp()}
            for request_id, key in enumerate(
                [
                    *lookup_ids,
                    *lookup_ids[:5],
                    None,
                    ids[0] + "\n",
                    ids[0].upper(),
                    f" {ids[0]}",
                ]
            )
        ],
        "payload_labels": [
            {
                "label_id": label_id,
                "file_name": row["file_name"],
                "file_offset": row["file_offset"] + (label_id % 20 == 0),
                "format_label": rng.choice(["prose", "Prose", "markup", None]),
                "charset_label": rng.choice(["utf-8", "koi8-r", None]),
            }
            for label_id, row in enumerate(rng.choices(records, k=500))
        ],
        "pages": [
            {"page_id": page_id, "url": None, "html": page}
            for page_id, page in enumerate([*PAGES, None])
        ],
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
