"""Test column functions against known examples and, on random input, against Python reference implementations."""

import base64
import hashlib
import random
import time
from datetime import datetime
from html.entities import html5

from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.functions.base import ascii_lower
from crawlsift.functions.digests import sha1_base32
from crawlsift.functions.headers import header_text, header_value, parse_headers
from crawlsift.functions.html import decode_entities, html_to_text
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.routing import kinds_of
from crawlsift.functions.text import CHARSETS, decode_as, decode_utf8
from crawlsift.functions.urls import (
    capture_time,
    id_time,
    page_key,
    record_id,
    url_parts,
)
from tests import plain
from tests.support import evaluate_column_function


def assert_column_results(spark, function, examples: dict) -> None:
    assert (
        dict(zip(examples, evaluate_column_function(spark, function, list(examples))))
        == examples
    )


def random_concatenations(tokens: list, count: int, max_tokens: int) -> list:
    rng = random.Random(1)
    return [
        tokens[0][:0].join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def test_url_parts_parses_urls_leniently(spark):
    def make_parts(*values):
        return dict(zip(["protocol", "host", "path", "query"], values))

    assert_column_results(
        spark,
        url_parts,
        {
            "HTTP://someone@Host.EX:8080/a/B?x=1&y=2#f": make_parts(
                "http", "Host.EX", "/a/B", "x=1&y=2"
            ),
            " url:ftp://[::1]:80/a b|%zz? ": make_parts("ftp", "[::1]", "/a b|%zz", ""),
            "http://h#a?b": make_parts("http", "h", "", None),
            "http://a@b@c/x": make_parts("http", "", "/x", None),
            "file:/x/y": make_parts("file", "", "/x/y", None),
            "http://h:eighty/": None,
            "dns:a.example": None,
            None: None,
        },
    )


def test_page_key_matches_reference_on_random_urls(spark):
    suffixes = random_concatenations(
        ["/", "//", "@", ":", "80", "[", "]", "?", "#", "h", " ", "\n", "$1", "ä"],
        4000,
        8,
    )
    urls = [
        prefix + suffix for prefix in ("http://", "Url:FTP:") for suffix in suffixes
    ]
    assert_column_results(
        spark, page_key, {url: plain.build_page_key(url) for url in urls}
    )


def test_record_id_uses_unparsed_date(spark):
    assert_column_results(
        spark,
        lambda date: record_id(F.lit("http://a.example:81/x.gif#top"), date),
        {
            "2021-03-04T05:06:07Z": "http::a.example::/x.gif::null::20210304050607",
            "2021-03-04T05:06:07.5Z": "http::a.example::/x.gif::null::20210304050607.5",
            "": "http::a.example::/x.gif::null::",
            None: None,
        },
    )


def test_only_valid_timestamps_are_parsed(spark):
    invalid_timestamps = [
        "2021-02-29T00:00:00Z",
        "2021-03-04T24:00:00Z",
        "2021-03-04T23:59:60Z",
        "2021-03-04T05:06:07",
        "",
    ]
    assert_column_results(
        spark,
        capture_time,
        {"2021-03-14T02:30:59.999Z": datetime(2021, 3, 14, 2, 30, 59)}
        | dict.fromkeys(invalid_timestamps),
    )
    invalid_ids = [
        "20210314023059",
        "a::20210229000000",
        "a::20210314023059\n",
        "a::2021031402305",
    ]
    assert_column_results(
        spark,
        id_time,
        {"a::b::20210314023059": datetime(2021, 3, 14, 2, 30, 59)}
        | dict.fromkeys(invalid_ids),
    )


def test_case_folding_is_ascii_only(spark):
    assert_column_results(
        spark,
        ascii_lower,
        {"AbC": "abc", "ÄB\N{KELVIN SIGN}": "Äb\N{KELVIN SIGN}", "": "", None: None},
    )
    headers = [
        [
            {"name": "LIN\N{KELVIN SIGN}", "value": "kelvin sign"},
            {"name": "LINK", "value": "letter"},
        ]
    ]
    assert evaluate_column_function(
        spark, lambda column: header_value(column, "Link"), headers
    ) == ["letter"]


def test_parse_headers_preserves_order_case_and_duplicates(spark):
    assert_column_results(
        spark,
        lambda header_block: header_text(parse_headers(header_block)),
        {
            "WARC/1.0\r\nA: 1:2 \r\na:\tx\ny\r\nB :": "[A=1:2, a=x\ny, B =]",
            "WARC/1.0": "[]",
        },
    )


def test_parse_headers_matches_reference_on_random_input(spark):
    def parse_expected_headers(header_block: str) -> list[dict]:
        lines = (line.partition(":") for line in header_block.split("\r\n")[1:])
        return [{"name": name, "value": value.strip(" \t")} for name, _, value in lines]

    header_blocks = random_concatenations(
        ["\r\n", "\r\nKey", "\r\nkEY:", "\r", "\n", ":", " ", "\t", "ä"], 5000, 10
    )
    assert_column_results(
        spark,
        parse_headers,
        {block: parse_expected_headers(block) for block in header_blocks},
    )


def test_xml_type_is_detected_from_root_element(spark):
    namespace = b"'http://www.w3.org/1999/xhtml'"
    types_by_root = {
        b"<rss/>": media.RSS,
        b"<!-- <feed> --><?pi <a>?><!DOCTYPE a [<!ENTITY b '<c>'><!-- ' -->]><rss >": media.RSS,
        b"<!-- <rss> --><feed><rss>": media.XML,
        b"<!-- <rss>": media.XML,
        b"<rssx>": media.XML,
        b" " * 1024 + b"<rss>": media.XML,
        b"<html a='>' xmlns = %s>" % namespace: media.XHTML,
        b"<html><body xmlns=%s>" % namespace: media.XML,
        b"<html title=%s>" % namespace: media.XML,
    }
    assert_column_results(
        spark,
        sniff_type,
        {
            b'\xef\xbb\xbf<?xml version="1.0"?>' + root: mime_type
            for root, mime_type in types_by_root.items()
        },
    )


def test_sniff_type_matches_reference_on_random_bytes(spark):
    tokens = [
        b"<",
        b"HTML",
        b"body",
        b"\0",
        b"\xff",
        b"\xe2",
        b"\xf0\x9f",
        b"%PDF-",
        b"GIF8",
        b"\x1f\x8b",
        b"\x08",
    ]
    payloads = random_concatenations([*tokens, b"x" * 510], 5000, 7)
    assert_column_results(
        spark, sniff_type, {payload: plain.sniff(payload) for payload in payloads}
    )


def test_invalid_utf8_is_replaced_as_unicode_recommends(spark):
    tokens = [
        bytes([code])
        for code in b"A\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\0"
    ]
    assert_column_results(
        spark,
        decode_utf8,
        {
            value: plain.decode(value)
            for value in random_concatenations([*tokens, plain.BOM], 5000, 7)
        },
    )


def test_decodes_every_byte_of_every_charset(spark):
    content = bytes(range(256))
    expected = {charset: content.decode(charset, "replace") for charset in CHARSETS}
    assert_column_results(
        spark, lambda charset: decode_as(F.lit(content), charset), expected
    )


def test_html_to_text_extracts_visible_text(spark):
    assert_column_results(
        spark,
        html_to_text,
        {
            "<head><title>t</title></head><H1>One</H1>t<b>w</b>o&nbsp; &amp;lt;<br/>3": "One\ntwo &lt;\n3",
            'a<script>"</p>"</script>b<!-- c -->d<header>e</header>': "a b d\ne",
            "cut <a href='off": "cut",
            "&copy &zorp; &#8211; &#x1F9ED;": "&copy &zorp; – \U0001f9ed",
            "<p> </p>": "",
            None: None,
        },
    )


def test_html_to_text_matches_reference_on_malformed_html(spark):
    tokens = "< > <!-- --> <script> </SCRIPT\n> <style </style> <head> </head> <header> <p> <br/> <b> </ & amp; # 65; a"
    pages = random_concatenations(
        [*tokens.split(" "), " ", "\n", "\xa0", "$1", "\\"], 20_000, 14
    )
    assert_column_results(
        spark, html_to_text, {page: plain.extract_html_text(page) for page in pages}
    )


def test_html_to_text_matches_reference_on_overlapping_hidden_elements(spark):
    tags = "<!-- --> <script> </script> <script </script <style> </STYLE> <head> </head> </head <p> <b> > a b"
    pages = random_concatenations(tags.split(), 30_000, 9)
    assert_column_results(
        spark, html_to_text, {page: plain.extract_html_text(page) for page in pages}
    )


def test_decodes_named_entities_only_with_trailing_semicolon(spark):
    assert_column_results(
        spark,
        decode_entities,
        {
            f"&{name}": text if name[-1] == ";" else f"&{name}"
            for name, text in html5.items()
        },
    )


def test_unclosed_markup_takes_linear_time(spark):
    pages = [
        token * 200_000
        for token in ("<!--", "<script>", "<style ", "<head>", "<p ", "<", "&", " \n")
    ]
    start_time = time.monotonic()
    assert evaluate_column_function(spark, html_to_text, pages) == [""] * 6 + [
        pages[6],
        "",
    ]
    assert time.monotonic() - start_time < 60


def test_routes_match_independently_by_substring(spark):
    fallback_cases = dict.fromkeys(
        ["application/atom+xml", "TEXT/HTML", "ERROR", "", None], ["others"]
    )
    matched_cases = {
        "text/html; charset=x": ["html"],
        "text/plain": ["plaintext"],
        "application/xml-dtd": ["html"],
    }
    assert_column_results(
        spark,
        kinds_of,
        matched_cases
        | fallback_cases
        | {"text/html, text/plain": ["html", "plaintext"]},
    )


def test_sha1_base32_matches_hashlib(spark):
    payloads = [bytes([code]) * code for code in range(256)]
    assert_column_results(
        spark,
        sha1_base32,
        {
            value: base64.b32encode(hashlib.sha1(value).digest()).decode()
            for value in payloads
        },
    )
