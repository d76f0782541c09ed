"""Visible text extraction for HTML pages.

HTML makes up most of a crawl, so this module uses only Spark's built-in string functions and runs entirely in the
JVM. The rules tolerate invalid markup, and each runs in linear time no matter how malformed the page is.
"""

import json
from collections import defaultdict
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import column_function, let
from crawlsift.functions.text import code_point_to_char, tidy

HIDDEN_ELEMENTS = ("script", "style", "head")
BLOCK_ELEMENTS = tuple(
    "p div br li ul ol h1 h2 h3 h4 h5 h6 article nav footer header section table tr td th body html".split()
)
_BLOCK_NAME = f"/?(?:{'|'.join(BLOCK_ELEMENTS)})"

# HTML decodes numeric entities 128-159 as Windows-1252, where that charset defines them.
_CONTROL_CODES = "".join(chr(code) for code in range(128, 160))
_WINDOWS_1252_REPLACEMENTS = "".join(
    bytes([code]).decode("windows-1252", "ignore") or chr(code)
    for code in range(128, 160)
)


def _replace_markup_with_space(
    text: Column, start_pattern: str, rest_pattern: str
) -> Column:
    """Replace each match of '<' followed by `start_pattern` and `rest_pattern` with a space.

    If one opening tag is never closed, no later one is either. The second regex alternative therefore consumes and
    preserves the remaining text in one match, which avoids rescanning it for every opening tag.
    """
    return F.regexp_replace(
        text,
        f"(?s)<{start_pattern}(?:{rest_pattern}|(?<=(<{start_pattern}))(.*))",
        "$1$2 ",
    )


def _strip_markup_multi_pass(html: Column) -> Column:
    """Strip markup in order: comments, hidden elements, block tags, then all remaining tags."""
    text = _replace_markup_with_space(html, "!--", ".*?-->")
    for element in HIDDEN_ELEMENTS:
        text = _replace_markup_with_space(
            text, rf"(?i:{element})(?=[\s/>])", rf"[^>]*+>.*?</(?i:{element})\s*+>"
        )
    text = F.regexp_replace(text, rf"(?i)<{_BLOCK_NAME}(?:[\s/][^>]*+)?(?:>|\z)", "\n")
    return F.regexp_replace(text, "<[^>]*+>?", "")


def _strip_markup_single_pass(html: Column) -> Column:
    """Strip markup in one pass, as a fast path for `_strip_markup_multi_pass`.

    The result is identical when all tags are terminated and hidden elements nest properly, as on nearly all pages.
    A replacement can only vary through its capture groups, so '<<' is a placeholder for a space and '<>' for a
    newline. On markup where rule order matters, matching aborts and the output ends with a '<' sentinel.
    """
    # A hidden element may contain complete comments and earlier HIDDEN_ELEMENTS, but not unclosed ones.
    hidden_pattern = "!--(?>.*?-->)"
    start_pattern = "!--"
    for element in HIDDEN_ELEMENTS:
        content_pattern = (
            rf"(?:[^<]++|<(?:{hidden_pattern}|(?!{start_pattern}|/{element}[\s<>])))*+"
        )
        hidden_pattern += (
            rf"|{element}(?=[\s/>])[^<>]*+>{content_pattern}</{element}\s*+>"
        )
        start_pattern += rf"|{element}[\s/<>]"
    hidden_markup = rf"(?={start_pattern})(?<=(<))(?:{hidden_pattern})"
    block_tag = rf"(?={_BLOCK_NAME}(?:[\s/][^<>]*+)?>)(?<=(<))[^>]*+(>)"
    other_tag = rf"(?!{start_pattern})[^<>]*+>"
    catch_all = "(?<=(<)).*"
    marked_text = F.regexp_replace(
        html,
        f"(?si)<(?:{hidden_markup}|{block_tag}|{other_tag}|{catch_all})",
        "$1$1$2$3$4",
    )
    return F.replace(
        F.replace(marked_text, F.lit("<<"), F.lit(" ")), F.lit("<>"), F.lit("\n")
    )


def _decode_named_entity(name: Column) -> Column:
    """Decode an HTML5 named entity. Spark map lookups are linear, so names are bucketed by first letter."""
    entities_by_initial: dict[str, dict[str, str]] = defaultdict(dict)
    for entity, characters in html5.items():
        if entity.endswith(";"):
            entities_by_initial[entity[0]][entity[:-1]] = characters
    entities = F.from_json(
        F.lit(json.dumps(entities_by_initial)), "map<string, map<string, string>>"
    )
    return F.try_element_at(F.try_element_at(entities, F.substring(name, 1, 1)), name)


def _decode_numeric_entity(name: Column) -> Column:
    """Decode a numeric entity such as `#229` or `#xE5`. Invalid code points become U+FFFD."""
    hex_digits = F.regexp_extract(name, r"\A#[xX]0*+(\w{1,6})\z", 1)
    is_hex = F.substring(name, 2, 1).isin("x", "X")
    code_point = (
        F.when(is_hex, F.conv(hex_digits, 16, 10))
        .otherwise(F.substr(name, F.lit(2)))
        .try_cast("int")
    )

    def decode_code_point(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return (
            F.when(
                code.between(128, 159),
                F.translate(F.char(code), _CONTROL_CODES, _WINDOWS_1252_REPLACEMENTS),
            )
            .when(is_valid, code_point_to_char(code))
            .otherwise("\N{REPLACEMENT CHARACTER}")
        )

    return let(code_point, decode_code_point)


@column_function
def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities ending in ';' in one pass. Unknown and unterminated ones are left unchanged."""

    def decode_segment(segment: Column, index: Column) -> Column:
        name = F.substring_index(segment, ";", 1)
        is_numeric = name.startswith("#") & name.rlike(
            r"\A#(?:[0-9]+|[xX][0-9a-fA-F]+)\z"
        )
        character = F.when(is_numeric, _decode_numeric_entity(name)).otherwise(
            _decode_named_entity(name)
        )
        rest = F.substr(segment.cast("binary"), F.octet_length(name) + 2).cast("string")
        decoded = F.when(segment.contains(";"), F.concat(character, rest))
        return F.when(index == 0, segment).otherwise(
            F.coalesce(decoded, F.concat(F.lit("&"), segment))
        )

    def decode_all(raw_text: Column) -> Column:
        decoded = F.array_join(F.transform(F.split(raw_text, "&"), decode_segment), "")
        return F.when(raw_text.contains("&"), decoded).otherwise(raw_text)

    return let(text, decode_all)


@column_function
def html_to_text(html: Column) -> Column:
    """Extract the body text of a page, one line per block element. Return null for null input.

    Drops comments, scripts, styles and the head element, strips the remaining tags, decodes entities and
    normalizes whitespace.
    """
    text = let(
        _strip_markup_single_pass(html),
        lambda x: F.when(x.endswith("<"), _strip_markup_multi_pass(html)).otherwise(x),
    )
    return tidy(decode_entities(text))
