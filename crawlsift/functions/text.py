"""Charset detection, text decoding and whitespace normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import column_function, let

UTF8 = "utf-8"
LATIN1 = "iso-8859-1"
UTF8_BOM = b"\xef\xbb\xbf"
UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")

# Single-byte charsets that Spark's `decode` does not support. They are ASCII-compatible and differ in bytes 128-255.
CODE_PAGES = (
    *(f"windows-{number}" for number in range(1250, 1258)),
    *(f"iso-8859-{number}" for number in (2, 5, 7, 9, 13, 15)),
    "koi8-r",
    "koi8-u",
)
# Charsets accepted when declared in a page or an HTTP header.
CHARSETS = (UTF8, LATIN1, "windows-1251", "windows-1252", "windows-1257", "koi8-r")

# Number of leading bytes searched for file signatures and charset declarations.
SNIFF_BYTES = 1024

_UPPER_HALF = bytes(range(128, 256))
_INCOMPLETE_UTF8_SEQUENCE = (
    r"(?:[\xC2-\xF4]|\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]?)\z"
)
_BLANKS = "\t\r\f\N{NO-BREAK SPACE}"


@column_function
def leading_text(payload: Column) -> Column:
    """Return the first `SNIFF_BYTES` bytes as a string for ASCII pattern matching. It may contain invalid UTF-8."""
    return F.substring(payload, 1, SNIFF_BYTES).cast("string")


@column_function
def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, stripping a leading byte order mark. Invalid sequences become U+FFFD."""
    body = F.when(
        F.startswith(payload, F.lit(UTF8_BOM)),
        F.substr(payload, F.lit(len(UTF8_BOM) + 1)),
    )
    return F.make_valid_utf8(body.otherwise(payload).cast("string"))


@column_function
def decode_as(payload: Column, charset: Column) -> Column:
    """Decode bytes as Latin-1 or one of `CODE_PAGES`, or as UTF-8 for any other charset. Unmapped bytes become U+FFFD."""
    latin1 = F.decode(payload, LATIN1)
    decoded = F.when(charset == LATIN1, latin1)
    for code_page in CODE_PAGES:
        transcoded = F.translate(
            latin1, _UPPER_HALF.decode(LATIN1), _UPPER_HALF.decode(code_page, "replace")
        )
        decoded = decoded.when(charset == code_page, transcoded)
    return decoded.otherwise(decode_utf8(payload))


@column_function
def decode_utf16(payload: Column) -> Column:
    """Decode UTF-16 bytes that start with a byte order mark. Lone surrogates and an odd trailing byte become U+FFFD."""
    hex_digits = F.hex(payload)
    big_endian = F.when(
        F.startswith(payload, F.lit(UTF16_BOMS[0])),
        F.regexp_replace(hex_digits, "(..)(..)", "$2$1"),
    )
    # Spark's `decode` fails the task on invalid code units, so replace them first.
    invalid_unit_regex = r"\G((?:D[89AB]..D[C-F]..|(?!D[89A-F])....)*+).{1,4}"
    return F.decode(
        F.unhex(
            F.regexp_replace(
                big_endian.otherwise(hex_digits), invalid_unit_regex, "$1FFFD"
            )
        ),
        "UTF-16",
    )


def code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character. The input must be a valid Unicode scalar value."""
    return F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )


def _extract_supported_charset(
    text: Column, pattern: str = r"""(?i)charset=["']?([a-z0-9-]*)"""
) -> Column:
    label = F.lower(F.regexp_extract(text, pattern, 1))
    return F.when(label.isin(*CHARSETS), label)


def recode_to_utf8(
    payload: Column,
    is_html: Column,
    is_xml: Column,
    http_content_type: Column,
    fallback: str,
) -> Column:
    """Transcode a payload to UTF-8 bytes. Valid UTF-8 is left unchanged, even if its last character is truncated.

    Otherwise, the source charset is the first one in `CHARSETS` found in the XML declaration, the start of the page
    or the HTTP Content-Type header, defaulting to `fallback`.
    """
    if fallback not in (UTF8, LATIN1, *CODE_PAGES):
        raise ValueError(f"The charset {fallback} is not supported")
    incomplete_length = F.length(
        F.regexp_extract(
            F.decode(F.substring(payload, -3, 3), LATIN1), _INCOMPLETE_UTF8_SEQUENCE, 0
        )
    )
    trimmed_payload = F.substr(payload, F.lit(1), F.length(payload) - incomplete_length)
    is_utf8 = F.startswith(payload, F.lit(UTF8_BOM)) | F.is_valid_utf8(
        trimmed_payload.cast("string")
    )
    sample = leading_text(payload)
    charset = F.coalesce(
        F.when(
            is_xml,
            _extract_supported_charset(
                sample, r"""\A<\?xml\s[^>]*?\bencoding\s*=\s*["']([\w.-]*)"""
            ),
        ),
        F.when(is_html, _extract_supported_charset(sample)),
        _extract_supported_charset(http_content_type),
        F.lit(fallback),
    )
    return F.when(is_utf8, payload).otherwise(
        let(charset, lambda name: decode_as(payload, name)).cast("binary")
    )


@column_function
def declared_charset(payload: Column, http_content_type: Column) -> Column:
    """Return a struct of a page's `charset` and the `source` that declares it.

    Sources in order of precedence: a byte order mark ('bom'), the HTTP Content-Type header ('header'), the start of
    the page ('page'), then the UTF-8 fallback ('default'). Labels not in `CHARSETS` are ignored.
    """

    def build_result(charset: Column, source: str) -> Column:
        return F.struct(charset.alias("charset"), F.lit(source).alias("source"))

    result = F.when(
        F.startswith(payload, F.lit(UTF8_BOM)), build_result(F.lit(UTF8), "bom")
    )
    for source, text in (
        ("header", http_content_type),
        ("page", leading_text(payload)),
    ):
        label = _extract_supported_charset(text)
        result = result.when(label.isNotNull(), build_result(label, source))
    return result.otherwise(build_result(F.lit(UTF8), "default"))


@column_function
def tidy(text: Column) -> Column:
    """Collapse whitespace within each line to single spaces, trim each line and drop empty lines."""

    # `contains` is much faster than a replace, so both helpers check before replacing.
    def replace_with_space(acc: Column, char: Column) -> Column:
        return F.when(acc.contains(char), F.replace(acc, char, F.lit(" "))).otherwise(
            acc
        )

    def normalize_line(line: Column) -> Column:
        return F.trim(
            F.when(line.contains("  "), F.regexp_replace(line, "  +", " ")).otherwise(
                line
            )
        )

    lines = F.split(F.aggregate(F.lit(list(_BLANKS)), text, replace_with_space), "\n")
    return F.array_join(F.array_remove(F.transform(lines, normalize_line), ""), "\n")
