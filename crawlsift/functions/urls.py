"""Addresses, capture times and the record ids made of them.

Crawls are full of addresses that a strict parser such as `parse_url` rejects: they hold spaces, '|', '%zz' or raw
Unicode. These functions split an address without judging or normalising its parts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import ascii_lower, column_function, first_match, let

ID_SEPARATOR = "::"

_ORIGIN = r"""(?sx)
    \A [\x00-\x20]*+ (?i:url:)? ((?i:https?|ftp|file)) :      # 1: protocol
    (?: // (?: [^/?\#@]*+ @ [^/?\#@]*+ @ [^/?\#]*+            # an authority with several '@' has no host
             | (?: [^/?\#@]*+ @ )?+                           # user information
               ( (?> \[ [^/?\#\]]*+ \] | [^/?\#:]*+ ) )       # 2: host
               (?: : [0-9]*+ )? (?= [/?\#] | \z ) )           # port
      | (?! // ) )
"""
_PATH = r"([^?\#]*+)"
_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))

_CAPTURE_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?Z\z"
)
_ID_TIME = r"\A::((?!0000)\d{4})(\d\d)(\d\d)([01]\d|2[0-3])([0-5]\d)([0-5]\d)\z"
_ID_TIME_LENGTH = len("::yyyyMMddHHmmss")


def _rtrim_url(address: Column) -> Column:
    """The address without trailing blanks. Few have any, and looking at one byte is far cheaper than trimming."""
    ends_in_blank = F.substr(address.cast("binary"), F.lit(-1)) <= b" "
    return F.when(
        ends_in_blank, F.rtrim(address, F.lit(_CONTROLS_AND_SPACE))
    ).otherwise(address)


def _extract_protocol(trimmed: Column) -> Column:
    """Null if the address is invalid."""
    return F.lower(first_match(trimmed, _ORIGIN))


@column_function
def is_valid_url(address: Column) -> Column:
    """Whether the address is http, https, ftp or file, with a numeric port if it has one. Null for null."""
    return _rtrim_url(address).rlike(_ORIGIN)


@column_function
def url_parts(address: Column) -> Column:
    """A struct of protocol, host, path and query; null for a null or invalid address.

    The protocol is lower-cased. The host has neither user information nor port. The query is null without a '?'.
    The fragment is dropped, and nothing is decoded.
    """
    trimmed = _rtrim_url(address)
    parts = F.struct(
        _extract_protocol(trimmed).alias("protocol"),
        F.regexp_extract(trimmed, _ORIGIN, 2).alias("host"),
        F.regexp_extract(trimmed, _ORIGIN + _PATH, 3).alias("path"),
        F.get(F.split(F.substring_index(trimmed, "#", 1), r"\?", 2), 1).alias("query"),
    )
    return F.when(trimmed.rlike(_ORIGIN), parts)


@column_function
def site_host(address: Column) -> Column:
    """The host in lower case, for grouping; null for a null or invalid address."""
    return let(first_match(_rtrim_url(address), _ORIGIN, 2), ascii_lower)


@column_function
def page_key(address: Column) -> Column:
    """`protocol::host::path::query`, which all captures of a page share. A missing query is written 'null'."""
    trimmed = _rtrim_url(address)
    # Fragments are dropped anyway, so one is appended from which the same search takes the word 'null'.
    pattern = _ORIGIN + _PATH + r"(?: \? ([^\#]*+) .* | .* (null) )"
    rest = F.regexp_replace(
        F.concat(trimmed, F.lit("#null")),
        pattern,
        ID_SEPARATOR.join(["", "$2", "$3", "$4$5"]),
    )
    return F.concat(_extract_protocol(trimmed), rest)


@column_function
def compact_date(warc_date: Column) -> Column:
    """The date without '-', 'T', 'Z' and ':'. It is not parsed, so a record with an odd date still gets an id."""
    return F.regexp_replace(warc_date, "[-TZ:]", "")


@column_function
def capture_id(page: Column, warc_date: Column) -> Column:
    """The `record_id` for a known `page_key`."""
    return F.concat(page, F.lit(ID_SEPARATOR), compact_date(warc_date))


@column_function
def record_id(address: Column, warc_date: Column) -> Column:
    """`protocol::host::path::query::date`, the key of a capture; null without a date or a valid address."""
    return capture_id(page_key(address), warc_date)


@column_function
def capture_time(warc_date: Column) -> Column:
    """The date as UTC time in whole seconds; null unless it is a real time written `YYYY-MM-DDThh:mm:ss[.f]Z`."""
    return F.regexp_extract(warc_date, _CAPTURE_TIME, 1).try_cast("timestamp_ntz")


@column_function
def id_time(identifier: Column) -> Column:
    """The time at the end of a record id; null unless the id ends in '::' and a real `yyyyMMddHHmmss`."""
    ending = F.right(identifier, F.lit(_ID_TIME_LENGTH))
    written_out = F.regexp_replace(ending, _ID_TIME, "$1-$2-$3 $4:$5:$6")
    return F.when(ending.rlike(_ID_TIME), written_out.try_cast("timestamp_ntz"))


@column_function
def id_page(identifier: Column) -> Column:
    """The page key of a record id that `id_time` finds dated."""
    return F.left(identifier, F.length(identifier) - _ID_TIME_LENGTH)
