"""Parsing and lookup for record headers (an ordered array of name/value structs) and HTTP header blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import ascii_lower, column_function, first_match

_PADDING = " \t"


def header_values(headers: Column | str, name: str) -> Column:
    """Return all values of the named header (ASCII case-insensitive), in their original order."""
    target_name = name.lower()

    def matches_name(header: Column) -> Column:
        # Comparing lengths first is cheap, and excludes Unicode letters that case-fold to ASCII.
        return (F.octet_length(header["name"]) == len(target_name)) & (
            F.lower(header["name"]) == target_name
        )

    return F.filter(headers, matches_name)["value"]


def header_value(headers: Column | str, name: str) -> Column:
    """Return the first value of the named header (ASCII case-insensitive), or null if it is missing."""
    return F.get(header_values(headers, name), 0)


@column_function
def header_text(headers: Column) -> Column:
    """Format headers as `[name=value, name=value]`, with 'null' for a missing name or value."""
    entries = F.transform(
        headers,
        lambda header: F.array_join(
            F.array(header["name"], header["value"]), "=", "null"
        ),
    )
    return F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))


@column_function
def parse_headers(head: Column) -> Column:
    """Parse the CRLF-separated headers after a record's version line, splitting each on its first colon."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        raw_value = F.substr(line.cast("binary"), F.octet_length(name) + 2).cast(
            "string"
        )
        value = F.when(
            line.contains("\t"), F.btrim(raw_value, F.lit(_PADDING))
        ).otherwise(F.trim(raw_value))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(
        F.filter(F.split(head, "\r\n"), lambda _, index: index > 0), parse_line
    )


def http_header(head: Column, name: str) -> Column:
    """Return the first value of the named HTTP header, trimmed. Accepts both CRLF and LF line endings."""
    return F.btrim(
        first_match(head, rf"(?i)\n\Q{name}\E:([^\n]*)"), F.lit(_PADDING + "\r")
    )


@column_function
def http_status(head: Column) -> Column:
    """Return the status code from an HTTP response's status line, or null for any other input."""
    return F.regexp_extract(head, r"\AHTTP/\S*[ \t]+(\d{3})(?!\S)", 1).try_cast("int")


@column_function
def bare_media_type(content_type: Column) -> Column:
    """A Content-Type value in lower case, without parameters and padding."""
    return ascii_lower(
        F.btrim(F.substring_index(content_type, ";", 1), F.lit(_PADDING))
    )
