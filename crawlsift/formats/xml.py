"""XML well-formedness checks. Text extraction uses the expressions in `functions.xml`."""

import codecs
import re
from xml.parsers.expat import ParserCreate

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.formats.base import try_call, build_parsed_column
from crawlsift.functions.text import UTF8, UTF8_BOM, decode_utf8
from crawlsift.functions.xml import character_data
from crawlsift.schemas import STRING, schema_of
from crawlsift.workers import value_udf

_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([\w.-]+)""")


def _normalize_markup(payload: bytes) -> str | None:
    """None if Spark can read the payload as it is, and else the markup decoded and with its own entities expanded."""
    payload = payload.removeprefix(UTF8_BOM)
    match = _DECLARED_ENCODING.match(payload)
    encoding = codecs.lookup(match[1].decode() if match else UTF8).name
    markup = payload.decode(encoding)
    expanded_chunks = []
    parser = ParserCreate()
    parser.EndDoctypeDeclHandler = lambda: setattr(
        parser, "DefaultHandlerExpand", expanded_chunks.append
    )
    parser.Parse(markup, True)
    return "".join(expanded_chunks) or (None if encoding == UTF8 else markup)


def check_xml(payload: bytes) -> tuple:
    return try_call(_normalize_markup, payload)


def read_well_formedness(payload: Column) -> Column:
    """The `cause` for which a document is not well-formed, if any. External entities are not fetched."""
    return value_udf(check_xml, schema_of(markup=STRING, cause=STRING))(payload)


def xml_parts(payload: Column, checked: Column) -> Column:
    text = character_data(F.coalesce(checked["markup"], decode_utf8(payload)))
    return build_parsed_column("XML document", F.array(text), checked["cause"])
