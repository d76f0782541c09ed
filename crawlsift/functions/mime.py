"""Media type detection from magic bytes. File names and declared types are often wrong, so they are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.functions.base import column_function
from crawlsift.functions.text import UTF8_BOM, leading_text

# Magic bytes at the start of each file format.
SIGNATURES = {
    media.PDF: b"%PDF-",
    media.GIF: b"GIF8",
    media.RTF: b"{\\rtf",
    media.PNG: b"\x89PNG",
    media.JPEG: b"\xff\xd8\xff",
    media.ZIP: b"PK\x03\x04",
    media.COMPOUND: b"\xd0\xcf\x11\xe0",
    media.GZIP: b"\x1f\x8b\x08",
}

_XML_START = b"<?xml"
_XML_PROLOG = r"""(?sx) \A
    (?: [^<]++
      | <\? .*? \?>                                           # processing instruction
      | <!-- .*? -->                                          # comment
      | <! (?!--) (?: [^>\["']++ | "[^"]*+" | '[^']*+' )*+    # doctype, or a declaration in its subset
    )*+
"""
_RSS_ROOT = _XML_PROLOG + r"<rss [\s/>]"
_XHTML_ROOT = (
    _XML_PROLOG
    + r"""<html (?: \s++ [^\s=>]++ \s*+ = \s*+ (?: "[^"]*+" | '[^']*+' ) )*?
          \s++ xmlns (?: :[^\s=]++ )? \s*+ = \s*+ (["']) http://www\.w3\.org/1999/xhtml \1"""
)
_HTML_MARKUP = "(?i)<(?:html|!doctype html|head|body)"


@column_function
def sniff_type(payload: Column) -> Column:
    """Detect the media type from the first 1,024 bytes. Return null for null input.

    Zip and compound files get their container type. `operators.documents.with_type` inspects their contents.
    """

    def starts_with(prefix: bytes) -> Column:
        return F.startswith(payload, F.lit(prefix))

    sample = leading_text(payload)
    xml_type = (
        F.when(sample.rlike(_RSS_ROOT), media.RSS)
        .when(sample.rlike(_XHTML_ROOT), media.XHTML)
        .otherwise(media.XML)
    )
    detected_type = F.when(payload.isNull(), None).when(
        F.length(payload) == 0, media.OCTET_STREAM
    )
    for media_type, signature in SIGNATURES.items():
        detected_type = detected_type.when(starts_with(signature), media_type)
    return (
        detected_type.when(
            starts_with(_XML_START) | starts_with(UTF8_BOM + _XML_START), xml_type
        )
        .when(sample.contains("<") & sample.rlike(_HTML_MARKUP), media.HTML)
        .when(~sample.contains("\x00"), media.PLAIN)
        .otherwise(media.OCTET_STREAM)
    )
