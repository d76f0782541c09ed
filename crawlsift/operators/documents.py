"""Content type detection and text extraction for a binary column.

MIME sniffing and HTML and plain text conversion use native Spark expressions. Each format that needs a parser has a
UDF in `crawlsift.formats`, which receives the payloads of its own type and null for all other rows. Spark evaluates
the UDFs in one Arrow exchange, so extraction is a single pass with no shuffle, and most bytes never reach Python.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.formats.base import PARSED_SCHEMA, Reader, build_parsed_column
from crawlsift.formats.compound import detect_compound_type, read_compound
from crawlsift.formats.packages import detect_package_type, read_package
from crawlsift.formats.pdf import pdf_parts, read_drawing
from crawlsift.formats.rtf import read_rtf
from crawlsift.formats.xml import read_well_formedness, xml_parts
from crawlsift.functions.base import column_function
from crawlsift.functions.html import html_to_text
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.text import decode_utf8, recode_to_utf8, tidy
from crawlsift.schemas import ERROR, OK, STRING, UNSUPPORTED, optional_column
from crawlsift.values import OVERSIZE_START, TOO_LARGE

_CONTAINER_TYPE_BY_MEDIA_TYPE = {
    media.DOCX: media.ZIP,
    media.XLSX: media.ZIP,
    media.PPTX: media.ZIP,
    media.ODT: media.ZIP,
    media.DOC: media.COMPOUND,
    media.XLS: media.COMPOUND,
}
# Media types whose payloads can be decoded directly as text.
TEXT_TYPES = (media.PLAIN, media.HTML, media.XHTML)
# Readers for the sniffed types that need a parser. Other payloads fail only if they are null or too large.
READERS: Mapping[str, Reader] = {
    media.XML: Reader(read_well_formedness, xml_parts),
    media.RSS: Reader(read_well_formedness, xml_parts),
    media.PDF: Reader(read_drawing, pdf_parts),
    media.RTF: Reader(read_rtf),
    media.ZIP: Reader(read_package),
    media.COMPOUND: Reader(read_compound),
}


@column_function
def _detect_inner_type(payload: Column, sniffed: Column) -> Column:
    return F.coalesce(
        detect_package_type(F.when(sniffed == media.ZIP, payload)),
        detect_compound_type(F.when(sniffed == media.COMPOUND, payload)),
    )


@lru_cache
def _build_parsing_steps(
    *readers: tuple[str, Reader]
) -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Build two column functions: one dispatches payloads to readers by type, the other post-processes the results."""
    types_by_reader: dict[Reader, list[str]] = {}
    for media_type, reader in readers:
        types_by_reader.setdefault(reader, []).append(media_type)

    @column_function
    def run_readers(payload: Column, sniffed: Column) -> Column:
        outputs = {
            types[0]: reader.open(F.when(sniffed.isin(types), payload))
            for reader, types in types_by_reader.items()
        }
        return F.struct(*(result.alias(name) for name, result in outputs.items()))

    @column_function
    def postprocess(payload: Column, outputs: Column) -> Column:
        def postprocess_output(reader: Reader, output: Column) -> Column:
            return (
                F.when(output.isNotNull(), reader.finish(payload, output))
                if reader.finish
                else output
            )

        results = (
            postprocess_output(reader, outputs[types[0]])
            for reader, types in types_by_reader.items()
        )
        return F.coalesce(*results, F.lit(None).cast(PARSED_SCHEMA))

    return run_readers, postprocess


@column_function
def _status(sniffed: Column, parsed: Column) -> Column:
    return (
        F.when(sniffed.isNull() | parsed["cause"].isNotNull(), ERROR)
        .when(sniffed.isin(*TEXT_TYPES) | parsed["parts"].isNotNull(), OK)
        .otherwise(UNSUPPORTED)
    )


@column_function
def _text(
    payload: Column, content_type: Column, status: Column, parsed: Column
) -> Column:
    joined_text = F.array_join(parsed["parts"], "\n")
    return (
        F.when(status == UNSUPPORTED, "")
        .when(content_type == media.XLSX, joined_text)
        .when(parsed.isNotNull(), tidy(joined_text))
        .when(content_type == media.PLAIN, decode_utf8(payload))
        .otherwise(html_to_text(decode_utf8(payload)))
    )


def with_type(df: DataFrame, payload: str) -> DataFrame:
    """Add `content_type`, inspecting ZIP and compound containers, and a `damaged` flag for unreadable containers."""
    sniffed_df = df.withColumn("_sniffed", sniff_type(payload))
    inspected_df = sniffed_df.withColumn(
        "_inner", _detect_inner_type(payload, "_sniffed")
    )
    return inspected_df.withColumns(
        {
            "content_type": F.coalesce("_inner", "_sniffed"),
            "damaged": F.col("_inner").isNull()
            & F.col("_sniffed").isin(media.ZIP, media.COMPOUND).eqNullSafe(True),
        }
    ).drop("_sniffed", "_inner")


def _sniff_and_parse(
    df: DataFrame, payload: str, readers: Mapping[str, Reader]
) -> DataFrame:
    """Add `_sniffed` and `_parsed`. An oversized payload fails unless its leading bytes identify it as an image."""
    run_readers, postprocess = _build_parsing_steps(*readers.items())
    sniffed = sniff_type(payload)
    parsed = postprocess(payload, "_opened")
    if OVERSIZE_START in df.columns:
        is_too_large = F.col(OVERSIZE_START).isNotNull() & ~F.col("_sniffed").isin(
            *media.IMAGES
        )
        sniffed = F.coalesce(sniffed, sniff_type(OVERSIZE_START))
        parsed = F.when(
            is_too_large, build_parsed_column("payload", F.lit(None), F.lit(TOO_LARGE))
        ).otherwise(parsed)
    reader_output_df = df.withColumn("_sniffed", sniffed).withColumn(
        "_opened", run_readers(payload, "_sniffed")
    )
    # `explode` blocks predicate pushdown, which would make a filter on the parse result recompute each text.
    return reader_output_df.withColumn("_parsed", F.explode(F.array(parsed))).drop(
        "_opened"
    )


def _recode_to_utf8(
    df: DataFrame, payload: str, fallback_charset: str | None
) -> Column:
    if fallback_charset is None:
        return F.col(payload)
    sniffed = F.col("_sniffed")
    declared_type = optional_column(df, "http_content_type", STRING)
    recoded = recode_to_utf8(
        F.col(payload),
        sniffed != media.PLAIN,
        sniffed == media.XHTML,
        declared_type,
        fallback_charset,
    )
    return F.when(sniffed.isin(*TEXT_TYPES), recoded)


def with_text(
    df: DataFrame,
    payload: str,
    *,
    raw_html: bool = False,
    fallback_charset: str | None = None,
    readers: Mapping[str, Reader] = READERS,
) -> DataFrame:
    """Add the content type and full body text extracted from the binary column `payload`.

    The new columns are `content_type`, `status`, `text`, `part_count` (pages, slides or sheets), `error_message`
    and `error_cause`. The status is 'ok' when text was extracted, 'unsupported' (empty text) for non-text types such as
    images, or 'error' (null text) for corrupt documents and null payloads. With `raw_html`, `text/html` keeps its markup.

    Web pages and plain text are decoded as UTF-8. If `fallback_charset` is set, payloads that are not valid UTF-8 use
    the charset declared in the payload or in an `http_content_type` column, defaulting to `fallback_charset`.

    To override or add a parser, pass `READERS` extended with a `formats.base.make_reader` entry for its media type.
    """
    text = _text("_utf8", "content_type", "status", "_parsed")
    if raw_html:
        text = F.when(
            F.col("content_type") == media.HTML, decode_utf8("_utf8")
        ).otherwise(text)
    return (
        _sniff_and_parse(df, payload, readers)
        .withColumn("_utf8", _recode_to_utf8(df, payload, fallback_charset))
        .withColumns(
            {
                "content_type": F.coalesce("_parsed.content_type", "_sniffed"),
                "status": _status("_sniffed", "_parsed"),
            }
        )
        .withColumns(
            {
                "text": text,
                "part_count": F.array_size("_parsed.parts"),
                "error_message": F.col("_parsed.message"),
                "error_cause": F.col("_parsed.cause"),
            }
        )
        .drop("_sniffed", "_parsed", "_utf8")
    )


def _to_sniffed_types(media_types: tuple[str, ...]) -> list[str]:
    return sorted(
        {_CONTAINER_TYPE_BY_MEDIA_TYPE.get(name, name) for name in media_types}
    )


def may_match_types(payload: str, *media_types: str) -> Column:
    """Check whether the leading bytes are consistent with any of `media_types`. A cheap prefilter with no parsing."""
    return sniff_type(payload).isin(_to_sniffed_types(media_types))


def extract_texts_by_type(
    df: DataFrame,
    payload: str,
    *media_types: str,
    readers: Mapping[str, Reader] = READERS,
    **options,
) -> DataFrame:
    """Apply `with_text` and its options, keeping only rows of the given detected types. Other formats are not parsed."""
    required_readers = {
        name: readers[name]
        for name in _to_sniffed_types(media_types)
        if name in readers
    }
    is_candidate = may_match_types(payload, *media_types)
    if OVERSIZE_START in df.columns:
        is_candidate |= may_match_types(OVERSIZE_START, *media_types)
    texts_df = with_text(
        df.filter(is_candidate), payload, readers=required_readers, **options
    )
    # Keep oversized containers: they cannot be inspected and may be of a requested type.
    return texts_df.filter(
        F.col("content_type").isin(*media_types) | (F.col("error_cause") == TOO_LARGE)
    )
