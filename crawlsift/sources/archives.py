"""Read WARC archives into DataFrames of records.

`archives` is a DataFrame with one row per file. It either contains the bytes (`file_path`, `content`) or references
them (`file_path`, `uri`, `file_size`, as returned by `list_files`). Files on storage are streamed, so they can be any
size. Gzip compression is detected from the content. Reading continues past corrupt data, and any input that yields no
records is logged: corrupt or truncated byte ranges, unreadable files and non-WARC files.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsift import failure_log, storage
from crawlsift.functions.base import column_function
from crawlsift.functions.headers import (
    header_value,
    http_header,
    http_status,
    parse_headers,
)
from crawlsift.functions.text import decode_utf8
from crawlsift.schemas import BOOLEAN, BYTES, LONG, RECORD_SCHEMA, STRING, schema_of
from crawlsift.sources.folders import list_files, open_file
from crawlsift.sources.framing import (
    CUT_OFF,
    EMPTY,
    UNREADABLE,
    ArchiveReader,
    Frame,
    SkippedRange,
)
from crawlsift.sources.http import split_message
from crawlsift.sources.splits import SPLIT_BYTES, compute_splits
from crawlsift.sources.tables import stream_options
from crawlsift.values import (
    OVERSIZE_START,
    bytes_or_start,
    measure_oversize,
    value_limit,
)
from crawlsift.workers import flat_map

# Record headers that are extracted into their own columns.
HEADER_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "record_content_type": "Content-Type",
}

# `bytes` is a record's block or payload. A row with a non-null `loss` represents a skipped range, not a record.
_FRAME_SCHEMA = schema_of(
    file_path=STRING,
    file_offset=LONG,
    loss=STRING,
    head=BYTES,
    http_head=BYTES,
    bytes=BYTES,
    **{OVERSIZE_START: BYTES},
    oversize_length=LONG,
    oversize_md5=STRING,
)
_OUTLINE_SCHEMA = schema_of(
    file_path=STRING,
    head=BYTES,
    shares_offset=BOOLEAN,
    packaging=STRING,
    cut_off=BOOLEAN,
)

_RowFactory = Callable[[str, Iterable[Frame | SkippedRange]], Iterator[tuple]]


def _flat_map_archives(
    archives: DataFrame, build_rows: _RowFactory, schema: StructType, split_bytes: int
) -> DataFrame:
    """Apply `build_rows` to the packaging and contents of each archive or split, prepending the file path to rows."""
    fs_cache: dict = {}
    limit = value_limit(archives.sparkSession)
    log_failure = failure_log.write

    def read_archive(
        file_path: str, stream: BinaryIO | None, start: int, stop: float
    ) -> Iterator[tuple]:
        def log_if_skipped(item: Frame | SkippedRange) -> Frame | SkippedRange:
            if isinstance(item, SkippedRange):
                log_failure(
                    f"No record in {file_path} at byte {item.offset}: {item.reason}"
                )
            return item

        reader = stream and ArchiveReader(stream, start, stop, limit)
        packaging, contents = (
            (reader.packaging, reader)
            if reader
            else (EMPTY, [SkippedRange(start, UNREADABLE)])
        )
        for row in build_rows(packaging, map(log_if_skipped, contents)):
            yield file_path, *row

    def read_from_bytes(file_path: str, content: bytes | None) -> Iterator[tuple]:
        return read_archive(
            file_path, None if content is None else BytesIO(content), 0, math.inf
        )

    def read_from_storage(
        file_path: str, uri: str, start: int, stop: int
    ) -> Iterator[tuple]:
        with open_file(uri, fs_cache) as stream:
            yield from read_archive(file_path, stream, start, stop)

    if "content" in archives.columns:
        return flat_map(
            archives.select("file_path", "content"), read_from_bytes, schema
        )
    return flat_map(compute_splits(archives, split_bytes), read_from_storage, schema)


@column_function
def _headers(head: Column) -> Column:
    return parse_headers(decode_utf8(head))


@column_function
def _header_columns(headers: Column) -> Column:
    return F.struct(
        *(
            header_value(headers, name).alias(column)
            for column, name in HEADER_COLUMNS.items()
        )
    )


@column_function
def _http_columns(http_head: Column) -> Column:
    head = decode_utf8(http_head)
    return F.struct(
        http_status(head).alias("http_status"),
        http_header(head, "Content-Type").alias("http_content_type"),
        http_header(head, "Location").alias("http_location"),
    )


def _with_headers(frames: DataFrame) -> DataFrame:
    header_struct = _header_columns("headers")
    # `explode` blocks predicate pushdown, which would re-parse the head for every header that a filter references.
    parsed = frames.withColumn("headers", F.explode(F.array(_headers("head")))).drop(
        "head"
    )
    return parsed.withColumns(
        {column: header_struct[column] for column in HEADER_COLUMNS}
    )


def _scan(
    archives: DataFrame, split_frame: Callable[[Frame], tuple], split_bytes: int
) -> DataFrame:
    """Return `_FRAME_SCHEMA` rows with parsed headers and the `length` and `md5` of each record's bytes.

    `split_frame` splits a record into its HTTP head and those bytes.
    """

    def build_rows(
        packaging: str, contents: Iterable[Frame | SkippedRange]
    ) -> Iterator[tuple]:
        for item in contents:
            if isinstance(item, SkippedRange):
                yield item.offset, item.reason, None, None, *bytes_or_start(
                    None
                ), *measure_oversize(None)
            else:
                http_head, value = split_frame(item)
                yield item.offset, None, item.head, http_head, *bytes_or_start(
                    value
                ), *measure_oversize(value)

    length = F.coalesce("oversize_length", F.length("bytes"))
    md5 = F.coalesce("oversize_md5", F.md5("bytes"))
    frames = _with_headers(
        _flat_map_archives(archives, build_rows, _FRAME_SCHEMA, split_bytes)
    )
    return frames.withColumns({"length": length, "md5": md5})


def scan_blocks(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return each raw record with its position, `headers`, `HEADER_COLUMNS`, `block_length`, `block_md5` and `block`.

    In a gzip file, the offset is that of the member in which the record starts. A block that exceeds the value size
    limit is null, but its length and MD5 are still populated.
    """
    renames = {"length": "block_length", "md5": "block_md5", "bytes": "block"}
    records = _scan(archives, lambda frame: (None, frame.block), split_bytes).filter(
        F.col("loss").isNull()
    )
    return records.select(
        "file_path", "file_offset", "headers", *HEADER_COLUMNS, *renames
    ).withColumnsRenamed(renames)


def scan_records(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, *, keep_losses: bool = False
) -> DataFrame:
    """Return records in `schemas.RECORD_SCHEMA`, the extraction input schema, with HTTP messages split and decoded.

    Appends `payload_length`, `payload_md5` and `OVERSIZE_START`, which is set for payloads over the value size limit.
    With `keep_losses`, each skipped range also produces a row containing only its position and the reason in `loss`.
    """
    limit = value_limit(archives.sparkSession)
    http = _http_columns("http_head")
    renames = {
        "file_path": "file_name",
        "length": "payload_length",
        "md5": "payload_md5",
        "bytes": "payload",
    }
    records = (
        _scan(
            archives,
            lambda frame: split_message(frame.head, frame.block, limit),
            split_bytes,
        )
        .withColumns(
            {
                column: http[column]
                for column in ("http_status", "http_content_type", "http_location")
            }
        )
        .withColumnsRenamed(renames)
        .select(
            *RECORD_SCHEMA.names,
            "payload_length",
            "payload_md5",
            OVERSIZE_START,
            "loss",
        )
    )
    return (
        records if keep_losses else records.filter(F.col("loss").isNull()).drop("loss")
    )


def scan_outline(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the structure of each archive without the record blocks.

    Each record produces a row with its headers and `shares_offset`, which is true if it starts in the same gzip member
    as the previous record. Each file, even one without records, produces trailer rows with `packaging` and `cut_off`.
    """

    def build_outline_rows(
        packaging: str, contents: Iterable[Frame | SkippedRange]
    ) -> Iterator[tuple]:
        previous_offset, is_truncated = None, False
        for item in contents:
            if isinstance(item, SkippedRange):
                is_truncated = item.reason == CUT_OFF
            else:
                yield item.head, item.offset == previous_offset, None, None
                previous_offset = item.offset
        yield None, None, packaging, is_truncated

    return _with_headers(
        _flat_map_archives(archives, build_outline_rows, _OUTLINE_SCHEMA, split_bytes)
    )


def read_records(
    spark: SparkSession,
    folder: str,
    *,
    skip_hidden: bool = False,
    keep_losses: bool = False,
) -> DataFrame:
    """Read the records of all archives under `folder`. See `list_files` and `scan_records` for the options."""
    return scan_records(
        list_files(spark, folder, skip_hidden=skip_hidden), keep_losses=keep_losses
    )


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming listing of existing and newly added files under `folder`.

    Files must be added by atomic rename. In-progress files can use a '.' or '_' name prefix, so Spark ignores them.
    """
    root = storage.qualify_path(spark, folder)
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, **stream_options(spark))
        .load(root)
    )
    return files.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        F.col("path").alias("uri"),
        F.col("length").alias("file_size"),
    )
