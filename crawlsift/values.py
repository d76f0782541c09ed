"""Binary values of arbitrary size. Values too large for Spark are streamed and represented by their metadata."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from gzip import GzipFile
from io import BufferedReader, BytesIO, RawIOBase
from typing import BinaryIO, NamedTuple

from pyspark.sql import SparkSession

from crawlsift.functions.text import SNIFF_BYTES

# Spark rows and Arrow batches use 31-bit offsets. Leave headroom for other data in the same row or batch.
MAX_VALUE_BYTES = (2 << 30) - (64 << 20)
# Config key to lower the limit for executors without enough memory for a maximum-size value.
LIMIT_SETTING = "spark.crawlsift.maxValueBytes"

# Column added by sources. Holds the leading bytes of a value that was set to null for exceeding the limit.
OVERSIZE_START = "oversize_start"
TOO_LARGE = "too_large"

CHUNK_BYTES = 1 << 18

ChunkSource = Callable[[], Iterable[bytes]]


class OversizeValue(NamedTuple):
    """Metadata for a value that exceeds the size limit. Call `pieces` to re-read its content in chunks."""

    length: int
    md5: str
    start: bytes
    pieces: ChunkSource


Value = bytes | OversizeValue


def value_limit(spark: SparkSession) -> int:
    return min(
        int(spark.conf.get(LIMIT_SETTING, str(MAX_VALUE_BYTES))), MAX_VALUE_BYTES
    )


def hold(pieces: ChunkSource, limit: int) -> Value:
    """Return the concatenated chunks if they total at most `limit` bytes, otherwise an `OversizeValue`."""
    chunks, buffer = iter(pieces()), BytesIO()
    for chunk in chunks:
        buffer.write(chunk)
        if buffer.tell() > max(limit, SNIFF_BYTES):
            break
    content = buffer.getvalue()
    if len(content) <= limit:
        return content
    length = len(content)
    digest = hashlib.md5(content)
    for chunk in chunks:
        length += len(chunk)
        digest.update(chunk)
    return OversizeValue(length, digest.hexdigest(), content[:SNIFF_BYTES], pieces)


def bytes_or_start(value: Value | None) -> tuple[bytes | None, bytes | None]:
    """Return the values for the content column and the `OVERSIZE_START` column."""
    return (None, value.start) if isinstance(value, OversizeValue) else (value, None)


def measure_oversize(value: Value | None) -> tuple[int | None, str | None]:
    """Return the length and MD5 of an oversize value, which Spark cannot compute itself, or nulls for other values."""
    return (
        (value.length, value.md5) if isinstance(value, OversizeValue) else (None, None)
    )


class _ChunkStream(RawIOBase):
    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        num_bytes = min(len(buffer), len(remaining))
        buffer[:num_bytes], self._rest = remaining[:num_bytes], remaining[num_bytes:]
        return num_bytes


def open_value(value: Value) -> BinaryIO:
    return (
        BufferedReader(_ChunkStream(value.pieces()))
        if isinstance(value, OversizeValue)
        else BytesIO(value)
    )


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def gunzip(compressed: Value) -> Iterator[bytes]:
    return iter_chunks(GzipFile(fileobj=open_value(compressed), mode="rb"))
