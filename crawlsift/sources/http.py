"""Extract the payload from an archived HTTP message (RFC 9112)."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import takewhile
from typing import BinaryIO

from crawlsift.formats.base import DamagedDocument, try_call
from crawlsift.values import (
    CHUNK_BYTES,
    OversizeValue,
    Value,
    gunzip,
    hold,
    open_value,
    iter_chunks,
)

_RECORD_TYPE = re.compile(rb"\r\ncontent-type:[ \t]*(application/http)?", re.IGNORECASE)
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*\bchunked\b", re.IGNORECASE)
_GZIPPED = re.compile(rb"\ncontent-encoding:[^\n]*\bgzip\b", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*|\r?)\n")
_LINE_ENDS = (b"\r\n", b"\n")


def _decode_chunked(body: Value) -> Iterator[bytes]:
    stream = open_value(body)
    while size_match := _CHUNK_SIZE.fullmatch(stream.readline(CHUNK_BYTES)):
        remaining = int(size_match[1], 16)
        if not remaining:
            return
        while data := stream.read(min(remaining, CHUNK_BYTES)):
            remaining -= len(data)
            yield data
        if stream.readline(2) not in _LINE_ENDS:
            break
    raise DamagedDocument("the chunks are incomplete")


def _open_message(block: Value, limit: int) -> tuple[Value, BinaryIO]:
    """Return the message head (the lines before the first blank line) and a stream positioned at the body."""
    stream = open_value(block)
    return (
        hold(lambda: takewhile(lambda line: line not in _LINE_ENDS, stream), limit),
        stream,
    )


def split_message(
    record_head: bytes, block: Value, limit: int
) -> tuple[bytes | None, Value | None]:
    """Return a record's HTTP head (None if it is not an HTTP message) and payload (None if its block is empty).

    Chunked and gzip encodings declared in the head are decoded, even if the result exceeds `limit`. Crawlers often
    keep the encoding header after decoding the body, so a failed decoding step leaves the bytes unchanged.
    """
    content_type_match = _RECORD_TYPE.search(record_head)
    if not (block and content_type_match and content_type_match[1]):
        return None, block or None
    head, body = _open_message(block, limit)
    if isinstance(head, OversizeValue):
        return None, block
    if isinstance(block, OversizeValue):
        payload = hold(lambda: iter_chunks(_open_message(block, limit)[1]), limit)
    else:
        payload = body.read()
    for header_pattern, decode in ((_CHUNKED, _decode_chunked), (_GZIPPED, gunzip)):
        if header_pattern.search(head):
            decoded, failure = try_call(hold, partial(decode, payload), limit)
            payload = payload if failure else decoded
    return head, payload
