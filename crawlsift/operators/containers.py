"""Recursive extraction of documents from nested zip and gzip files."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from zipfile import ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsift.formats.base import try_call
from crawlsift.formats.packages import identify_package, open_package
from crawlsift.functions.mime import SIGNATURES
from crawlsift.functions.text import SNIFF_BYTES
from crawlsift.media import GZIP, ZIP
from crawlsift.operators.documents import (
    READERS,
    TEXT_TYPES,
    may_match_types,
    with_text,
)
from crawlsift.schemas import BYTES, INT, STRING, optional_column, schema_of
from crawlsift.values import (
    OVERSIZE_START,
    ChunkSource,
    Value,
    bytes_or_start,
    gunzip,
    hold,
    iter_chunks,
    value_limit,
)
from crawlsift.workers import flat_map

# Containers at this depth are reported but not opened, which stops infinite recursion on files that contain themselves.
MAX_DEPTH = 20
# A container is fully validated before its members are emitted. This many bytes are cached; the rest is re-read.
_KEPT_BYTES = 256 << 20

_MEMBER_SCHEMA = schema_of(
    member_path=STRING,
    depth=INT,
    closed_type=STRING,
    member=BYTES,
    **{OVERSIZE_START: BYTES},
)


def _detect_container_type(content: bytes) -> str | None:
    """Detect zip or gzip content, even if corrupt. Zip-based Office documents are not treated as containers."""
    if content.startswith(SIGNATURES[GZIP]):
        return GZIP
    return (
        ZIP
        if content.startswith(SIGNATURES[ZIP])
        and identify_package(content) in (ZIP, None)
        else None
    )


def _unzip(package: ZipFile, entry: ZipInfo) -> Iterable[bytes]:
    return iter_chunks(package.open(entry))


def _inflate(
    content: bytes, container_type: str, limit: int
) -> list[tuple[str, Value | None, ChunkSource]]:
    """Decompress each member and return its name, its value (None once the cache is full) and a source to re-read."""
    if container_type == GZIP:
        sources = [("-", partial(gunzip, content))]
    else:
        package, _ = open_package(content)
        entries = (entry for entry in package.infolist() if not entry.is_dir())
        sources = [
            (entry.filename, partial(_unzip, package, entry)) for entry in entries
        ]
    members, remaining_bytes = [], _KEPT_BYTES
    for name, source in sources:
        member = hold(source, limit)
        members.append((name, member if remaining_bytes > 0 else None, source))
        remaining_bytes -= len(member) if isinstance(member, bytes) else 0
    return members


def _iter_leaf_members(
    value: Value, limit: int, path: tuple[str, ...] = ()
) -> Iterator[tuple]:
    container_type = _detect_container_type(value) if isinstance(value, bytes) else None
    members = (
        try_call(_inflate, value, container_type, limit)[0]
        if container_type and len(path) < MAX_DEPTH
        else None
    )
    if members is not None:
        for name, member, source in members:
            yield from _iter_leaf_members(
                hold(source, limit) if member is None else member, limit, (*path, name)
            )
    elif container_type or path:
        yield "!".join(path), len(path), container_type, *bytes_or_start(
            None if container_type else value
        )


def unpack_containers(
    files: DataFrame, content: str = "content", key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Extract the type, status and text of every document in the containers in `files`, with the container's `key`.

    `member_path` joins the member names from outermost to innermost with '!', and `depth` counts them; the single
    member of a gzip file is named '-'. A container that cannot be fully decompressed, or is nested at `MAX_DEPTH`,
    produces a single row with status 'error'. So does a member that is too large for a Spark value, unless it is
    an image; other members of its container are unaffected.
    """
    limit = value_limit(files.sparkSession)

    def unpack_file(
        container: bytes | None, oversize_start: bytes | None, *key_values
    ) -> Iterator[tuple]:
        for leaf in (
            [("", 0, None, None, oversize_start)]
            if container is None
            else _iter_leaf_members(container, limit)
        ):
            yield *key_values, *leaf

    sources = files.select(
        content,
        optional_column(files, OVERSIZE_START, BYTES).alias(OVERSIZE_START),
        *key,
    )
    containers = sources.filter(
        may_match_types(content, ZIP, GZIP) | may_match_types(OVERSIZE_START, ZIP, GZIP)
    )
    members = flat_map(
        containers, unpack_file, StructType([*containers.schema[2:], *_MEMBER_SCHEMA])
    )
    # Rebalance first, since parsing costs far more than decompression. Members without text only need a sniff prefix.
    has_text = may_match_types("member", *TEXT_TYPES, *READERS)
    required_bytes = F.when(has_text, F.col("member")).otherwise(
        F.substring("member", 1, SNIFF_BYTES)
    )
    return with_text(
        members.withColumn("member", required_bytes).hint("rebalance"), "member"
    ).select(
        *key,
        "member_path",
        "depth",
        F.coalesce("closed_type", "content_type").alias("content_type"),
        "status",
        F.col("text").alias("content"),
    )
