"""Divide large archives into input splits that separate tasks can read.

An archive has no index, and a payload may embed entire records, so a record start found in the middle of a file is
only a candidate. Each task therefore reads speculatively from one candidate and records its start and stop offsets (a
"hop"). A candidate is confirmed once the chain of splits from the start of the file reaches it, and a split without a
valid candidate is rescanned. The splits contain exactly the records that a sequential reader would find.
"""

from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.schemas import LONG, STRING, schema_of
from crawlsift.sources.folders import (
    LISTING_SCHEMA,
    repartition_by_cost,
    open_file,
    reading_cost,
)
from crawlsift.sources.framing import GZIP, PLAIN, SIGNATURES, ArchiveReader, Frame
from crawlsift.sources.members import MEMBER_START, BufferedFile, is_single_member_gzip
from crawlsift.values import value_limit
from crawlsift.workers import flat_map

# Splitting costs an extra read pass. Crawlers rotate their archives at about 1 GB, so those are read as one split.
SPLIT_BYTES = 2 << 30
# A smaller archive is still split if it exceeds both one core's share of the input and this size.
_MIN_SPLIT_BYTES = 32 << 20

# Magic bytes at the start of a gzip member and of a plain record.
_START_SIGNATURES = {GZIP: MEMBER_START, PLAIN: SIGNATURES[PLAIN]}

_HOP_SCHEMA = schema_of(
    file_path=STRING, uri=STRING, file_size=LONG, start=LONG, stop=LONG
)
SPLIT_SCHEMA = schema_of(file_path=STRING, uri=STRING, start=LONG, stop=LONG)


def _find_candidate_offsets(stream: BinaryIO, start: int, stop: int) -> Iterator[int]:
    """Yield the offsets in a byte range where a gzip member or a plain record appears to start."""
    file = BufferedFile(stream)
    signature = _START_SIGNATURES.get(ArchiveReader(stream).packaging)
    while signature and (start := file.find(signature, start)) < stop:
        yield start
        start += 1


def _is_splittable(stream: BinaryIO | None) -> bool:
    return stream is not None and not is_single_member_gzip(BufferedFile(stream))


def _chain_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return contiguous `SPLIT_SCHEMA` rows covering each file, scanning for any splits missing from its `hops`."""
    fs_cache: dict = {}
    limit = value_limit(files.sparkSession)

    def resolve_splits(
        file_path: str, uri: str, size: int, candidates: list[dict]
    ) -> Iterator[tuple]:
        stop_by_start = {
            candidate["start"]: candidate["stop"] for candidate in candidates
        }
        start = 0
        with open_file(uri, fs_cache) as stream:
            if stop_by_start.get(0) == size or not _is_splittable(stream):
                yield file_path, uri, 0, size
                return
            while start < size:
                if not (stop := stop_by_start.get(start)):
                    reader = ArchiveReader(
                        stream, start, (start // split_bytes + 1) * split_bytes, limit
                    )
                    deque(reader, maxlen=0)
                    stop = reader.resume_at or size
                yield file_path, uri, start, stop
                start = stop

    return flat_map(
        files.select(*LISTING_SCHEMA.names, "hops"), resolve_splits, SPLIT_SCHEMA
    )


def _split_large_files(
    large_files: DataFrame, split_bytes: int, cost: int
) -> DataFrame:
    fs_cache: dict = {}
    limit = value_limit(large_files.sparkSession)

    def find_candidate_split(
        file_path: str, uri: str, size: int, boundary: int
    ) -> Iterator[tuple]:
        with open_file(uri, fs_cache) as stream:
            if not _is_splittable(stream):
                yield file_path, uri, size, 0, size
                return
            for start in (
                _find_candidate_offsets(
                    stream, boundary, min(size, boundary + split_bytes)
                )
                if boundary
                else [0]
            ):
                reader = ArchiveReader(stream, start, boundary + split_bytes, limit)
                items = iter(reader)
                if not start or isinstance(next(items, None), Frame):
                    deque(items, maxlen=0)
                    yield file_path, uri, size, start, reader.resume_at or size
                    return

    boundaries = F.sequence(
        F.lit(0).cast(LONG), F.col("file_size") - 1, F.lit(split_bytes).cast(LONG)
    )
    ranges = large_files.select(
        *LISTING_SCHEMA.names, F.explode(boundaries).alias("boundary")
    )
    candidates = flat_map(
        repartition_by_cost(ranges, cost), find_candidate_split, _HOP_SCHEMA
    )
    # The collected list has one candidate per `split_bytes`: 512 offset pairs per terabyte at the default size.
    per_file = candidates.groupBy(LISTING_SCHEMA.names).agg(
        F.collect_list(F.struct("start", "stop")).alias("hops")
    )
    return storage.materialize(_chain_splits(per_file, split_bytes), "stretches")


def _whole_file_splits(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path",
        "uri",
        F.lit(0).cast(LONG).alias("start"),
        F.col("file_size").alias("stop"),
    )


def _compute_stream_splits(listing: DataFrame, split_bytes: int) -> DataFrame:
    """Compute splits for a streaming listing.

    Collecting candidates would require a stateful aggregation, so a single task scans each large archive for split
    boundaries, and the splits are then extracted in parallel.
    """
    is_large = F.col("file_size") > split_bytes
    large_files = listing.filter(is_large).withColumn(
        "hops", F.array().cast("array<struct<start: long, stop: long>>")
    )
    splits = _chain_splits(large_files, split_bytes).repartition(
        listing.sparkSession.sparkContext.defaultParallelism
    )
    return _whole_file_splits(listing.filter(~is_large)).unionByName(splits)


def compute_splits(listing: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Divide the archives in a batch or streaming listing into splits of up to roughly `split_bytes`.

    The result has `SPLIT_SCHEMA` and is partitioned for reading.
    """
    if listing.isStreaming:
        return _compute_stream_splits(listing, split_bytes)
    cost, max_file_size = listing.agg(
        reading_cost("file_size"), F.max("file_size")
    ).first()
    bytes_per_core = max(
        _MIN_SPLIT_BYTES, cost // listing.sparkSession.sparkContext.defaultParallelism
    )
    split_bytes = min(split_bytes, bytes_per_core)
    is_large = F.col("file_size") > split_bytes
    splits = _whole_file_splits(listing.filter(~is_large))
    if max_file_size and max_file_size > split_bytes:
        splits = splits.unionByName(
            _split_large_files(listing.filter(is_large), split_bytes, cost)
        )
    return repartition_by_cost(splits, cost)
