"""List and read files on the executors.

Spark's `binaryFile` source skips empty files, fails on unreadable ones, loads each file fully into memory and keeps
the listing in a single process. Here the listing is a DataFrame, and every file gets a row regardless of its state.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import total
from crawlsift.schemas import BYTES, LONG, STRING, schema_of
from crawlsift.values import OVERSIZE_START, hold, iter_chunks, value_limit
from crawlsift.workers import flat_map

LISTING_SCHEMA = schema_of(file_path=STRING, uri=STRING, file_size=LONG)
_CONTENT_SCHEMA = schema_of(
    file_path=STRING,
    file_size=LONG,
    content=BYTES,
    **{OVERSIZE_START: BYTES},
    content_md5=STRING,
)

TASK_BYTES = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_HIDDEN_PREFIXES = (".", "_")
_URI = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?/*(.*)", re.DOTALL)


def resolve_filesystem(
    uri: str, fs_cache: dict[str, tuple[FileSystem, str]]
) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, which unlike a true URI is not percent-encoded.

    Connections are cached in `fs_cache` for reuse.
    """
    scheme, authority, path = _URI.fullmatch(uri).groups()
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    if root_uri not in fs_cache:
        fs_cache[root_uri] = FileSystem.from_uri(root_uri)
    file_system, root = fs_cache[root_uri]
    return file_system, f"{root.rstrip('/')}/{path}"


def open_file(
    uri: str, fs_cache: dict[str, tuple[FileSystem, str]]
) -> AbstractContextManager[pa.NativeFile | None]:
    """Open a file as a context manager that yields None if the file is missing or access is denied.

    Other errors may be transient, so they propagate to trigger a task retry.
    """
    file_system, path = resolve_filesystem(uri, fs_cache)
    try:
        return file_system.open_input_file(path)
    except (FileNotFoundError, PermissionError):
        return nullcontext()


def _split_pattern(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Split a path into the base folder before its first wildcard and a glob pattern for each level below it."""
    wildcard = (
        None if storage.exists(spark, path) else re.search(r"[^/]*[*?\[].*", path)
    )
    folder, patterns = (
        (path[: wildcard.start()] or ".", wildcard[0].rstrip("/").split("/"))
        if wildcard
        else (path, [])
    )
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"The input folder {folder} does not exist")
    return folder, patterns


def _list_entries(folders: DataFrame, pattern: str, skip_hidden: bool) -> DataFrame:
    """List the entries in each folder, keeping names that match `pattern`. Subfolders have a null size."""
    fs_cache: dict = {}

    def list_folder(relative_path: str, uri: str) -> Iterator[tuple]:
        file_system, path = resolve_filesystem(uri, fs_cache)
        if not relative_path and (root_info := file_system.get_file_info(path)).is_file:
            yield root_info.base_name, uri, root_info.size
            return
        for entry in file_system.get_file_info(FileSelector(path)):
            name = entry.base_name
            size = None if entry.type == FileType.Directory else entry.size or 0
            if fnmatchcase(name, pattern) and not (
                skip_hidden and name.startswith(_HIDDEN_PREFIXES)
            ):
                yield f"{relative_path}/{name}".lstrip("/"), f"{uri}/{name}", size

    return flat_map(folders.select("file_path", "uri"), list_folder, LISTING_SCHEMA)


def list_files(
    spark: SparkSession, folder: str, *, skip_hidden: bool = False
) -> DataFrame:
    """Return a snapshot of the files under `folder`, with their relative `file_path`, `uri` and `file_size`.

    The path may contain the wildcards `*`, `?` and `[...]`, as in `crawl/2021-*/*.warc.gz`; `file_path` then starts at
    the first component with a wildcard. `skip_hidden` excludes names that begin with '.' or '_', as Hadoop does. The
    tree is listed breadth-first, so that even a single large subtree is distributed across tasks.
    """
    base_path, patterns = _split_pattern(spark, folder)
    root_columns = {
        "file_path": F.lit(""),
        "uri": F.lit(storage.qualify_path(spark, base_path)),
    }
    folders = spark.range(1, numPartitions=1).withColumns(root_columns)
    folder_count = 1
    listings = []
    is_folder = F.col("file_size").isNull()
    while folder_count or patterns:
        entries = _list_entries(folders, patterns[0] if patterns else "*", skip_hidden)
        entries, folder_count = storage.materialize_and_count(
            entries, "listing", is_folder
        )
        if patterns and entries.isEmpty():
            raise FileNotFoundError(f"Nothing matches {folder}")
        patterns = patterns[1:]
        if not patterns:
            listings.append(entries.filter(~is_folder))
        folders = entries.filter(is_folder).repartition(
            min(folder_count or 1, spark.sparkContext.defaultParallelism)
        )
    return reduce(DataFrame.union, listings)


def reading_cost(size: Column | str) -> Column:
    """Return an aggregate expression for the total file size plus a per-file open cost, in bytes."""
    return total(size) + F.count("*") * _OPEN_COST_BYTES


def repartition_by_cost(listing: DataFrame, cost: int) -> DataFrame:
    """Repartition a listing based on its `reading_cost`, which Spark cannot estimate from the size of its rows."""
    cores = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(cores * (cost // (cores * TASK_BYTES) + 1))


def load_files(listing: DataFrame) -> DataFrame:
    """Load the listed files as `file_path`, `file_size`, `content` and `content_md5`.

    `content` is null if the file cannot be opened or exceeds the size limit. Oversize files populate `OVERSIZE_START`
    instead.
    """
    fs_cache: dict = {}
    limit = value_limit(listing.sparkSession)

    def load_file(file_path: str, uri: str, size: int) -> Iterator[tuple]:
        with open_file(uri, fs_cache) as stream:
            if stream and stream.size() > limit:
                oversize = hold(lambda: iter_chunks(stream), limit=0)
                yield file_path, size, None, oversize.start, oversize.md5
            else:
                yield file_path, size, stream and stream.read(), None, None

    [cost] = listing.agg(reading_cost("file_size")).first()
    files = flat_map(
        repartition_by_cost(listing.select(LISTING_SCHEMA.names), cost),
        load_file,
        _CONTENT_SCHEMA,
    )
    return files.withColumn("content_md5", F.coalesce("content_md5", F.md5("content")))


def read_files(
    spark: SparkSession, folder: str, *, skip_hidden: bool = False
) -> DataFrame:
    """Read every file under `folder`, one row per file. See `load_files` for the columns."""
    return load_files(list_files(spark, folder, skip_hidden=skip_hidden))
