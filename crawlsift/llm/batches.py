"""Moves rows between Spark's Arrow batches and NumPy, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlsift.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
    find_runs,
)

Batches = Iterator[pa.RecordBatch]

# NumPy steps hold about a dozen 64-bit values for each byte of text, so they take this many bytes at a time.
CHUNK_BYTES = 1 << 19


def release_memory() -> None:
    """Return freed memory to the system. A worker outlives its tasks, and would otherwise keep the peaks of all."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """A few rows as part of the plan. Given as a list, they would start a second set of workers on each executor."""
    struct = StructType.fromDDL(schema)
    named = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(named, to_arrow_schema(struct)), struct
    )


def map_batches(
    frame: DataFrame,
    function: Callable[[Batches], Iterable[list]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for a function that yields lists of NumPy or Arrow columns. Unsigned hashes keep their bits."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def signed(column):
        return (
            column.view(np.int64)
            if isinstance(column, np.ndarray) and column.dtype == np.uint64
            else column
        )

    def apply(batches: Batches) -> Batches:
        release_memory()
        for columns in function(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    [signed(column) for column in columns], schema=arrow_schema
                )
        release_memory()

    apply.__name__ = function.__name__
    return frame.mapInArrow(apply, struct)


def rebatch_by_size(batches: Batches, column: str, limit: int = CHUNK_BYTES) -> Batches:
    """The same rows in batches that hold about `limit` bytes of a string or binary column without nulls."""
    for batch in batches:
        for rows in iter_chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[rows]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Re-cut batches that are sorted by an integer key, so that no key spans two. The caller bounds the groups."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        last_group = find_runs(rows[key].to_numpy())[0][-1]
        if last_group:
            yield rows[:last_group]
        held = [rows[last_group:]]
    yield from held


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in an array of lists without nulls, end to end, and the offsets of its lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Ranges of bytes, which may overlap, as a binary array."""
    return to_binary_array(
        data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
