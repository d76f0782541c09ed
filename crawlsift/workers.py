"""Arrow helpers for the few steps that run in Python workers."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 4096
# Convert results to Arrow after this many input bytes, since they use far more memory as Python objects.
_CONVERTED_BYTES = 64 << 10
# A streaming UDF yields its results to Spark after this many input bytes.
_STREAMED_BYTES = 1 << 20


def _slice_by_size(sizes: list[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each once its total size reaches `limit`."""
    start, total = 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit or end == len(sizes):
            yield slice(start, end)
            start, total = end, 0


def _map_distinct_values(
    function: Callable, values: pa.Array, arrow_type: pa.DataType
) -> pa.Array:
    """Map `function` over a string or binary array, calling it once per distinct value. Nulls are preserved."""
    if values.null_count == len(values):
        return pa.nulls(len(values), arrow_type)
    index_by_value = {}
    py_values = values.to_numpy(zero_copy_only=False)
    indices = [
        None if value is None else index_by_value.setdefault(value, len(index_by_value))
        for value in py_values
    ]
    distinct = list(index_by_value)
    slices = _slice_by_size(list(map(len, distinct)), _CONVERTED_BYTES)
    results = pa.concat_arrays(
        [pa.array(list(map(function, distinct[chunk])), arrow_type) for chunk in slices]
    )
    return results if len(results) == len(values) else results.take(indices)


def value_udf(function: Callable, result_type: DataType) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `function` once per distinct non-null value in each batch.

    The UDF is marked non-deterministic to stop the optimizer from duplicating it. Otherwise a filter on its result
    would evaluate it again, and every document would be parsed twice.
    """
    arrow_type = to_arrow_type(result_type)

    def apply(values: pa.Array) -> pa.Array:
        return _map_distinct_values(function, values, arrow_type)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type).asNondeterministic()


def streaming_value_udf(
    function: Callable, result_type: DataType
) -> Callable[[Column], Column]:
    """Create an iterator variant of `value_udf` for large results.

    Batches are split into small chunks, and only one chunk's results are held in memory at a time. Each such UDF
    needs its own JVM-to-Python round trip, whereas UDFs from `value_udf` share one.
    """
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in _slice_by_size(
                pc.binary_length(values).fill_null(0).to_pylist(), _STREAMED_BYTES
            ):
                yield _map_distinct_values(function, values[chunk], arrow_type)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type).asNondeterministic()


def flat_map(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Call `function` with each row's values and emit one output row per tuple it yields.

    Results are streamed from the worker in bounded batches, so a single row's output need not fit in memory.
    """
    arrow_schema = to_arrow_schema(schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*rows)], schema=arrow_schema
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                for row in function(*values):
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield to_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    apply.__name__ = function.__name__
    return df.mapInArrow(apply, schema)


def for_each(df: DataFrame, action: Callable[..., None]) -> None:
    """Call `action` with each row's values on the executors.

    Avoids `DataFrame.foreach`, which would start a second set of Python workers.
    """

    def run_action(*values) -> tuple:
        action(*values)
        return ()

    flat_map(df, run_action, df.schema).write.format("noop").mode("append").save()
