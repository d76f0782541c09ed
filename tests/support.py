"""Test helpers for comparing results and inspecting query plans."""

import io
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates."""
    actual_counts = Counter(
        map(repr, collect_rows(actual) if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(repr(tuple(row)) for row in expected)
    unexpected, missing = (
        [row[:400] for row in sorted(rows)[:5]]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not unexpected and not missing, "\n".join(
        ["unexpected:", *unexpected, "missing:", *missing]
    )


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[str], Column], values: list
) -> list:
    """Apply a column function to a list of values and return the results in input order."""
    indexed_df = spark.createDataFrame(
        pa.table({"number": range(len(values)), "value": values})
    )
    return [
        result
        for _, result in sorted(
            collect_rows(indexed_df.repartition(4).select("number", column_fn("value")))
        )
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def write_files(directory: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by all tasks in a local session while `action` runs."""

    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
