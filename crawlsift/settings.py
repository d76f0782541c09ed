"""Spark session defaults for specific pipeline steps. They never override user-provided settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For rows that hold whole documents. Concurrent writers let a task keep one file open per route instead of sorting its
# rows by route first. Read and parse in small batches, as extracted text can be far larger than the source document.
WIDE_ROW_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Spark's default state store uses the executor heap, which cannot hold the streaming state of a large crawl.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Keep Arrow batches small: several copies of each are held off-heap, in both the JVM and Python.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# For steps that write an intermediate table. Their shuffle files are never reused, so clean them up eagerly instead
# of waiting for garbage collection.
INTERMEDIATE_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_ARROW_BATCH_SETTINGS,
}


def apply_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings not already set on the session and return their keys. They stay in effect until unset."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    return applied_keys


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Scope `apply_defaults` to a `with` block. A stream started inside the block keeps the settings afterwards."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
