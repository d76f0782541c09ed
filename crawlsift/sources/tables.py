"""Batch and streaming readers for the input tables, which are stored as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import schemas

TABLES = {
    "warc_records": schemas.RECORD_SCHEMA,
    "archive_files": schemas.FILE_SCHEMA,
    "loose_files": schemas.FILE_SCHEMA,
    "typeset_files": schemas.FILE_SCHEMA,
    "inbox_files": schemas.FILE_SCHEMA,
    "file_changes": schemas.FILE_CHANGE_SCHEMA,
    "text_store": schemas.STORED_TEXT_SCHEMA,
    "store_puts": schemas.PUT_SCHEMA,
    "store_gets": schemas.GET_SCHEMA,
    "payload_labels": schemas.LABEL_SCHEMA,
    "pages": schemas.PAGE_SCHEMA,
}

# Set to "true" for tables with fewer row groups than there are cores. Rows are then shuffled before they are parsed.
SPREAD_SETTING = "spark.crawlsift.spreadInput"

# Maximum new input per core in a micro-batch. This bounds the work that is reprocessed after a restart.
_TRIGGER_BYTES_PER_CORE = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of `TABLES`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with `read_table`, optionally repartitioned for CPU-bound rather than I/O-bound work."""
    return repartition_input(read_table(spark, folder, name))


def repartition_input(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores if `SPREAD_SETTING` is enabled."""
    spark = df.sparkSession
    if spark.conf.get(SPREAD_SETTING, "false").lower() != "true":
        return df
    # Avoid the sort that a round-robin `repartition` performs to keep task retries deterministic.
    cores = spark.sparkContext.defaultParallelism
    return df.repartitionById(cores, (F.col("_metadata.row_index") % cores).cast("int"))


def stream_options(spark: SparkSession) -> dict[str, object]:
    """Return the options for a streaming file source.

    `maxFileAge` is raised because, by default, Spark skips files over a week older than the newest one it has seen.
    """
    return {
        "maxBytesPerTrigger": _TRIGGER_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        "maxFileAge": "100000d",
    }


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of `TABLES` as a stream of its existing and newly added files."""
    # A streaming source must be a folder or a glob. The braces make a glob, so the table may be a single file too.
    pattern = f"{folder.rstrip('/')}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLES[name])
        .options(**stream_options(spark))
        .parquet(pattern)
    )


def stream_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table with `stream_table`, optionally repartitioned for CPU-bound work."""
    return repartition_input(stream_table(spark, folder, name))
