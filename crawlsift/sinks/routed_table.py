"""A partitioned Parquet table of extraction results and quarantined records.

    outcome=extracted/kind=html          outcome=quarantine/kind=error
    outcome=extracted/kind=plaintext     outcome=quarantine/kind=malformed
    outcome=extracted/kind=others

A single write populates all five partitions, so every payload is parsed once and each record goes to exactly one of
the two outputs. Each partition can be read independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from crawlsift import storage
from crawlsift.operators.records import has_failed
from crawlsift.schemas import RECORD_KEY, RECORD_SCHEMA, STRING, schema_of
from crawlsift.settings import WIDE_ROW_SETTINGS, defaults

PARTITION_COLUMNS = ("outcome", "kind")
EXTRACTED, QUARANTINE = "extracted", "quarantine"

_REPLAY_COLUMNS = [name for name in RECORD_SCHEMA.names if name not in RECORD_KEY]
_RESULT_COLUMNS = ["id", "content_type", "status", "content"]
_FAILURE_COLUMNS = ["detected_type", "message"]
_SCHEMA = schema_of(
    **{field.name: field.dataType for field in RECORD_SCHEMA},
    **dict.fromkeys([*_RESULT_COLUMNS, *_FAILURE_COLUMNS, *PARTITION_COLUMNS], STRING),
)


def to_routed_rows(extracted: DataFrame) -> DataFrame:
    """Build the output rows, including `PARTITION_COLUMNS`. Only failed records keep their headers and payload."""
    is_failed = has_failed("status")
    return extracted.withColumns(
        {
            **{
                name: F.when(is_failed, F.col(name))
                for name in _REPLAY_COLUMNS + _FAILURE_COLUMNS
            },
            "outcome": F.when(is_failed, QUARANTINE).otherwise(EXTRACTED),
            "kind": F.when(is_failed, F.col("status")).otherwise(F.col("kind")),
        }
    ).select(_SCHEMA.names)


def write_routed_table(extracted: DataFrame, folder: str) -> None:
    """Write the result of `extract_records` to a new folder."""
    storage.require_absent(extracted.sparkSession, folder)
    with defaults(extracted.sparkSession, WIDE_ROW_SETTINGS):
        to_routed_rows(extracted).write.partitionBy(*PARTITION_COLUMNS).parquet(folder)


def read_routed_table(
    spark: SparkSession, folder: str, **extra_partitions: DataType
) -> DataFrame:
    """Read the table in `folder`, or several tables nested below it under the `extra_partitions` columns."""
    return spark.read.schema(
        StructType([*_SCHEMA, *schema_of(**extra_partitions)])
    ).parquet(folder)


def select_extracted(df: DataFrame) -> DataFrame:
    """Select rows with status 'ok' or 'unsupported'. Filtering the result on `kind` prunes the other partitions."""
    return df.filter(F.col("outcome") == EXTRACTED).select(
        "kind", *RECORD_KEY, *_RESULT_COLUMNS
    )


def select_quarantined(df: DataFrame) -> DataFrame:
    """Select failed records, unchanged so they can be replayed, with `id`, `status`, `detected_type` and `message`."""
    return df.filter(F.col("outcome") == QUARANTINE).select(
        *RECORD_SCHEMA.names, "id", "status", *_FAILURE_COLUMNS
    )


def read_extracted(spark: SparkSession, folder: str) -> DataFrame:
    return select_extracted(read_routed_table(spark, folder))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return select_quarantined(read_routed_table(spark, folder))
