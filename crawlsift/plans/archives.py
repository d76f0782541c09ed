"""Queries on raw archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.operators.audits import audit_archives
from crawlsift.sources.archives import scan_blocks, scan_records
from crawlsift.sources.tables import read_for_parsing


def record_index(archives: DataFrame) -> DataFrame:
    """Return every complete record with its position, its headers, and the length and MD5 of its block."""
    return scan_blocks(archives).drop("block")


def http_payload_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return each archived message's HTTP status, declared type and location, and its decoded payload's length and MD5."""
    return scan_records(read_for_parsing(spark, tables, "archive_files")).select(
        F.col("file_name").alias("file_path"),
        "record_id",
        "http_status",
        "http_content_type",
        "http_location",
        "payload_length",
        "payload_md5",
    )


def archive_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each archive's packaging and record counts, whether it is truncated and whether it is splittable."""
    return audit_archives(read_for_parsing(spark, tables, "archive_files"))
