"""Data quality checks on archives and records that distinguish corrupt input from extraction errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions.base import ascii_lower
from crawlsift.functions.digests import sha1_base32
from crawlsift.functions.headers import bare_media_type, header_value
from crawlsift.operators.documents import with_type
from crawlsift.operators.records import DROP, is_system_record, validate_records
from crawlsift.operators.reports import NONE
from crawlsift.schemas import RECORD_KEY
from crawlsift.sources.archives import scan_outline
from crawlsift.sources.splits import SPLIT_BYTES

_SHA1_LABEL = "sha1:"


def audit_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Report each archive's packaging and record counts, whether it is truncated and whether it is splittable."""
    record_count = F.count("shares_offset")
    return (
        scan_outline(archives, split_bytes)
        .groupBy("file_path")
        .agg(
            F.max("packaging").alias("packaging"),
            record_count.alias("records"),
            F.count_if(is_system_record("record_content_type")).alias("system_records"),
            F.bool_or("cut_off").alias("cut_off"),
            ((record_count > 0) & (F.count_if("shares_offset") == 0)).alias(
                "splittable"
            ),
        )
    )


def check_digests(records: DataFrame) -> DataFrame:
    """Count distinct responses per archive whose recorded SHA-1 digest matches, does not match or is missing."""
    responses = records.filter(
        (F.col("warc_type") == "response") & F.col("payload").isNotNull()
    )
    recorded = F.col("recorded")
    actual = F.concat(F.lit(_SHA1_LABEL), F.lower(sha1_base32("payload")))
    matches = F.col("matches")
    return (
        responses.withColumn("recorded", header_value("headers", "WARC-Payload-Digest"))
        .withColumn("recorded", ascii_lower("recorded"))
        .select(
            *RECORD_KEY,
            F.when(recorded.startswith(_SHA1_LABEL), recorded == actual).alias(
                "matches"
            ),
        )
        .distinct()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(matches).alias("matched"),
            F.count_if(~matches).alias("mismatched"),
            F.count_if(matches.isNull()).alias("unchecked"),
            F.min(F.when(~matches, F.col("file_offset"))).alias("first_bad_offset"),
        )
    )


def find_shared_ids(records: DataFrame) -> DataFrame:
    """Find IDs shared by multiple distinct valid records, which would overwrite each other in a store keyed by ID.

    Payloads are compared by SHA-256 to avoid shuffling them.
    """
    record_metadata = validate_records(records, DROP).select(
        *RECORD_KEY,
        "id",
        (F.col("warc_type") == "response").alias("is_response"),
        "target_uri",
        F.when(F.length("payload") > 0, F.unhex(F.sha2("payload", 256))).alias(
            "payload_sha"
        ),
    )
    return (
        record_metadata.distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_response").alias("responses"),
            F.count_distinct("target_uri").alias("distinct_uris"),
            F.count_distinct("payload_sha").alias("distinct_payloads"),
        )
        .filter(F.col("records") > 1)
    )


def compare_declared_types(records: DataFrame) -> DataFrame:
    """Count distinct responses with a non-empty body by server-declared and detected media type."""
    responses = records.filter(
        (F.col("warc_type") == "response")
        & F.col("http_status").isNotNull()
        & (F.length("payload") > 0)
    )
    declared = F.coalesce(
        F.nullif(bare_media_type("http_content_type"), F.lit("")), F.lit(NONE)
    )
    pair_counts = (
        with_type(responses, "payload")
        .select(
            *RECORD_KEY,
            declared.alias("declared_type"),
            F.col("content_type").alias("detected_type"),
        )
        .distinct()
        .groupBy("declared_type", "detected_type")
        .agg(F.count("*").alias("records"))
    )
    return pair_counts.withColumns(
        {
            "share_of_declared": F.col("records")
            / F.sum("records").over(Window.partitionBy("declared_type")),
            "agrees": F.col("declared_type") == F.col("detected_type"),
        }
    )
