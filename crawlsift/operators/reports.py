"""Extraction reports. Each projects records down to a few metrics before any shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import total
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.routing import KINDS
from crawlsift.functions.urls import capture_time, site_host
from crawlsift.operators.records import (
    DROP,
    drop_system_records,
    extract_records,
    has_failed,
    is_truncated,
)
from crawlsift.schemas import ERROR, MALFORMED, RECORD_KEY, STATUSES

NONE = "(none)"


def build_run_report(extracted: DataFrame) -> DataFrame:
    """Aggregate record count, input bytes, output characters and share of all records by kind, type and status."""
    totals = (
        extracted.fillna(NONE, ["kind", "content_type"])
        .groupBy("kind", "content_type", "status")
        .agg(
            F.count("*").alias("records"),
            total(F.length("payload")).alias("payload_bytes"),
            total(F.length("content")).alias("content_chars"),
        )
    )
    # Types and statuses are fixed sets, so this single-partition window holds a few dozen rows at most.
    return totals.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy(F.lit(0)))
    )


def profile_hosts(extracted: DataFrame) -> DataFrame:
    """Summarize distinct valid records per host: counts by kind, errors, payload and text sizes, and crawl period."""
    record_metrics = extracted.filter(F.col("status") != MALFORMED).select(
        *RECORD_KEY,
        site_host("target_uri").alias("host"),
        "kind",
        "status",
        F.length("payload").alias("payload_bytes"),
        F.length("content").alias("content_chars"),
        capture_time("warc_date").alias("captured_at"),
    )
    return (
        record_metrics.distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_records")
                for kind in KINDS
            ),
            F.count_if(F.col("status") == ERROR).alias("error_records"),
            total("payload_bytes").alias("payload_bytes"),
            total("content_chars").alias("content_chars"),
            F.min("captured_at").alias("first_capture"),
            F.max("captured_at").alias("last_capture"),
        )
    )


def summarize_failure_causes(extracted: DataFrame) -> DataFrame:
    """Count distinct failed records by status, detected type and cause, with each group's first record as an example.

    Numbers and quoted names in a cause are masked so that similar failures group together. `truncated_records` counts
    records that the crawler marked as truncated, which a better parser would not fix.
    """
    cause = F.regexp_replace(
        "message", r"(?<![\w-])(?:0x\p{XDigit}+|\d+|b?'[^']*')", "_"
    )
    failures = extracted.filter(has_failed("status")).select(
        *RECORD_KEY,
        "status",
        F.coalesce("detected_type", F.lit(NONE)).alias("detected_type"),
        cause.alias("cause"),
        is_truncated("headers").alias("truncated"),
    )
    example = F.min(F.struct(*RECORD_KEY))
    return (
        failures.distinct()
        .groupBy("status", "detected_type", "cause")
        .agg(
            F.count("*").alias("records"),
            F.count_if("truncated").alias("truncated_records"),
            example["file_name"].alias("example_file"),
            example["file_offset"].alias("example_offset"),
        )
    )


def aggregate_hourly_outcomes(records: DataFrame) -> DataFrame:
    """Aggregate status counts and payload bytes per capture hour, without deduplicating. Supports streaming input."""
    # Use arithmetic because `date_trunc` is affected by the session time zone and its DST gaps.
    captured_at = capture_time("warc_date")
    hour_start = F.timestamp_add(
        "HOUR", F.hour(captured_at), captured_at.cast("date").cast("timestamp_ntz")
    )
    timestamped = records.filter(captured_at.isNotNull())
    return (
        extract_records(timestamped)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_records")
                for status in STATUSES
            ),
            total(F.length("payload")).alias("payload_bytes"),
        )
    )


def get_largest_by_type(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` distinct records by payload size per sniffed type, ranked from 1 with ties broken by record key."""
    size_window = Window.orderBy(F.desc("payload_length"), *RECORD_KEY)
    sizes = (
        drop_system_records(records)
        .filter(F.length("payload") > 0)
        .select(
            sniff_type("payload").alias("content_type"),
            *RECORD_KEY,
            "target_uri",
            F.length("payload").cast("bigint").alias("payload_length"),
        )
        .distinct()
    )
    # Spark applies the rank limit before the shuffle, so each type's window receives at most `top_n` rows per task.
    ranked = sizes.withColumn(
        "size_rank", F.row_number().over(size_window.partitionBy("content_type"))
    )
    return ranked.filter(F.col("size_rank") <= top_n).select(
        "content_type", "size_rank", *RECORD_KEY, "target_uri", "payload_length"
    )


def stratified_sample(
    records: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` distinct valid records per content type and status, with their id and content.

    Records are selected by a hash of their record key, so sampling is uniform and deterministic for a given seed.
    Content is excluded while sampling: the few sampled records are fetched and extracted again afterwards.
    """
    strata_cols = ["content_type", "status"]
    outcomes = extract_records(records, malformed=DROP).select(
        *strata_cols, *RECORD_KEY
    )
    population = storage.materialize(outcomes.distinct(), "strata")
    sample_window = Window.partitionBy(strata_cols).orderBy(
        F.xxhash64(F.lit(seed), *RECORD_KEY), *RECORD_KEY
    )
    strata_counts = population.groupBy(strata_cols).agg(
        F.count("*").alias("stratum_records")
    )
    # Types and statuses are fixed sets, so at most a few dozen times `sample_size` rows are collected.
    ranked = population.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).filter(F.col("sample_no") <= sample_size)
    sample_keys = ranked.join(strata_counts, strata_cols).drop(*strata_cols).toArrow()
    # Literal file names allow predicate pushdown, so the scan skips the row groups of all other archives.
    candidates = records.filter(
        F.col("file_name").isin(sample_keys["file_name"].unique().to_pylist())
    )
    sampled = candidates.join(
        F.broadcast(records.sparkSession.createDataFrame(sample_keys)), list(RECORD_KEY)
    )
    return (
        extract_records(sampled)
        .select(
            *strata_cols, "sample_no", "stratum_records", *RECORD_KEY, "id", "content"
        )
        .dropDuplicates(list(RECORD_KEY))
    )
