"""Reports, audits, estimates and classifiers over crawl records."""

from pyspark.sql import DataFrame, SparkSession

from crawlsift.operators import audits, estimates, learning, reports
from crawlsift.operators.records import DROP, extract_failures, extract_records
from crawlsift.sources.tables import read_for_parsing, read_table


def extraction_report(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate record counts, input bytes and output characters by route, content type and status."""
    return reports.build_run_report(
        extract_records(read_for_parsing(spark, tables, "warc_records"))
    )


def host_extraction_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each host's volume by route, parse errors, text yield and crawl period."""
    return reports.profile_hosts(
        extract_records(read_for_parsing(spark, tables, "warc_records"), malformed=DROP)
    )


def failed_record_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Count failed records by cause, with an example of each, to help prioritize fixes."""
    return reports.summarize_failure_causes(
        extract_failures(read_for_parsing(spark, tables, "warc_records"))
    )


def largest_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten largest payloads per content type. These are expensive to extract without a length limit."""
    return reports.get_largest_by_type(read_table(spark, tables, "warc_records"))


def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible stratified sample of twenty results per content type and status for manual review."""
    return reports.stratified_sample(read_for_parsing(spark, tables, "warc_records"))


def payload_digest_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count the response payloads in each archive that match their recorded digests."""
    return audits.check_digests(read_table(spark, tables, "warc_records"))


def id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find ids shared by multiple records."""
    return audits.find_shared_ids(read_table(spark, tables, "warc_records"))


def declared_vs_detected_type(spark: SparkSession, tables: str) -> DataFrame:
    """Compare server-declared media types with those detected from the payload bytes."""
    return audits.compare_declared_types(read_table(spark, tables, "warc_records"))


def approx_distinct_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct URLs captured per host."""
    return estimates.estimate_distinct_urls_per_host(
        read_table(spark, tables, "warc_records")
    )


def approx_heavy_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Find hosts with more than about 1% of all records, which would create hotspots in a store keyed by id."""
    return estimates.find_frequent_hosts(read_table(spark, tables, "warc_records"))


def approx_payload_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate payload size quantiles per content type, to help set memory and length limits."""
    return estimates.estimate_payload_quantiles(
        read_table(spark, tables, "warc_records")
    )


def learned_plaintext_format(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each plaintext record as a robots file, script, style sheet, JSON, CSV, markup or prose."""
    labels = read_table(spark, tables, "payload_labels")
    return learning.learn_formats(
        read_for_parsing(spark, tables, "warc_records"), labels
    )


def learned_charset_guess(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each text payload's charset, for pages whose declared charset is missing or wrong."""
    labels = read_table(spark, tables, "payload_labels")
    return learning.learn_charsets(
        read_for_parsing(spark, tables, "warc_records"), labels
    )


def legacy_charset_text(spark: SparkSession, tables: str) -> DataFrame:
    """Decode non-UTF-8 payloads with their predicted charset to avoid garbled text."""
    labels = read_table(spark, tables, "payload_labels")
    return learning.recode_legacy_texts(
        read_for_parsing(spark, tables, "warc_records"), labels
    )
