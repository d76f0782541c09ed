"""Queries for each stage of the archive record extraction pipeline.

Queries that write output use `folder`, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import media, storage
from crawlsift.functions import urls
from crawlsift.functions.headers import header_text, header_value, header_values
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.routing import HTML_KIND, MARKUP_TYPES
from crawlsift.functions.text import declared_charset, decode_as
from crawlsift.jobs.archives import run_html_job, run_table_job
from crawlsift.operators import records as operators
from crawlsift.operators.containers import unpack_containers
from crawlsift.operators.documents import may_match_types, extract_texts_by_type
from crawlsift.schemas import RECORD_KEY
from crawlsift.sinks.routed_table import (
    read_extracted,
    read_quarantine,
    write_routed_table,
)
from crawlsift.sinks.sequence_files import write_pairs
from crawlsift.sources.tables import (
    read_for_parsing,
    read_table,
    repartition_input,
    table_path,
)


def warc_header_get(spark: SparkSession, tables: str) -> DataFrame:
    """Look up WARC headers that have no dedicated column, and format the full header list as text."""
    return read_table(spark, tables, "warc_records").select(
        *RECORD_KEY,
        header_value("headers", "WARC-IP-Address").alias("ip_address"),
        header_value("headers", "WARC-Payload-Digest").alias("payload_digest"),
        header_value("headers", "WARC-Refers-To").alias("refers_to"),
        header_value("headers", "WARC-Truncated").alias("truncated"),
        header_values("headers", "WARC-Concurrent-To").alias("concurrent_to"),
        header_text("headers").alias("header_text"),
    )


def drop_system_records(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out crawler metadata and DNS lookups, keeping the records that may hold content."""
    return operators.drop_system_records(
        read_table(spark, tables, "warc_records")
    ).select(*RECORD_KEY, "record_id", "warc_type", "target_uri", "record_content_type")


def url_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each record's URL into protocol, host, path and query. Invalid URLs yield nulls."""
    parts = urls.url_parts("target_uri").alias("parts")
    return (
        read_table(spark, tables, "warc_records")
        .select(*RECORD_KEY, parts)
        .select(*RECORD_KEY, "parts.*")
    )


def build_record_id(spark: SparkSession, tables: str) -> DataFrame:
    """Build each record's id (`protocol::host::path::query::date`) and parse its capture time."""
    return read_table(spark, tables, "warc_records").select(
        *RECORD_KEY,
        urls.compact_date("warc_date").alias("compact_date"),
        urls.record_id("target_uri", "warc_date").alias("id"),
        urls.capture_time("warc_date").alias("captured_at"),
    )


def mime_detect(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each payload's media type using only its leading bytes."""
    return read_table(spark, tables, "warc_records").select(
        *RECORD_KEY, sniff_type("payload").alias("content_type")
    )


def html_charset_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each HTML payload using the charset declared by its byte order mark, HTTP header or markup."""
    pages = read_table(spark, tables, "warc_records").filter(
        may_match_types("payload", media.HTML)
    )
    return pages.withColumn(
        "declared", declared_charset("payload", "http_content_type")
    ).select(
        *RECORD_KEY,
        "declared.charset",
        F.col("declared.source").alias("charset_source"),
        decode_as("payload", "declared.charset").alias("html"),
    )


def xml_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """The character data of archived XML documents and RSS feeds; an error if they are not well-formed."""
    texts = extract_texts_by_type(
        read_table(spark, tables, "warc_records"), "payload", media.XML, media.RSS
    )
    return texts.select(*RECORD_KEY, "content_type", "status", "text")


def archived_container_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract text from documents inside crawled zip and gzip files, which regular extraction marks 'unsupported'."""
    records = operators.validate_records(
        read_table(spark, tables, "warc_records"), operators.DROP
    )
    return unpack_containers(records, "payload", [*RECORD_KEY, "id"])


def malformed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return records missing a content type, date, valid URL or payload, with the reason they failed validation."""
    validated = operators.validate_records(read_table(spark, tables, "warc_records"))
    return validated.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "target_uri", "reason"
    )


def warc_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each record's id, detected type, route, status and content. HTML stays raw; failures become rows."""
    return operators.extract_records(
        read_for_parsing(spark, tables, "warc_records")
    ).select(
        *RECORD_KEY, "id", "content_type", "kind", "status", "content", "error_text"
    )


def typed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extract records into the three string columns of a keyed store: id, content type, and content or error text."""
    records = read_for_parsing(spark, tables, "warc_records")
    return operators.to_typed_rows(
        operators.extract_records(records, malformed=operators.DROP)
    )


def routed_table_job(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Write a table partitioned by route, quarantine the failures, and read back the extracted rows."""
    records = repartition_input(spark.read.parquet(table_path(tables, "warc_records")))
    return read_extracted(
        spark, run_table_job(records, folder or storage.scratch_folder(spark, "routed"))
    )


def quarantine(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate failed records, quarantine them in full, and return a summary of each quarantined record."""
    failures = operators.extract_failures(
        read_for_parsing(spark, tables, "warc_records")
    )
    folder = folder or storage.scratch_folder(spark, "quarantine")
    write_routed_table(failures.dropDuplicates(list(RECORD_KEY)), folder)
    return read_quarantine(spark, folder).select(
        *RECORD_KEY,
        "id",
        "status",
        "detected_type",
        F.length("payload").cast("bigint").alias("payload_length"),
        operators.is_truncated("headers").alias("truncated"),
        "message",
    )


def html_folder_text_job(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Run both HTML stages: write the pages to the html SequenceFile folder, then convert that folder to text."""
    markup = read_for_parsing(spark, tables, "warc_records").filter(
        may_match_types("payload", *MARKUP_TYPES)
    )
    extracted = operators.extract_records(markup)
    pairs = extracted.filter(F.col("kind") == HTML_KIND).select(
        "id", F.col("content").alias("value")
    )
    folder = folder or storage.scratch_folder(spark, "html-stages")
    write_pairs(pairs, f"{folder}/{HTML_KIND}")
    return run_html_job(spark, f"{folder}/{HTML_KIND}", f"{folder}/text")
