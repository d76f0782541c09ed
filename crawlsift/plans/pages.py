"""Queries across related crawl records: repeated captures, revisits and redirects."""

from pyspark.sql import DataFrame, SparkSession

from crawlsift.operators.history import (
    get_latest_texts,
    extract_page_captures,
    build_text_versions,
)
from crawlsift.operators.redirects import resolve_redirects
from crawlsift.operators.revisits import resolve_revisits
from crawlsift.sources.tables import read_for_parsing, read_table


def latest_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the text of each page's latest successful capture."""
    return get_latest_texts(
        extract_page_captures(read_for_parsing(spark, tables, "warc_records"))
    )


def page_text_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Build each page's text version history. Markup-only changes do not create a new version."""
    return build_text_versions(
        extract_page_captures(read_for_parsing(spark, tables, "warc_records"))
    )


def revisit_text_resolve(spark: SparkSession, tables: str) -> DataFrame:
    """Return each revisit record with the text of its original response."""
    return resolve_revisits(read_table(spark, tables, "warc_records"))


def redirect_resolve(spark: SparkSession, tables: str) -> DataFrame:
    """Return each redirecting URL with the id of its destination record, or the reason it could not be resolved."""
    return resolve_redirects(read_table(spark, tables, "warc_records"))
