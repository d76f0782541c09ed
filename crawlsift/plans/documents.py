"""Queries on a folder of documents and on raw web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import media, storage
from crawlsift.functions import html
from crawlsift.jobs.files import FileTextTable
from crawlsift.operators.containers import unpack_containers
from crawlsift.operators.documents import extract_texts_by_type, with_text, with_type
from crawlsift.operators.files import (
    explain_failures,
    summarize_extensions,
    extract_files,
)
from crawlsift.operators.mail import mail_part_texts
from crawlsift.operators.other_formats import extract_other_format_texts
from crawlsift.operators.reading_order import extract_texts_in_reading_order
from crawlsift.sources.tables import read_for_parsing, read_table


def _extract_texts(
    spark: SparkSession, tables: str, *media_types: str, count_as: str | None = None
) -> DataFrame:
    texts = extract_texts_by_type(
        read_for_parsing(spark, tables, "loose_files"), "content", *media_types
    )
    count_cols = [F.col("part_count").alias(count_as)] if count_as else []
    return texts.select("file_path", "status", *count_cols, "text")


def html_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the visible body text of each page."""
    return read_for_parsing(spark, tables, "pages").select(
        "page_id", html.html_to_text("html").alias("text")
    )


def office_type_detect(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each file's media type, distinguishing between office formats, and flag corrupt containers."""
    return with_type(read_table(spark, tables, "loose_files"), "content").select(
        "file_path", "content_type", "damaged"
    )


def extract_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the type, status and full body text of each file."""
    texts = with_text(read_for_parsing(spark, tables, "loose_files"), "content")
    return texts.select(
        "file_path", "content_type", "status", F.col("text").alias("content")
    )


def pdf_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each PDF file's page count and its text in drawing order."""
    return _extract_texts(spark, tables, media.PDF, count_as="page_count")


def pdf_reading_order(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the text of each PDF file column by column, with one paragraph per line."""
    return extract_texts_in_reading_order(
        read_for_parsing(spark, tables, "loose_files")
    )


def typeset_reading_order(spark: SparkSession, tables: str) -> DataFrame:
    """Extract text in reading order from typeset PDFs, which mix column layouts on a page and draw words in any order."""
    return extract_texts_in_reading_order(
        read_for_parsing(spark, tables, "typeset_files")
    )


def word_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the body text of each DOCX and OpenDocument text file."""
    return _extract_texts(spark, tables, media.DOCX, media.ODT)


def spreadsheet_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the sheet names and cell values of each XLSX workbook."""
    return _extract_texts(spark, tables, media.XLSX, count_as="sheet_count")


def slides_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the text of each PPTX presentation in slide order."""
    return _extract_texts(spark, tables, media.PPTX, count_as="slide_count")


def rtf_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the visible text of each RTF document."""
    return _extract_texts(spark, tables, media.RTF)


def legacy_word_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the body text of each binary Word 97-2003 document."""
    return _extract_texts(spark, tables, media.DOC)


def other_format_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract text from binary Excel workbooks, MIME mail and UTF-16 files."""
    return extract_other_format_texts(read_table(spark, tables, "loose_files"))


def inbox_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract text from the binary Excel workbooks, MIME mail and UTF-16 files that make up most of the inbox."""
    return extract_other_format_texts(read_for_parsing(spark, tables, "inbox_files"))


def mail_part_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract text from every mail body and attachment in the loose and inbox files, including forwarded messages."""
    loose_files, inbox_files = (
        read_for_parsing(spark, tables, name) for name in ("loose_files", "inbox_files")
    )
    return mail_part_texts(loose_files.unionByName(inbox_files))


def container_unpack(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the text of every document inside nested zip and gzip files."""
    return unpack_containers(read_table(spark, tables, "loose_files"))


def file_type_filter(
    spark: SparkSession,
    tables: str,
    media_types: tuple[str, ...] = (media.PDF, media.PLAIN, media.DOCX, media.XLSX),
) -> DataFrame:
    """Run the file job's text extraction only on files whose detected type is in `media_types`."""
    texts = extract_files(
        read_for_parsing(spark, tables, "loose_files"), media_types=media_types
    )
    return texts.select("file_path", "content_type", "content")


def failed_file_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Report the cause for each file the file job marks FAILED, with the text of those that failed only on length."""
    return explain_failures(read_for_parsing(spark, tables, "loose_files"))


def file_extension_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate file counts and bytes by extension and detected type."""
    return summarize_extensions(read_table(spark, tables, "loose_files"))


def file_text_refresh(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Extract the files into a table keyed by path, merge in incremental changes, and return the table.

    The table is stored in `folder`, by default a new scratch folder. If the table exists, only changes are extracted.
    """
    table = FileTextTable(spark, folder or storage.scratch_folder(spark, "file-table"))
    table.create_if_absent(read_for_parsing(spark, tables, "loose_files"))
    table.apply_changes(read_table(spark, tables, "file_changes"))
    return table.read().select("file_path", "content", "change_id")
