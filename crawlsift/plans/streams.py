"""Queries that run a streaming job over all available data in a table and return the job's output.

The job keeps its state and output in `folder`, which defaults to a new scratch directory. Rerunning a query with the
same folder, even after an interruption, processes only the files that it has not finished yet.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlsift import storage
from crawlsift.schemas import RECORD_KEY
from crawlsift.sources.tables import stream_for_parsing, stream_table
from crawlsift.streaming.extraction import ArchiveExtraction, RecordExtraction
from crawlsift.streaming.merges import CellUpserts, FileTextUpdates
from crawlsift.streaming.monitors import HourlyOutcomes, PageChanges


def stream_archive_extract(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Extract archives as they arrive, appending to one folder per route with exactly-once semantics."""
    job = ArchiveExtraction(
        spark, folder or storage.scratch_folder(spark, "archive-stream")
    )
    extracted = job.catch_up(stream_for_parsing(spark, tables, "archive_files"))
    return extracted.select(
        "file_path", "id", "kind", "content_type", "status", "content"
    )


def stream_record_extract(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Extract a stream of records, deduplicating redeliveries and quarantining failures."""
    job = RecordExtraction(
        spark, folder or storage.scratch_folder(spark, "record-stream")
    )
    extracted = job.catch_up(stream_table(spark, tables, "warc_records"))
    return extracted.select(
        *RECORD_KEY, "id", "kind", "content_type", "status", "content"
    )


def stream_hourly_outcomes(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Aggregate streaming extraction volumes and failures by hour of capture time."""
    job = HourlyOutcomes(
        spark, folder or storage.scratch_folder(spark, "hourly-outcomes")
    )
    return job.catch_up(stream_for_parsing(spark, tables, "warc_records"))


def stream_page_changes(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Detect pages in a live crawl whose extracted text has changed."""
    job = PageChanges(spark, folder or storage.scratch_folder(spark, "page-changes"))
    return job.catch_up(stream_for_parsing(spark, tables, "warc_records"))


def stream_file_text(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Return the current text of each file from a stream of create, overwrite and delete events."""
    job = FileTextUpdates(spark, folder or storage.scratch_folder(spark, "file-stream"))
    texts = job.catch_up(stream_table(spark, tables, "file_changes"))
    return texts.select("file_path", "change_id", "changed_at", "content")


def stream_store_upsert(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Return the latest valid write to each cell from a stream that may contain late or duplicate writes."""
    job = CellUpserts(spark, folder or storage.scratch_folder(spark, "put-stream"))
    return job.catch_up(stream_table(spark, tables, "store_puts"))
