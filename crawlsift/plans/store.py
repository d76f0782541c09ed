"""Queries on the keyed text store.

Queries that write output use `folder`, which defaults to a new scratch directory. If no store exists there yet, one
is initialized from the `text_store` table. The source table is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlsift import storage
from crawlsift.jobs.text_store import TextStore
from crawlsift.operators.store import (
    resolve_lookups,
    find_nearest_captures,
    reconcile,
    route_contents,
)
from crawlsift.sinks.sequence_files import write_routed_pairs
from crawlsift.sources.sequence_files import read_routed_pairs
from crawlsift.sources.tables import read_for_parsing, read_table


def _create_writable_store(
    spark: SparkSession, tables: str, folder: str | None
) -> TextStore:
    store = TextStore(spark, folder or storage.scratch_folder(spark, "text-store"))
    store.create_if_absent(read_table(spark, tables, "text_store"))
    return store


def store_lookup(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Resolve lookups by exact id against the store in `folder`, or the `text_store` table if no folder is given."""
    store_df = (
        TextStore.open(spark, folder).read()
        if folder
        else read_table(spark, tables, "text_store")
    )
    return resolve_lookups(
        read_table(spark, tables, "store_gets"),
        store_df.select("id", "content_type", "content"),
    )


def store_put_get(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Apply the cell writes, reopen the store, and resolve the lookups against its updated contents."""
    folder = folder or storage.scratch_folder(spark, "text-store")
    _create_writable_store(spark, tables, folder).apply_puts(
        read_table(spark, tables, "store_puts")
    )
    store_df = TextStore.open(spark, folder).read().drop("stored_at")
    return resolve_lookups(read_table(spark, tables, "store_gets"), store_df)


def store_nearest_capture(spark: SparkSession, tables: str) -> DataFrame:
    """For each lookup, find the stored capture of the same page that is closest in time."""
    return find_nearest_captures(
        read_table(spark, tables, "store_gets"), read_table(spark, tables, "text_store")
    )


def store_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the store against a fresh extraction and return the missing, orphaned and changed rows."""
    return reconcile(
        read_table(spark, tables, "text_store"),
        read_for_parsing(spark, tables, "warc_records"),
    )


def store_routed_export(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Export the store by content type to the html, plaintext and others folders, and read back the output."""
    folder = folder or storage.scratch_folder(spark, "export")
    write_routed_pairs(route_contents(read_table(spark, tables, "text_store")), folder)
    return read_routed_pairs(spark, folder).withColumnRenamed("value", "content")


def store_upsert(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Upsert the cell writes into the store and read back its contents."""
    store = _create_writable_store(spark, tables, folder)
    store.apply_puts(read_table(spark, tables, "store_puts"))
    return store.read().drop("stored_at")


def archive_store_load(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Extract the records into the store and read back its contents, with the action taken for each id."""
    loaded = _create_writable_store(spark, tables, folder).load_records(
        read_for_parsing(spark, tables, "warc_records")
    )
    return loaded.select("id", "content_type", "content", "action")


def store_error_retry(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Reprocess the store's error rows from their source records and return the outcome for each."""
    return _create_writable_store(spark, tables, folder).retry_errors(
        read_table(spark, tables, "warc_records")
    )
