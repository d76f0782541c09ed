"""Compare every exact query with its SQL equivalent or a Python reference implementation on the same tables."""

import duckdb
import pytest

from crawlsift.plans import (
    archives,
    documents,
    pages,
    pages_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    store,
    store_sql,
    streams,
)
from crawlsift.sources.tables import TABLES, table_path
from tests.support import assert_same_rows

SQL_EQUIVALENTS = {
    records.warc_header_get: records_sql.HEADER_LOOKUPS,
    records.drop_system_records: records_sql.CONTENT_RECORDS,
    records.url_parts: records_sql.URL_PARTS,
    records.build_record_id: records_sql.RECORD_IDS,
    records.mime_detect: records_sql.SNIFFED_TYPES,
    records.malformed_records: records_sql.MALFORMED_REASONS,
    reports.payload_digest_check: reports_sql.DIGEST_MATCHES,
    reports.id_collisions: reports_sql.SHARED_IDS,
    reports.largest_payloads: reports_sql.LARGEST_PAYLOADS,
    pages.redirect_resolve: pages_sql.REDIRECT_ENDS,
    store.store_lookup: store_sql.LOOKUP_ANSWERS,
    store.store_nearest_capture: store_sql.NEAREST_CAPTURES,
    store.store_routed_export: store_sql.ROUTED_CONTENTS,
    store.store_upsert: store_sql.STORE_AFTER_PUTS,
    store.store_put_get: store_sql.ANSWERS_AFTER_PUTS,
    streams.stream_store_upsert: store_sql.LAST_CELL_WRITES,
}
QUERIES_WITH_PYTHON_REFERENCE = [
    archives.http_payload_split,
    archives.archive_integrity_audit,
    documents.html_to_text,
    documents.office_type_detect,
    documents.extract_text,
    documents.pdf_to_text,
    documents.word_to_text,
    documents.spreadsheet_to_text,
    documents.slides_to_text,
    documents.rtf_to_text,
    documents.legacy_word_to_text,
    documents.container_unpack,
    documents.mail_part_text,
    documents.file_type_filter,
    documents.failed_file_causes,
    documents.file_extension_audit,
    documents.file_text_refresh,
    records.warc_extract,
    records.routed_table_job,
    records.quarantine,
    records.xml_to_text,
    records.archived_container_text,
    records.html_charset_decode,
    records.html_folder_text_job,
    reports.extraction_report,
    reports.host_extraction_profile,
    reports.declared_vs_detected_type,
    pages.latest_page_text,
    pages.page_text_versions,
    pages.revisit_text_resolve,
    store.archive_store_load,
    store.store_reconcile,
    store.store_error_retry,
    streams.stream_archive_extract,
    streams.stream_record_extract,
    streams.stream_hourly_outcomes,
    streams.stream_page_changes,
    streams.stream_file_text,
]
# These columns hold parser-specific error messages. `test_records.py` checks their format.
MESSAGE_COLUMNS = ("error_text", "message")


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, tables, query):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(table_path(tables.folder, table_name)).create_view(
                table_name
            )
        expected = connection.sql(SQL_EQUIVALENTS[query])
        result_df = query(spark, tables.folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("query", QUERIES_WITH_PYTHON_REFERENCE)
def test_query_matches_python_reference(spark, tables, query):
    assert_same_rows(
        query(spark, tables.folder).drop(*MESSAGE_COLUMNS),
        getattr(tables, query.__name__)(),
    )
