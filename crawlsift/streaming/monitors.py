"""Streaming aggregations for monitoring a live crawl.

Each job upserts its updated aggregate rows into a keyed table. A micro-batch replayed after a restart computes the
same rows from the same state, so the writes are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crawlsift.operators.history import (
    find_changed_pages,
    extract_page_captures,
    aggregate_text_occurrences,
)
from crawlsift.operators.reports import aggregate_hourly_outcomes
from crawlsift.schemas import LONG, STRING, TIME, schema_of
from crawlsift.sinks.keyed_table import KeyedTable
from crawlsift.streaming.base import StreamingJob


def _build_upsert_writer(aggregated: DataFrame, table: KeyedTable) -> DataStreamWriter:
    return aggregated.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


class HourlyOutcomes(StreamingJob):
    """Counts delivered records by status for each hour of capture time. The state holds one row per hour."""

    _SCHEMA = schema_of(
        hour_start=TIME,
        records=LONG,
        ok_records=LONG,
        unsupported_records=LONG,
        error_records=LONG,
        malformed_records=LONG,
        payload_bytes=LONG,
    )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_folder, self._SCHEMA, ["hour_start"])

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return _build_upsert_writer(aggregate_hourly_outcomes(records), self._table())


class PageChanges(StreamingJob):
    """Tracks pages whose text has changed.

    The state holds one small row per distinct (page, text hash) pair. Keying on both prevents a frequently changing
    page from causing an unbounded state value or task skew.
    """

    has_growing_state = True
    _SCHEMA = schema_of(
        page=STRING,
        text_md5=STRING,
        first_seen=TIME,
        last_capture=schema_of(captured_at=TIME, file_name=STRING, file_offset=LONG),
    )

    def result(self) -> DataFrame:
        return find_changed_pages(self._table().read())

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.table_folder, self._SCHEMA, ["page", "text_md5"]
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return _build_upsert_writer(
            aggregate_text_occurrences(extract_page_captures(records)), self._table()
        )
