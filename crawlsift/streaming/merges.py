"""Streaming jobs that merge change streams into keyed tables.

Every row carries its own ordering columns, and the tables keep the latest row for each key. Late, duplicate and
replayed rows therefore never overwrite newer data, so the jobs are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crawlsift.jobs.files import FileTextTable
from crawlsift.jobs.text_store import reject_table
from crawlsift.operators.skew import keep_last
from crawlsift.operators.store import split_puts
from crawlsift.schemas import LONG, STRING, TIME, schema_of
from crawlsift.sinks.keyed_table import KeyedTable
from crawlsift.streaming.base import StreamingJob


class FileTextUpdates(StreamingJob):
    """Applies a stream of file changes (`schemas.FILE_CHANGE_SCHEMA`) to a `FileTextTable`."""

    def result(self) -> DataFrame:
        return FileTextTable(self.spark, self.table_folder).read()

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        table = FileTextTable(self.spark, self.table_folder)
        return changes.writeStream.foreachBatch(
            lambda batch_df, _: table.apply_changes(batch_df, skip_stale=False)
        )


class CellUpserts(StreamingJob):
    """Upserts the latest valid put per cell from a `schemas.PUT_SCHEMA` stream. Invalid puts go to a reject table."""

    _SCHEMA = schema_of(
        id=STRING, qualifier=STRING, cell_value=STRING, put_seq=LONG, put_at=TIME
    )
    _CELL, _ORDER = ("id", "qualifier"), ("put_seq",)

    def result(self) -> DataFrame:
        return self._cells().read()

    def rejected_puts(self) -> DataFrame:
        return self._rejects().read()

    def _cells(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.table_folder,
            self._SCHEMA,
            self._CELL,
            newest_by=self._ORDER,
        )

    def _rejects(self) -> KeyedTable:
        return reject_table(self.spark, f"{self.folder}/rejects")

    def _writer(self, puts: DataFrame) -> DataStreamWriter:
        cells, rejects = self._cells(), self._rejects()

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            valid_puts, invalid_puts = split_puts(batch_df)
            rejects.upsert(invalid_puts.dropDuplicates(["put_seq"]))
            cells.upsert(
                keep_last(
                    valid_puts.select(self._SCHEMA.names), self._CELL, self._ORDER
                )
            )

        return puts.writeStream.foreachBatch(upsert_batch)
