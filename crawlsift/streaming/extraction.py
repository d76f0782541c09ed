"""Streaming extraction into Parquet tables, with exactly-once output across restarts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlsift import failure_log, storage
from crawlsift.operators.records import (
    drop_system_records,
    extract_records,
    extract_validated,
    validate_records,
)
from crawlsift.operators.sieves import fits_broadcast, prefilter_by_keys
from crawlsift.schemas import LONG, RECORD_KEY, STRING, schema_of
from crawlsift.sinks.keyed_table import KeyedTable
from crawlsift.sinks.routed_table import (
    PARTITION_COLUMNS,
    select_extracted,
    select_quarantined,
    read_routed_table,
    to_routed_rows,
)
from crawlsift.sources.archives import scan_records
from crawlsift.streaming.base import StreamingJob

_KEY = list(RECORD_KEY)


class ArchiveExtraction(StreamingJob):
    """Extracts a stream of archives (e.g. from `watch_folder`) into a table partitioned by `kind`.

    Extraction errors go to the `others` partition with their `error_text`. Malformed records are logged and dropped.
    The job is stateless; Spark's file sink tracks the files of each committed micro-batch.
    """

    _SCHEMA = schema_of(
        file_path=STRING,
        file_offset=LONG,
        id=STRING,
        content_type=STRING,
        status=STRING,
        content=STRING,
        error_text=STRING,
        kind=STRING,
    )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.table_folder)

    def _writer(self, archives: DataFrame) -> DataStreamWriter:
        log_message = F.format_string(
            "Malformed record in %s at byte %d: %s", *RECORD_KEY, "reason"
        )
        is_malformed = failure_log.log_if_not_null(
            F.when(F.col("reason").isNotNull(), log_message)
        )
        extracted = extract_validated(
            validate_records(scan_records(archives)).filter(~is_malformed)
        )
        rows = extracted.withColumnRenamed("file_name", "file_path").select(
            self._SCHEMA.names
        )
        return (
            rows.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", self.table_folder)
        )


def _deduplicate_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the new records, deduplicated by key.

    If the duplicate and previously seen keys are small enough to broadcast, only the duplicates are shuffled.
    """
    is_new = F.col("is_new")
    is_duplicate = F.col("count") > 1
    duplicate_keys = deliveries.filter(is_duplicate | ~is_new)
    if not fits_broadcast(duplicate_keys):
        return records.dropDuplicates(_KEY).join(
            deliveries.filter(is_new), _KEY, "left_semi"
        )
    unique = records.join(F.broadcast(duplicate_keys), _KEY, "left_anti")
    return unique.union(
        records.join(
            F.broadcast(duplicate_keys.filter(is_new)), _KEY, "left_semi"
        ).dropDuplicates(_KEY)
    )


class RecordExtraction(StreamingJob):
    """Extracts an at-least-once record stream into one `sinks.routed_table` per micro-batch.

    Duplicates can arrive at any time and are detected against a table of seen keys (archive name and offset). A batch
    folder becomes visible only once its keys are committed to that table. A micro-batch replayed before the commit
    writes a new folder; one replayed after the commit finds no new records.
    """

    _SEEN = schema_of(file_name=STRING, file_offset=LONG, batch=STRING)

    def result(self) -> DataFrame:
        """Return the distinct records with status 'ok' or 'unsupported'."""
        return select_extracted(self._finished_batches())

    def quarantine(self) -> DataFrame:
        """Return the distinct records that failed."""
        return select_quarantined(self._finished_batches())

    def _seen(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.folder}/seen", self._SEEN, _KEY)

    def _finished_batches(self) -> DataFrame:
        storage.make_folder(self.spark, self.table_folder)
        # Small enough to broadcast: one name per micro-batch.
        committed = F.broadcast(
            self._seen(self.spark).read().select("batch").distinct()
        )
        return read_routed_table(self.spark, self.table_folder, batch=STRING).join(
            committed, "batch", "left_semi"
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return drop_system_records(records).writeStream.foreachBatch(self._write_batch)

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        seen_keys = self._seen(records.sparkSession)
        batch_name = f"{batch_id}-{uuid.uuid4().hex}"
        with storage.temporary_folder(self.spark, "deliveries") as temp_dir:
            counts, num_keys = storage.materialize_and_count(
                records.groupBy(_KEY).count(), "counts", within=temp_dir
            )
            flagged_keys = counts.join(
                prefilter_by_keys(seen_keys.read(), counts, _KEY, num_keys),
                _KEY,
                "left",
            )
            flagged_keys = flagged_keys.select(
                *counts.columns, F.col("batch").isNull().alias("is_new")
            )
            deliveries, num_new = storage.materialize_and_count(
                flagged_keys, "deliveries", F.col("is_new"), temp_dir
            )
            if num_new:
                rows = to_routed_rows(
                    extract_records(_deduplicate_records(records, deliveries))
                )
                rows.write.partitionBy(*PARTITION_COLUMNS).parquet(
                    f"{self.table_folder}/batch={batch_name}"
                )
                seen_keys.upsert(
                    deliveries.filter("is_new").withColumn("batch", F.lit(batch_name))
                )
