"""Archive extraction that can be interrupted at any point and resumed."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.base import total
from crawlsift.functions.routing import KINDS
from crawlsift.operators.records import extract_records
from crawlsift.schemas import ERROR, LONG, MALFORMED, STRING, schema_of
from crawlsift.settings import WIDE_ROW_SETTINGS, defaults
from crawlsift.sinks.commits import CommitLog
from crawlsift.sources.archives import scan_records

# An interruption loses at most one batch of work. A terabyte takes minutes on a few thousand cores.
BATCH_BYTES = 1 << 40

_ROW_SCHEMA = schema_of(
    file_name=STRING,
    file_offset=LONG,
    id=STRING,
    kind=STRING,
    content_type=STRING,
    status=STRING,
    content=STRING,
    error_text=STRING,
)
_FINISHED_ARCHIVE_SCHEMA = schema_of(file_path=STRING)


def split_into_batches(archives_df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the archives into `num_batches` batches by path hash."""
    batch_id = F.pmod(F.xxhash64("file_path"), F.lit(num_batches))
    return (archives_df.filter(batch_id == i) for i in range(num_batches))


class ResumableExtraction:
    """A table of extracted rows that tracks which archives have been processed.

    Archives are processed in batches. Each batch's rows and archive paths are committed atomically, so an archive
    is either finished with all its rows visible, or pending with none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._version = self._log.current()

    def run(self, archives_df: DataFrame, batch_bytes: int = BATCH_BYTES) -> None:
        """Extract the listed archives that are still pending. If there are none, nothing is written."""
        pending_df = archives_df.join(
            self.finished_archives(), "file_path", "left_anti"
        )
        num_pending, total_bytes = pending_df.agg(
            F.count("*"), total("file_size")
        ).first()
        for batch_df in split_into_batches(
            pending_df, min(num_pending, max(1, math.ceil(total_bytes / batch_bytes)))
        ):
            self.mark_finished(self.write_batch(batch_df))

    def write_batch(self, archives_df: DataFrame) -> str:
        """Write a batch's extracted rows to a new folder, which is not visible to readers until `mark_finished`."""
        folder = self._log.new_folder()
        with defaults(self._spark, WIDE_ROW_SETTINGS):
            extract_records(scan_records(archives_df)).select(
                _ROW_SCHEMA.names
            ).write.parquet(f"{folder}/rows")
        archives_df.select("file_path").write.parquet(f"{folder}/archives")
        return folder

    def mark_finished(self, folder: str) -> None:
        """Commit a batch. Fails if another run has committed since this one began, as their archives may overlap."""
        self._version = self._log.commit(
            self._version, [*self._version.folders, folder]
        )

    def rows(self) -> DataFrame:
        """Return the extracted rows of all finished archives, including failures."""
        return self._spark.read.schema(_ROW_SCHEMA).parquet(
            *(f"{folder}/rows" for folder in self._version.folders)
        )

    def finished_archives(self) -> DataFrame:
        return self._spark.read.schema(_FINISHED_ARCHIVE_SCHEMA).parquet(
            *(f"{folder}/archives" for folder in self._version.folders)
        )

    def progress(self) -> DataFrame:
        """Return row counts by kind, plus error and malformed counts, for each finished archive."""
        outcomes_df = self.rows().select(
            F.col("file_name").alias("file_path"), "kind", "status"
        )
        return (
            outcomes_df.unionByName(self.finished_archives(), allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                *(
                    F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
                    for kind in KINDS
                ),
                *(
                    F.count_if(F.col("status") == status).alias(f"{status}_rows")
                    for status in (ERROR, MALFORMED)
                ),
            )
        )
