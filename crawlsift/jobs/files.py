"""Jobs that extract text from a folder of documents and update it incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import failure_log, storage
from crawlsift.jobs.base import require_folders
from crawlsift.operators.files import FAILED, extract_files
from crawlsift.operators.skew import keep_last
from crawlsift.schemas import BOOLEAN, LONG, STRING, TIME, schema_of
from crawlsift.settings import WIDE_ROW_SETTINGS, defaults
from crawlsift.sinks.keyed_table import KeyedTable
from crawlsift.sources.folders import read_files

_FILE_TEXT_SCHEMA = schema_of(file_path=STRING, content=STRING, cause=STRING)


def export_entries(
    files_df: DataFrame, folder: str, *, table_folder: str | None = None, **options
) -> None:
    """Write a newline-terminated `(path,text)` entry per file to a new folder of text files, and log each failure.

    Runs in a single pass. Entries are not escaped, so the output cannot be parsed back into files. If `table_folder`
    is set, the rows are first saved there for `read_file_texts`. `options` are forwarded to `extract_files`.
    """
    spark = files_df.sparkSession
    storage.require_absent(spark, *filter(None, [folder, table_folder]))
    with defaults(spark, WIDE_ROW_SETTINGS):
        texts_df = extract_files(files_df, **options).select(_FILE_TEXT_SCHEMA.names)
        if table_folder:
            texts_df.write.parquet(table_folder)
            texts_df = read_file_texts(spark, table_folder)
        log_line = F.concat(
            F.lit(f"{FAILED} "), "file_path", F.lit(" ("), "cause", F.lit(")")
        )
        content = F.when(failure_log.log_if_not_null(log_line), FAILED).otherwise(
            F.col("content")
        )
        texts_df.select(
            F.concat(F.lit("("), "file_path", F.lit(","), content, F.lit(")"))
        ).write.text(folder)


def read_file_texts(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the table saved by `export_entries`: `file_path`, `content` and the `cause` of any failure."""
    return spark.read.schema(_FILE_TEXT_SCHEMA).parquet(table_folder)


def run_file_job(
    spark: SparkSession,
    input_folder: str | None = None,
    output_folder: str | None = None,
    *,
    skip_hidden: bool = False,
    **options,
) -> None:
    """Run `export_entries` with `options` on every file under a folder."""
    require_folders("files", input_folder, output_folder)
    storage.require_absent(spark, output_folder)
    export_entries(
        read_files(spark, input_folder, skip_hidden=skip_hidden),
        output_folder,
        **options,
    )


class FileTextTable:
    """A table of the current text of every file in a folder, keyed by path.

    The latest change by `changed_at`, then `change_id`, takes precedence regardless of arrival order.
    Deletes are stored as tombstones, so a late-arriving older write cannot restore a deleted file.
    """

    _SCHEMA = schema_of(
        file_path=STRING,
        changed_at=TIME,
        change_id=LONG,
        is_deleted=BOOLEAN,
        content=STRING,
    )
    _ORDER = ("changed_at", "change_id")

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, self._SCHEMA, ["file_path"], newest_by=self._ORDER
        )

    def create_if_absent(self, files_df: DataFrame) -> None:
        """Run the initial load if needed. Its rows have no `change_id`, so a same-timestamp change supersedes them."""
        if not self._table.exists():
            snapshot_df = files_df.select(
                "file_path", F.col("modified_at").alias("changed_at"), "content"
            )
            self._table.upsert(
                extract_files(snapshot_df).withColumn("is_deleted", F.lit(False))
            )

    def apply_changes(self, changes_df: DataFrame, *, skip_stale: bool = True) -> None:
        """Upsert rows matching `schemas.FILE_CHANGE_SCHEMA`. Only the latest change per path is extracted.

        `skip_stale` looks up each path first to avoid parsing changes that are already superseded. This scans a key
        column of the whole table, which is worthwhile for large batches but not for streaming micro-batches.
        """
        latest_df = keep_last(changes_df, ["file_path"], self._ORDER)
        if skip_stale:
            stored_versions_df = self._table.keys().select(
                "file_path", F.struct(*self._ORDER).alias("known")
            )
            is_newer = F.col("known").isNull() | (
                F.struct(*self._ORDER) > F.col("known")
            )
            latest_df = latest_df.join(stored_versions_df, "file_path", "left").filter(
                is_newer
            )
        updates_df = latest_df.withColumn(
            "content", F.when(~F.col("is_deleted"), F.col("content"))
        )
        self._table.upsert(extract_files(updates_df))

    def read(self) -> DataFrame:
        """Return `file_path`, `changed_at`, `change_id` and `content` for files that have not been deleted."""
        return self._table.read().filter(~F.col("is_deleted")).drop("is_deleted")
