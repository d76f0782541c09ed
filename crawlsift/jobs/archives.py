"""Jobs that extract text from archives and route it by content kind."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlsift import failure_log, media, storage
from crawlsift.functions.html import html_to_text
from crawlsift.functions.mime import sniff_type
from crawlsift.functions.routing import OTHERS_KIND
from crawlsift.jobs.base import require_folders, start_time_millis
from crawlsift.operators.records import (
    DROP,
    ERROR_PREFIX,
    KEEP,
    extract_records,
    is_system_record,
)
from crawlsift.schemas import (
    ERROR,
    LONG,
    MALFORMED,
    RECORD_SCHEMA,
    STRING,
    optional_column,
    require_schema,
    schema_of,
)
from crawlsift.settings import WIDE_ROW_SETTINGS, defaults
from crawlsift.sinks.routed_table import write_routed_table
from crawlsift.sinks.sequence_files import kind_folders, write_routed_pairs
from crawlsift.sources.archives import read_records
from crawlsift.sources.sequence_files import read_pairs, read_routed_pairs

LOSSES_FOLDER = "losses"
_LOSS_SCHEMA = schema_of(
    file_path=STRING, file_offset=LONG, record_id=STRING, reason=STRING
)


class ExtractionStats(NamedTuple):
    """A job's record counts by outcome, plus the number of files or byte ranges that yielded no records."""

    read: int
    written: int
    system: int
    left_out: int
    lost_stretches: int

    def log(self) -> None:
        level = (
            logging.WARNING if self.left_out or self.lost_stretches else logging.INFO
        )
        summary = "%d records read: %d written, %d dropped as system records, %d left out. %d stretches held none."
        logging.getLogger(__name__).log(level, summary, *self)


def export_text(
    records: DataFrame, folder: str, *, malformed: str = DROP, **options
) -> ExtractionStats:
    """Extract records to the html, plaintext and others SequenceFile folders under `folder`, and log the counts.

    Each key is a record id, and its value is the content, or the error text if extraction failed. Malformed records
    and rows that report an archive `loss` go to the sibling `LOSSES_FOLDER` table instead. All output passes through
    a staging table so that each payload is parsed only once. `options` are forwarded to `extract_records`.
    """
    spark = records.sparkSession
    input_metrics = Observation()
    output_metrics = Observation()
    storage.require_absent(spark, *kind_folders(folder), f"{folder}/{LOSSES_FOLDER}")
    is_record = optional_column(records, "loss", STRING).isNull()
    is_malformed = F.col("status") == MALFORMED
    observed_df = records.observe(
        input_metrics,
        F.count_if(is_record).alias("read"),
        F.count_if(is_system_record("record_content_type")).alias("system"),
        F.count_if(~is_record).alias("lost_stretches"),
    )
    extracted_df = extract_records(
        observed_df, malformed=KEEP if malformed == DROP else malformed, **options
    ).select(
        "id",
        F.coalesce("content", "error_text").alias("value"),
        "status",
        "message",
        F.when(
            is_malformed,
            F.struct("file_name", "file_offset", "record_id", "message").cast(
                _LOSS_SCHEMA
            ),
        ).alias("loss"),
        F.when(is_malformed, LOSSES_FOLDER).otherwise(F.col("kind")).alias("kind"),
    )
    with storage.temporary_folder(spark, "pairs") as staging_folder, defaults(
        spark, WIDE_ROW_SETTINGS
    ):
        extracted_df.observe(
            output_metrics, F.count_if(~is_malformed).alias("written")
        ).write.partitionBy("kind").parquet(staging_folder)
        staged_df = spark.read.schema(extracted_df.schema).parquet(staging_folder)
        errors_df = staged_df.filter(
            (F.col("kind") == OTHERS_KIND) & (F.col("status") == ERROR)
        )
        failure_log.log_rows(
            errors_df, F.format_string("Cannot parse %s: %s", "id", "message")
        )
        staged_df.filter(F.col("kind") == LOSSES_FOLDER).select("loss.*").write.parquet(
            f"{folder}/{LOSSES_FOLDER}"
        )
        write_routed_pairs(staged_df, folder)
    counts = input_metrics.get | output_metrics.get
    stats = ExtractionStats(
        left_out=counts["read"] - counts["written"] - counts["system"], **counts
    )
    stats.log()
    return stats


def read_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the losses recorded by `export_text`: `file_path`, `file_offset`, `record_id` (if any) and `reason`."""
    return spark.read.schema(_LOSS_SCHEMA).parquet(f"{folder}/{LOSSES_FOLDER}")


def read_exported_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_text` as `kind`, `id` and either `content` or `error_text`."""
    value = F.col("value")
    is_error = (F.col("kind") == OTHERS_KIND) & value.startswith(ERROR_PREFIX)
    return read_routed_pairs(spark, folder).select(
        "kind",
        "id",
        F.when(~is_error, value).alias("content"),
        F.when(is_error, value).alias("error_text"),
    )


def run_archive_job(
    spark: SparkSession,
    input_folder: str | None = None,
    output_folder: str | None = None,
    *,
    skip_hidden: bool = False,
    **options,
) -> str:
    """Run `export_text` with `options` on a folder of archives. Returns the output path with the start time suffix."""
    require_folders("archives", input_folder, output_folder)
    run_folder = f"{output_folder}{start_time_millis()}"
    export_text(
        read_records(spark, input_folder, skip_hidden=skip_hidden, keep_losses=True),
        run_folder,
        **options,
    )
    return run_folder


def run_table_job(
    records: DataFrame, output_folder: str, *, run_id: str | None = None, **options
) -> str:
    """Run `extract_records` with `options` into a new `sinks.routed_table` under `output_folder`. Returns its path.

    The run folder is named `run_id`, which defaults to a name based on the start time. Runs are never overwritten.
    """
    require_schema(records, RECORD_SCHEMA)
    run_folder = f"{output_folder.rstrip('/')}/{run_id or f'run-{start_time_millis()}'}"
    write_routed_table(extract_records(records, **options), run_folder)
    return run_folder


def run_html_job(
    spark: SparkSession,
    input_folder: str | None = None,
    output_folder: str | None = None,
) -> DataFrame:
    """Run the second stage: convert the archive job's html folder to a Parquet table of `id`, `was_html` and `text`.

    The folder stores no content types and mixes raw HTML with text extracted from XML, so each value's MIME type is
    detected again. Returns the written table.
    """
    require_folders("html", input_folder, output_folder)
    storage.require_absent(spark, output_folder)
    pairs_df = read_pairs(spark, input_folder).withColumn(
        "bytes", F.col("value").cast("binary")
    )
    texts_df = pairs_df.withColumn(
        "was_html", sniff_type("bytes") == media.HTML
    ).select(
        "id",
        "was_html",
        F.when(F.col("was_html"), html_to_text("value"))
        .otherwise(F.col("value"))
        .alias("text"),
    )
    texts_df.write.parquet(output_folder)
    return spark.read.schema(texts_df.schema).parquet(output_folder)
