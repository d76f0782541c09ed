"""Version history and change detection for page text across repeated captures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions.urls import capture_id, capture_time, page_key
from crawlsift.operators.records import DROP, extract_records
from crawlsift.operators.skew import with_range_slices
from crawlsift.schemas import OK, RECORD_KEY

CAPTURE_ORDER = ("captured_at", *RECORD_KEY)


def extract_page_captures(records_df: DataFrame) -> DataFrame:
    """Return the timestamped HTTP 200 responses with extractable text, including HTML. Supports streaming input.

    Columns: `page`, `captured_at`, the record key, `id`, `content_type` and `text`. Records are not deduplicated.
    """
    responses_df = records_df.withColumn(
        "captured_at", capture_time("warc_date")
    ).filter(
        (F.col("warc_type") == "response")
        & (F.col("http_status") == 200)
        & F.col("captured_at").isNotNull()
    )
    extracted_df = extract_records(responses_df, malformed=DROP, raw_html=False).filter(
        F.col("status") == OK
    )
    return (
        extracted_df.withColumn("page", page_key("target_uri"))
        .withColumn("id", capture_id("page", "warc_date"))
        .select(
            "page", *CAPTURE_ORDER, "id", "content_type", F.col("content").alias("text")
        )
    )


def get_latest_texts(captures_df: DataFrame) -> DataFrame:
    """Return each page's distinct capture count and the id, timestamp, content type and text of its latest capture.

    Each capture is exploded into two rows: a key row for counting, and a text row that map-side aggregation reduces
    to the latest per page. Captures are therefore parsed once, and each task shuffles only one text per page.
    """
    value = F.struct("id", "captured_at", "content_type", "text")
    sort_key = F.struct(*CAPTURE_ORDER)
    is_key = F.col("is_key")
    return (
        captures_df.select("page", sort_key.alias("order"), value.alias("value"))
        .withColumn("is_key", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "key": F.when(is_key, F.col("order")),
                "value": F.when(~is_key, F.col("value")),
            }
        )
        .groupBy("page", "key")
        .agg(F.max_by("value", "order").alias("last"))
        .groupBy("page")
        .agg(
            F.count("key").alias("captures"),
            F.first("last", ignorenulls=True).alias("last"),
        )
        .select("page", "captures", "last.*")
    )


def _find_runs_within_slices(sliced_df: DataFrame) -> DataFrame:
    """Group consecutive captures with identical text into runs, numbered from 1 per slice and page."""
    capture_window = Window.partitionBy("slice", "page").orderBy(*CAPTURE_ORDER)
    has_changed = ~F.col("text_md5").eqNullSafe(F.lag("text_md5").over(capture_window))
    return (
        sliced_df.withColumn("changed", has_changed)
        .withColumn("run_no", F.count_if("changed").over(capture_window))
        .groupBy("slice", "page", "run_no", "text_md5")
        .agg(
            F.count("*").alias("captures"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
        .withColumn(
            "next_seen",
            F.lead("first_seen").over(
                Window.partitionBy("slice", "page").orderBy("run_no")
            ),
        )
    )


def _resolve_slice_boundaries(runs_df: DataFrame) -> DataFrame:
    """For pages spanning multiple slices, return each slice's version offset and when its last text was replaced.

    Only the first and last page of a slice can cross a slice boundary, so there are at most two rows per slice.
    """
    slice_window = Window.partitionBy("page").orderBy("slice")
    boundaries_df = runs_df.groupBy("slice", "page").agg(
        F.count("*").alias("runs"),
        F.min_by("text_md5", "run_no").alias("first_text"),
        F.max_by("text_md5", "run_no").alias("last_text"),
        F.min("first_seen").alias("start"),
    )
    continues_run = F.col("first_text").eqNullSafe(
        F.lag("last_text").over(slice_window)
    )
    return (
        boundaries_df.withColumn("continues", continues_run)
        .select(
            "slice",
            "page",
            (
                F.sum(F.col("runs") - F.col("continues").cast("int")).over(slice_window)
                - F.col("runs")
            ).alias("earlier"),
            F.lead(F.when(~F.col("continues"), F.col("start")))
            .over(slice_window)
            .alias("replaced_after_slice"),
            F.count("*").over(Window.partitionBy("page")).alias("slices"),
        )
        .filter(F.col("slices") > 1)
    )


def build_text_versions(captures_df: DataFrame) -> DataFrame:
    """Return one version per run of consecutive captures with identical text, numbered from 1 for each page.

    Reverting to an earlier text creates a new version. `replaced_at` is when the next version was first seen.
    Texts are hashed before the shuffle, and pages with very many captures are split across tasks to handle skew.
    """
    digests_df = captures_df.select(
        "page", *CAPTURE_ORDER, F.md5("text").alias("text_md5")
    ).distinct()
    runs_df = _find_runs_within_slices(
        with_range_slices(digests_df, ["page", *CAPTURE_ORDER])
    )
    version_no = F.col("run_no") + F.coalesce("earlier", F.lit(0))
    return (
        runs_df.join(
            F.broadcast(_resolve_slice_boundaries(runs_df)), ["slice", "page"], "left"
        )
        .groupBy("page", version_no.alias("version_no"), "text_md5")
        .agg(
            F.sum("captures").alias("captures"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max(F.coalesce("next_seen", "replaced_after_slice")).alias("replaced_at"),
        )
    )


def aggregate_text_occurrences(captures_df: DataFrame) -> DataFrame:
    """Return the first-seen time and latest capture per page and text. Unaffected by duplicates or input order."""
    return captures_df.groupBy("page", F.md5("text").alias("text_md5")).agg(
        F.min("captured_at").alias("first_seen"),
        F.max(F.struct(*CAPTURE_ORDER)).alias("last_capture"),
    )


def find_changed_pages(occurrences_df: DataFrame) -> DataFrame:
    """Return the pages with more than one distinct text, given the output of `aggregate_text_occurrences`."""
    return (
        occurrences_df.groupBy("page")
        .agg(
            F.count("*").alias("distinct_texts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_capture.captured_at").alias("last_seen"),
            F.max_by("text_md5", "last_capture").alias("latest_text_md5"),
        )
        .filter(F.col("distinct_texts") > 1)
    )
