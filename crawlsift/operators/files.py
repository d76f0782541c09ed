"""Text extraction for standalone files, with a length limit and a sentinel value for failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.base import ascii_lower, column_function
from crawlsift.operators.documents import (
    READERS,
    may_match_types,
    extract_texts_by_type,
    with_text,
    with_type,
)
from crawlsift.schemas import ERROR
from crawlsift.values import TOO_LARGE

# Sentinel content for failed files, and the default maximum text length in code points.
FAILED = "FAILED"
TEXT_LIMIT = 100_000

UNREADABLE = "unreadable"
PARSE_ERROR = "parse_error"
TOO_LONG = "too_long"


def extract_files(
    files_df: DataFrame,
    *,
    limit: int | None = TEXT_LIMIT,
    media_types: tuple[str, ...] | None = None,
    **options,
) -> DataFrame:
    """Replace the bytes in `content` with the extracted text, or 'FAILED'. Text is never truncated to fit the limit.

    `cause` is set only on failure, which distinguishes failures from files whose text is literally 'FAILED'. Its values
    are 'unreadable', 'too_large' (for a Spark value), 'parse_error' and 'too_long'. The `with_text` columns are also
    added, so `text` holds the full text even when it exceeds the limit. `limit=None` disables the limit, `media_types`
    filters files by detected type, and other options are passed to `with_text`.
    """
    if media_types is None:
        texts_df = with_text(files_df, "content", **options)
    else:
        texts_df = extract_texts_by_type(files_df, "content", *media_types, **options)
    cause = (
        F.when(F.col("content_type").isNull(), UNREADABLE)
        .when(F.col("error_cause") == TOO_LARGE, TOO_LARGE)
        .when(F.col("status") == ERROR, PARSE_ERROR)
    )
    if limit is not None:
        # Check the byte length first: it needs no scan and is an upper bound on the code point count.
        cause = cause.when(
            (F.octet_length("text") > limit) & (F.length("text") > limit), TOO_LONG
        )
    return texts_df.withColumn("cause", cause).withColumn(
        "content", F.nvl2("cause", F.lit(FAILED), "text")
    )


def explain_failures(files_df: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """Return the files that fail `extract_files`, with the cause and, for 'too_long' failures, the full text."""
    # A file that needs no parser cannot have a parse error or produce more characters than it has bytes.
    may_fail = (
        F.col("content").isNull()
        | (F.length("content") > limit)
        | may_match_types("content", *READERS)
    )
    failed_df = extract_files(files_df.filter(may_fail), limit=limit).filter(
        F.col("cause").isNotNull()
    )
    return failed_df.select(
        "file_path",
        "content_type",
        "cause",
        F.length("text").cast("bigint").alias("text_chars"),
        F.col("text").alias("recovered_text"),
    )


@column_function
def file_extension(file_path: Column) -> Column:
    """Return the lowercase extension after the last dot in the file name, or '' if the name has no dot."""
    file_name = F.substring_index(file_path, "/", -1)
    return F.when(
        file_name.contains("."), ascii_lower(F.substring_index(file_name, ".", -1))
    ).otherwise("")


def summarize_extensions(files_df: DataFrame) -> DataFrame:
    """Count files and bytes by extension and detected type, showing what a file name filter would misclassify."""
    content_type = F.coalesce("content_type", F.lit(UNREADABLE))
    return (
        with_type(files_df, "content")
        .groupBy(
            file_extension("file_path").alias("extension"),
            content_type.alias("content_type"),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("total_bytes"),
            F.min("file_path").alias("example_path"),
        )
    )
