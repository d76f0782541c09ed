"""Helpers for spans: zero-based, half-open byte or word ranges in a document, stored as arrays of (start, end)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.base import let
from crawlsift.llm.documents import ROW_KEY, join_row_results

SPANS_TYPE = "array<struct<start: int, end: int>>"


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _union_spans(starts: Column, ends: Column) -> Column:
    """Merge spans given independently sorted starts and ends. A start greater than the previous end marks a gap."""
    return _zip_spans(
        F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        ),
        F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        ),
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) ranges into a sorted `spans` array per `ROW_KEY`."""
    grouped = ranges.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    bounds = F.struct(
        F.sort_array("ranges.start").alias("starts"),
        F.sort_array("ranges.end").alias("ends"),
    )
    return grouped.select(
        *ROW_KEY, let(bounds, lambda b: _union_spans(b.starts, b.ends)).alias("spans")
    )


def with_removed_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add the output of `merge_ranges` as `removed_spans`, using an empty array for documents with no spans."""
    joined = join_row_results(
        docs, merged_spans.withColumnRenamed("spans", "removed_spans")
    )
    return joined.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the ranges of [0, `length`) not covered by `spans`. The first and last may be empty."""
    return _zip_spans(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length)
    )


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
