"""Substring deduplication: use recompression signatures to remove passages that appear in an earlier document.

Consecutive windows with the same anchor (longest symbol) form a segment, and only segments are shuffled:

1. Segments whose anchor appears in multiple documents are duplicate candidates.
2. If all symbols of a segment match a segment in an earlier document, all of its windows are duplicates.
3. The remaining segments, at the boundaries of a duplicate and around edits, are verified window by window.

Symbols are 64-bit hashes. A false positive requires both the anchors and the hashes (`name`) of two windows to collide.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import let
from crawlsift.llm import spans
from crawlsift.llm.arrays import find_runs, mix64
from crawlsift.llm.batches import Batches, flatten_lists, map_batches
from crawlsift.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPACE,
    WORD,
    row_key,
    split_words,
)
from crawlsift.llm.groups import in_groups_having, with_group_values
from crawlsift.llm.recompression import compute_window_signatures
from crawlsift.operators.sieves import prefilter_by_keys

# Signatures do not depend on the surrounding text, so words can be chunked regardless of document boundaries.
_WORDS_PER_CHUNK = 1 << 15


def _word_hashes() -> Column:
    return F.transform(split_words(F.col("text")), lambda word: F.xxhash64(word))


def _split_into_segments(
    passages: DataFrame, window_size: int, by_window: bool
) -> DataFrame:
    """Split passages (`offset`, `words`) into segments with an `anchor`, hash (`name`) and word range (`start`, `end`).

    Segments with the same anchor and hash contain the same windows. With `by_window`, each segment contains exactly
    one distinct window.
    """

    def recompress(batches: Batches) -> Iterator[list]:
        for batch in batches:
            words, offsets = flatten_lists(batch["words"])
            for chunk_start in range(0, len(words), _WORDS_PER_CHUNK):
                chunk = words[
                    chunk_start : chunk_start + _WORDS_PER_CHUNK + window_size - 1
                ].view(np.uint64)
                starts = chunk_start + np.arange(len(chunk) - window_size + 1)
                rows = np.searchsorted(offsets, starts, side="right") - 1
                in_bounds = starts + window_size <= offsets[rows + 1]
                starts, rows = starts[in_bounds], rows[in_bounds]

                anchors, hashes = compute_window_signatures(
                    chunk, starts - chunk_start, window_size
                )
                run_starts, run_lengths = find_runs(
                    rows, hashes if by_window else anchors
                )
                hashes = (
                    hashes[run_starts]
                    if by_window
                    else np.add.reduceat(mix64(hashes), run_starts)
                )
                row_id, row_hash, offset = (
                    batch[name].to_numpy()[rows[run_starts]]
                    for name in (*ROW_KEY, "offset")
                )
                start = offset + starts[run_starts] - offsets[rows[run_starts]]
                yield [
                    row_id,
                    row_hash,
                    anchors[run_starts],
                    hashes,
                    start,
                    start + run_lengths + window_size - 1,
                ]

    return map_batches(
        passages,
        recompress,
        f"{ROW_KEY_SCHEMA}, anchor long, name long, start int, end int",
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    return in_groups_having(segments, ["anchor"], F.min("row_id") < F.max("row_id"))


def _flag_repeats(segments: DataFrame) -> DataFrame:
    """Add `is_repeat`, which is true if a document with a smaller id contains the same segment."""
    with_first_id = with_group_values(
        segments, ["anchor", "name"], F.min("row_id").alias("first_id")
    )
    return with_first_id.select(
        *ROW_KEY,
        "anchor",
        "start",
        "end",
        (F.col("row_id") > F.col("first_id")).alias("is_repeat"),
    )


def _extract_passages(texts: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the `offset` and hashed `words` of each span in `spans_df`."""

    def slice_spans(words: Column) -> Column:
        def to_passage(span: Column) -> Column:
            span_words = F.slice(words, span["start"] + 1, span["end"] - span["start"])
            return F.struct(span["start"].alias("offset"), span_words.alias("words"))

        return F.transform("spans", to_passage)

    return (
        prefilter_by_keys(texts, spans_df, ROW_KEY)
        .join(spans_df, ROW_KEY)
        .select(*ROW_KEY, F.inline(let(_word_hashes(), slice_spans)))
    )


def _find_repeated_spans(docs: DataFrame, window_size: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        *row_key(), "text"
    )
    hashed_docs = texts.select(
        *ROW_KEY, F.lit(0).alias("offset"), _word_hashes().alias("words")
    )
    with storage.temporary_folder(spark, "substring-dedup") as work_dir:
        with storage.temporary_folder(spark, "recompressed") as segments_dir:
            segments = storage.materialize(
                _split_into_segments(hashed_docs, window_size, by_window=False),
                "stretches",
                segments_dir,
            )
            candidates = storage.materialize(
                _filter_shared_anchors(segments), "shared", work_dir
            )
        flagged = storage.materialize(_flag_repeats(candidates), "judged", work_dir)

        # A duplicate segment has the same windows as its first occurrence, so it can skip per-window verification.
        unresolved = _filter_shared_anchors(flagged.filter(~F.col("is_repeat")))
        spans_to_verify = storage.materialize(
            spans.merge_ranges(unresolved), "doubtful", work_dir
        )
        windows = storage.materialize(
            _split_into_segments(
                _extract_passages(texts, spans_to_verify), window_size, by_window=True
            ),
            "windows",
            work_dir,
        )
        duplicates = flagged.unionByName(_flag_repeats(windows)).filter("is_repeat")
        return storage.materialize(spans.merge_ranges(duplicates), "repeated-spans")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every window of `min_words` words that also appears in a document with a smaller id.

    Windows are matched against the original input by exact word comparison, ignoring whitespace differences. Adds
    `removed_spans` as word offsets. Remaining words keep their trailing whitespace, and texts without duplicates are
    unchanged.

    Null and empty texts are unchanged, and passages repeated only within one document are kept. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Rows with a null id are neither modified nor
    matched against.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    removed_spans = F.col("removed_spans")

    def join_kept_words(words: Column) -> Column:
        kept_spans = spans.complement_spans(removed_spans, F.size(words))
        kept_words = F.transform(
            kept_spans,
            lambda span: F.slice(words, span["start"] + 1, span["end"] - span["start"]),
        )
        return F.array_join(F.flatten(kept_words), "")

    kept_text = let(
        F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0), join_kept_words
    )
    with_spans = spans.with_removed_spans(docs, _find_repeated_spans(docs, min_words))
    return with_spans.withColumn(
        "text", F.when(F.size(removed_spans) > 0, kept_text).otherwise(F.col("text"))
    )
