"""Near-duplicate detection with SimHash (Charikar, 2002). Only ids and fingerprints are shuffled to find groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import ascii_lower, let
from crawlsift.llm import golay
from crawlsift.llm.arrays import iter_chunk_slices
from crawlsift.llm.batches import Batches, flatten_lists, map_batches
from crawlsift.llm.components import connected_components
from crawlsift.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    to_keyed_rows,
    row_key,
    text_or_empty,
    split_words,
)
from crawlsift.llm.groups import with_group_values
from crawlsift.llm.hamming_join import link_fingerprints

# Count set bits in chunks of this many hashes, so each chunk stays in the CPU cache across all 64 bit positions.
_HASHES_PER_CHUNK = 1 << 15


def _shingle_hashes(words: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(F.array_join(F.slice(words, start, length), " ")),
    )
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))


def _majority_bits(hash_lists: pa.Array) -> np.ndarray:
    hashes, offsets = flatten_lists(hash_lists)
    counts = np.diff(offsets)
    nonempty_rows = np.flatnonzero(counts)
    fingerprints = np.zeros(len(counts), np.int64)
    for chunk in iter_chunk_slices(counts[nonempty_rows], _HASHES_PER_CHUNK):
        rows = nonempty_rows[chunk]
        chunk_hashes, starts = (
            hashes[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        bit_counts = np.stack(
            [np.add.reduceat(chunk_hashes >> bit & 1, starts) for bit in range(64)],
            axis=1,
        )
        fingerprints[rows] = np.packbits(
            2 * bit_counts > counts[rows, None], bitorder="little"
        ).view("<i8")
    return fingerprints


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the row key, `doc_id` and SimHash `fingerprint` of each document.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    ASCII-lowercased. A text shorter than `shingle_words` is a single shingle, and one with no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                *batch.drop_columns("hashes").columns,
                _majority_bits(batch["hashes"]),
            ]

    hashes = let(
        split_words(ascii_lower(text_or_empty())),
        lambda words: _shingle_hashes(words, shingle_words),
    )
    hashed = docs.select(
        *row_key(), F.col("doc_id").cast("long"), hashes.alias("hashes")
    )
    return map_batches(
        hashed, compute_fingerprints, f"{ROW_KEY_SCHEMA}, doc_id long, fingerprint long"
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each row's key, `doc_id`, `fingerprint` and `group` (its connected component's smallest fingerprint)."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    fingerprints = storage.materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    with storage.temporary_folder(docs.sparkSession, "simhash") as work_dir:
        roots = connected_components(
            link_fingerprints(fingerprints, max_distance, block_rows, work_dir)
        )
    joined = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return joined.select(
        *fingerprints.columns, F.coalesce("root", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of documents whose fingerprints are within Hamming distance `max_distance`.
    No matching pair is missed. Fingerprints are deduplicated before the join, and a join key with more than
    `block_rows` fingerprints is split across tasks.

    Null, empty and blank texts have fingerprint 0 and are grouped together. Duplicate input rows are preserved.
    Grouping depends only on the text, even when ids are equal or null; `component_id` is null if every id in the
    group is null.
    """
    grouped = _group_fingerprints(docs, shingle_words, max_distance, block_rows)
    labeled = with_group_values(
        grouped, ["group"], F.min("doc_id").alias("component_id")
    )
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one unmodified row from each of the `near_duplicate_groups`, choosing the smallest id (nulls last).

    Ties are broken by a hash of the text and then by the other columns, so the result is independent of row order.
    """
    grouped = _group_fingerprints(docs, shingle_words, max_distance, block_rows)
    min_key = F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY)).alias("first")
    canonical_keys = (
        grouped.groupBy("group")
        .agg(min_key)
        .select(*(f"first.{name}" for name in ROW_KEY))
    )
    canonical_row = F.min_by(
        "row", F.col("row").dropFields("text").cast("string")
    ).alias("row")
    return (
        to_keyed_rows(docs)
        .groupBy(*ROW_KEY)
        .agg(canonical_row)
        .join(canonical_keys, ROW_KEY)
        .select("row.*")
    )
