"""Exact substring deduplication using a suffix array built with prefix-free parsing.

A window is a substring of `min_bytes` bytes. Equal windows are adjacent in the suffix array of the corpus, which is
built per shard and only over duplicate candidates:

1. Spark counts phrases across the corpus. A window that contains a unique phrase cannot be a duplicate.
2. The remaining windows are sharded by their minimum substring hash, so equal windows are co-located. Consecutive
   windows in the same shard are shuffled as one text segment, and identical segments are aggregated into one row.
3. Within each shard, windows with a unique hash are filtered out. The remaining candidates are sorted using the suffix
   arrays of the dictionary and the parse, and adjacent windows are compared.

Hashes are used only for partitioning and pruning. Every removal is verified by a byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import let
from crawlsift.llm import prefix_free, spans
from crawlsift.llm.arrays import (
    RollingHashes,
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
    find_runs,
)
from crawlsift.llm.batches import (
    CHUNK_BYTES,
    Batches,
    flatten_bytes,
    flatten_lists,
    rebatch_by_size,
    rebatch_by_key,
    map_batches,
    extract_substrings,
)
from crawlsift.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, row_key, text_or_empty
from crawlsift.llm.groups import in_groups_having

# A part or segment is identified by its document's row key and its byte offset in that document.
_POSITION_COLUMNS = [*ROW_KEY, "offset"]
# Segments already confirmed as duplicates have a size, but null `shard` and `bytes`.
_SEGMENT_SCHEMA = f"{ROW_KEY_SCHEMA}, offset int, size int, shard long, bytes binary"
# Each split of an oversized shard reduces the number of substring hashes per window by this factor.
_NARROWING_FACTOR = 6
_COMPARED_BYTES = 1 << 22


@dataclass(frozen=True)
class _Windows:
    """Pipeline stages for finding duplicate windows of a fixed length."""

    length: int

    @property
    def _spacing(self) -> int:
        """Trigger spacing, small enough that nearly every window contains complete phrases."""
        return max(self.length // 8, 2)

    def _starts(self, offsets: np.ndarray) -> np.ndarray:
        return expand_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)

    def _avoiding(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return starts of windows between the outermost ranges that contain no full range. Ranges must not nest."""
        starts, ends = np.sort(starts), np.sort(ends)
        first = starts[:-1] + 1
        last = np.minimum(starts[1:], ends[1:] - self.length - 1)
        return expand_ranges(first, np.maximum(last - first + 1, 0))

    def parts(self, docs: DataFrame) -> DataFrame:
        """Cast texts to `bytes` and split long ones into overlapping parts, with each window in exactly one part."""
        last_start = F.length("bytes") - self.length
        part = F.substr(
            "bytes", F.col("offset") + 1, F.lit(CHUNK_BYTES + self.length - 1)
        )
        return (
            docs.filter(F.octet_length("text") >= self.length)
            .select(*row_key(), F.col("text").cast("binary").alias("bytes"))
            .withColumn(
                "offset",
                F.explode(F.sequence(F.lit(0), last_start, F.lit(CHUNK_BYTES))),
            )
            .select(*_POSITION_COLUMNS, part.alias("bytes"))
        )

    def parsed(self, parts: DataFrame) -> DataFrame:
        """Return the hashes of each part's trigger-delimited phrases as `phrases`."""

        def hash_phrases(batches: Batches) -> Iterator[list]:
            for batch in rebatch_by_size(batches, "bytes"):
                data, offsets = flatten_bytes(batch["bytes"])
                hashes = RollingHashes(data)
                phrases = prefix_free.parse(
                    hashes, offsets, self._spacing
                ).between_triggers()
                list_offsets = np.searchsorted(
                    phrases.texts, np.arange(len(offsets))
                ).astype(np.int32)
                phrase_hashes = hashes.of(phrases.starts, phrases.lengths).view(
                    np.int64
                )
                yield [
                    *batch.select(_POSITION_COLUMNS).columns,
                    pa.ListArray.from_arrays(list_offsets, phrase_hashes),
                ]

        return map_batches(
            parts, hash_phrases, f"{ROW_KEY_SCHEMA}, offset int, phrases array<long>"
        )

    def candidate_segments(self, parts: DataFrame, choices: int) -> DataFrame:
        """Build segments from the windows whose complete phrases are all listed, by index, in the part's `repeated`."""

        def extract_candidates(batches: Batches) -> Iterator[list]:
            for batch in rebatch_by_size(batches, "bytes"):
                data, offsets = flatten_bytes(batch["bytes"])
                hashes = RollingHashes(data)
                phrases = prefix_free.parse(
                    hashes, offsets, self._spacing
                ).between_triggers()
                phrase_indices, list_offsets = flatten_lists(batch["repeated"])
                phrase_offsets = np.searchsorted(phrases.texts, np.arange(len(batch)))
                repeated = (
                    np.repeat(phrase_offsets, np.diff(list_offsets)) + phrase_indices
                )
                starts = np.delete(phrases.starts, repeated)
                lengths = np.delete(phrases.lengths, repeated)
                # Exclude windows that contain a unique phrase and its preceding byte, or that cross a text boundary.
                candidates = self._avoiding(
                    np.append(starts, offsets) - 1,
                    np.append(starts + lengths, offsets + 1),
                )
                yield from self._segments(batch, hashes, candidates, choices)

        return map_batches(parts, extract_candidates, _SEGMENT_SCHEMA)

    def divided(self, segments: DataFrame, choices: int) -> DataFrame:
        """Reshard windows into shorter segments, using a shard key that depends on more of each window.

        Each batch is sorted first. Windows repeated within it are emitted as confirmed duplicates, and only one copy
        of each is resharded.
        """

        def split_segments(batches: Batches) -> Iterator[list]:
            for batch in rebatch_by_size(batches, "bytes"):
                data, offsets = flatten_bytes(batch["bytes"])
                is_repeated, distinct_starts = self._compare_neighbours(data, offsets)
                rows, starts, ends = self._covered(offsets, is_repeated)
                yield [
                    *_build_position_columns(batch, rows, starts),
                    ends - starts,
                    pa.nulls(len(rows)),
                    pa.nulls(len(rows)),
                ]
                yield from self._segments(
                    batch, RollingHashes(data), distinct_starts, choices
                )

        return map_batches(segments, split_segments, _SEGMENT_SCHEMA)

    def _segments(
        self,
        batch: pa.RecordBatch,
        hashes: RollingHashes,
        starts: np.ndarray,
        choices: int,
    ) -> Iterator:
        """Yield segment columns for the windows at `starts`, sharded by the minimum hash of `choices` substrings."""
        data, offsets = flatten_bytes(batch["bytes"])
        run_starts, counts = _find_consecutive_runs(starts)
        substring_hashes = hashes.of(
            expand_ranges(run_starts, counts + choices - 1), self.length - choices + 1
        )
        shards = _sliding_minimum(substring_hashes, choices)[
            expand_ranges(lengths_to_offsets(counts + choices - 1)[:-1], counts)
        ]
        first_indices, counts = find_runs(shards, starts - np.arange(len(starts)))
        starts = starts[first_indices]
        shards = shards[first_indices]
        sizes = counts + self.length - 1
        rows = np.searchsorted(offsets, starts, side="right") - 1
        for chunk in iter_chunk_slices(sizes, CHUNK_BYTES):
            position_cols = _build_position_columns(
                batch, rows[chunk], starts[chunk] - offsets[rows[chunk]]
            )
            yield [
                *position_cols,
                sizes[chunk],
                shards[chunk],
                extract_substrings(data, starts[chunk], sizes[chunk]),
            ]

    def repeats(self, distinct_segments: DataFrame) -> DataFrame:
        """Return the byte ranges covered by duplicate windows in each segment, as `digest`, `start` and `end`."""

        def search_shards(batches: Batches) -> Iterator[list]:
            for batch in rebatch_by_key(rebatch_by_size(batches, "bytes"), "shard"):
                data, offsets = flatten_bytes(batch["bytes"])
                shards = batch["shard"].to_numpy()
                has_copies = batch["copies"].to_numpy() > 1
                is_repeated = np.repeat(has_copies, np.diff(offsets))
                needs_check = np.isin(shards, shards[~has_copies])
                candidates = expand_ranges(
                    offsets[:-1][needs_check],
                    np.diff(offsets)[needs_check] - self.length + 1,
                )
                unverified = self._in_doubt(data, candidates, is_repeated)
                if len(unverified):
                    is_repeated[unverified] |= self._repeated_among(data, unverified)
                rows, starts, ends = self._covered(offsets, is_repeated)
                yield [batch["digest"].take(rows), starts, ends]

        shards = distinct_segments.repartition("shard").sortWithinPartitions("shard")
        return map_batches(
            shards.withColumn("digest", _digest()),
            search_shards,
            "digest binary, start int, end int",
        )

    def _in_doubt(
        self, data: np.ndarray, starts: np.ndarray, is_repeated: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows that share a hash, skipping groups made up entirely of confirmed duplicates."""
        hashes = RollingHashes(data).of(starts, self.length)
        order = np.argsort(hashes)
        starts, (group_starts, counts) = starts[order], find_runs(hashes[order])
        needs_check = (counts > 1) & ~np.logical_and.reduceat(
            is_repeated[starts], group_starts
        )
        return np.sort(
            starts[expand_ranges(group_starts[needs_check], counts[needs_check])]
        )

    def _repeated_among(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Flag duplicates among the given windows. Only the text they cover is parsed and sorted."""
        run_starts, counts = _find_consecutive_runs(starts)
        covered_bytes, offsets = flatten_bytes(
            extract_substrings(data, run_starts, counts + self.length - 1)
        )
        is_repeated, _ = self._compare_neighbours(covered_bytes, offsets)
        return is_repeated[self._starts(offsets)]

    def _compare_neighbours(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a per-byte mask of windows equal to a suffix array neighbour, and each distinct one's first start."""
        suffixes, ranks = prefix_free.sort_suffixes(
            data, offsets, self._starts(offsets), self.length, self._spacing
        )
        tied = 1 + np.flatnonzero(ranks[1:] == ranks[:-1])
        tied = tied[np.argsort(suffixes[tied])]
        equals_previous = np.zeros(len(suffixes), bool)
        equals_previous[tied] = self._are_equal(
            data, suffixes[tied], suffixes[tied - 1]
        )
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = equals_previous | np.roll(equals_previous, -1)
        return is_repeated, np.sort(
            np.minimum.reduceat(suffixes, np.flatnonzero(~equals_previous))
        )

    def _are_equal(
        self, data: np.ndarray, starts: np.ndarray, other_starts: np.ndarray
    ) -> np.ndarray:
        """Compare windows pairwise. A pair starting one byte after an equal pair only needs its last byte checked."""
        windows = sliding_window_view(data, self.length)
        is_equal = windows[starts, -1] == windows[other_starts, -1]

        def compare_all_bytes(pairs: np.ndarray) -> None:
            for chunk in np.array_split(
                pairs, 1 + len(pairs) * self.length // _COMPARED_BYTES
            ):
                is_equal[chunk] = (
                    windows[starts[chunk]] == windows[other_starts[chunk]]
                ).all(axis=1)

        run_starts, counts = find_runs(
            starts - np.arange(len(starts)), starts - other_starts
        )
        compare_all_bytes(run_starts)
        cum_mismatches = lengths_to_offsets(~is_equal)[:-1]
        compare_all_bytes(
            np.flatnonzero(
                is_equal
                & (cum_mismatches > np.repeat(cum_mismatches[run_starts], counts))
            )
        )
        return is_equal

    def _covered(
        self, offsets: np.ndarray, is_repeated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and row-relative byte range of each run of duplicate windows."""
        starts = self._starts(offsets)
        run_starts, counts = _find_consecutive_runs(starts[is_repeated[starts]])
        rows = np.searchsorted(offsets, run_starts, side="right") - 1
        relative_starts = run_starts - offsets[rows]
        return rows, relative_starts, relative_starts + counts + self.length - 1


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive positions."""
    first_indices, counts = find_runs(positions - np.arange(len(positions)))
    return positions[first_indices], counts


def _build_position_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    """Build the `_POSITION_COLUMNS` arrays from row indices and row-relative start offsets."""
    row_id, row_hash, offset = (
        batch[name].to_numpy()[rows] for name in _POSITION_COLUMNS
    )
    return [row_id, row_hash, offset + starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _digest() -> Column:
    return F.unhex(F.sha2("bytes", 256))


def _with_repeated_phrases(
    parts: DataFrame, windows: _Windows, work_dir: str
) -> DataFrame:
    """Add a `repeated` column with the indices of each part's phrases that occur more than once in the corpus."""
    with storage.temporary_folder(parts.sparkSession, "parse") as parse_dir:
        parsed = storage.materialize(windows.parsed(parts), "phrases", parse_dir)
        phrases = parsed.select(
            *_POSITION_COLUMNS, F.posexplode("phrases").alias("number", "phrase")
        )
        repeated = in_groups_having(phrases, ["phrase"], F.count("*") > 1)
        indices_df = repeated.groupBy(*_POSITION_COLUMNS).agg(
            F.collect_set("number").alias("repeated")
        )
        indices_df = storage.materialize(indices_df, "repeated-phrases", work_dir)
    return parts.join(indices_df, _POSITION_COLUMNS, "left").withColumn(
        "repeated", F.coalesce("repeated", F.array())
    )


def _shard_candidate_segments(
    parts: DataFrame, windows: _Windows, shard_bytes: int, work_dir: str
) -> DataFrame:
    """Assign candidate segments to shards holding at most `shard_bytes` of distinct segments each.

    A passage quoted by many documents skews the shards at its boundaries. Oversized shards are split until they fit
    or the shard key depends on the entire window.
    """
    choices = windows.length - windows.length // 8
    segments = storage.materialize(
        windows.candidate_segments(parts, choices), "segments", work_dir
    )
    finalized = []
    while choices > 1:
        distinct_df = (
            segments.dropna(subset="shard")
            .select("shard", F.xxhash64("bytes"), "size")
            .distinct()
        )
        oversized = (
            distinct_df.groupBy("shard")
            .agg(F.sum("size").alias("size"))
            .filter(F.col("size") > shard_bytes)
        )
        oversized, count = storage.materialize_and_count(
            oversized.select("shard"), "crowded", within=work_dir
        )
        if not count:
            break
        finalized.append(segments.join(oversized, "shard", "left_anti"))
        choices = max(choices // _NARROWING_FACTOR, 1)
        resharded = windows.divided(
            segments.join(oversized, "shard", "left_semi"), choices
        )
        segments = storage.materialize(resharded, "segments", work_dir)
    return reduce(DataFrame.unionByName, finalized, segments)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the input.

    All occurrences are removed, including the first, even if they overlap or are in the same document. Matches never
    cross document boundaries. Adds `removed_spans` (the maximal removed ranges) and `kept_bytes`, which may contain
    partial UTF-8 characters. `shard_bytes` limits how much data must be sorted together and does not affect the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Document IDs are ignored: duplicate
    rows count as separate occurrences, so the text is removed from all of them.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    windows = _Windows(min_bytes)
    with storage.temporary_folder(docs.sparkSession, "suffix-dedup") as work_dir:
        parts = _with_repeated_phrases(windows.parts(docs), windows, work_dir)
        segments = _shard_candidate_segments(parts, windows, shard_bytes, work_dir)
        sharded = segments.filter(F.col("shard").isNotNull())
        confirmed = segments.filter(F.col("shard").isNull())
        repeats = windows.repeats(
            sharded.groupBy("shard", "bytes").agg(F.count("*").alias("copies"))
        )
        duplicate_ranges = (
            sharded.withColumn("digest", _digest())
            .join(repeats, "digest")
            .select(*_POSITION_COLUMNS, "start", "end")
            .union(confirmed.select(*_POSITION_COLUMNS, F.lit(0), "size"))
            .withColumns(
                {bound: F.col("offset") + F.col(bound) for bound in ("start", "end")}
            )
        )
        merged = storage.materialize(
            spans.merge_ranges(duplicate_ranges), "repeated-spans"
        )

    def remove_spans(data: Column) -> Column:
        gaps = spans.complement_spans(F.col("removed_spans"), F.length(data))
        kept = F.transform(
            gaps,
            lambda gap: F.substr(
                data, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        )
        return F.array_join(kept, "").cast("binary")

    kept_bytes = let(text_or_empty().cast("binary"), remove_spans)
    return spans.with_removed_spans(docs, merged).withColumn("kept_bytes", kept_bytes)
