import functools
import json
import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlsift.llm import bins, queries
from crawlsift.llm.batches import release_memory
from crawlsift.llm.packing import assemble_sequences, pack_documents
from crawlsift.llm.tokens import Encoder, supports_word_splitting
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [*"   \n\t\x1c\x85\xa0\u2003.,!'asé×ж語😀1", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Encoder:
    return Encoder(Path(tokenizer_file).read_text())


def expected_packed_segments(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    segments = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for index, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            segments.append(
                (doc_id, index, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    return segments


def get_sequence_lengths(segments: list) -> list[int]:
    """Return the length of each sequence, asserting that its segments are contiguous from offset 0."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@functools.cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    if not sizes:
        return 0
    candidates = [
        (size, sizes[:i] + sizes[i + 1 :])
        for i, size in enumerate(sizes)
        if size <= room
    ]
    bin_counts = [
        fewest_bins(remaining, capacity, room - size) for size, remaining in candidates
    ]
    return (
        min(bin_counts)
        if bin_counts
        else 1 + fewest_bins(sizes[:-1], capacity, capacity - sizes[-1])
    )


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.integers(1, 40) | st.integers(8, 20), max_size=11))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining = bins.reduce_by_dominance(sizes, 40)
    assert sorted(sum(fixed_bins, remaining)) == sorted(sizes) and all(
        sum(contents) <= 40 for contents in fixed_bins
    )
    assert len(fixed_bins) + fewest_bins(tuple(remaining), 40) == fewest_bins(
        tuple(sorted(sizes)), 40
    )


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    assert bins.reduce_by_dominance([99, 70, 30, 45, 28, 26], 100) == (
        [[99], [70, 30], [45, 28, 26]],
        [],
    )


def test_dominance_reduction_uses_fewer_bins_than_best_fit_decreasing():
    sizes = [41, 41, 34, 34, 25, 25]
    assert len(bins.best_fit_decreasing(sizes, 100)) == 3
    assert len(set(bins.pack(sizes, 100)[0])) == 2


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, parts):
    texts = ["".join(fragments) for fragments in parts]
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_only_plain_byte_level_tokenizers_support_word_splitting(tokenizer):
    assert supports_word_splitting(tokenizer.to_str())
    for override in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": None}):
        assert not supports_word_splitting(
            json.dumps(json.loads(tokenizer.to_str()) | override)
        )


def test_sample_packing_is_near_optimal(spark, sample_folder, sample, tokenizer):
    segments = queries.packed_pieces(spark, sample_folder).collect()
    assert_same_rows(
        [segment[:5] for segment in segments],
        expected_packed_segments(tokenizer, sample, 2048),
    )
    lengths = get_sequence_lengths(segments)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_handles_edge_case_rows_across_bin_packing_instances(
    spark, tokenizer_file, tokenizer
):
    rows = (
        make_edge_case_rows()
        + [
            (num_words, "a" + " a" * (num_words - 1))
            for num_words in (62, 63, 64, 127, 128)
        ]
        + [(7, "copy")] * 200
    )
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows)),
        tokenizer_file,
        64,
        instance_bytes=200_000,
    )
    segments = packed_df.collect()
    assert_same_rows(
        [(*segment[:4], zlib.crc32(segment.ids)) for segment in segments],
        expected_packed_segments(tokenizer, rows, 64),
    )
    assert max(get_sequence_lengths(segments)) == 64
    assert (
        len({segment.sequence_id >> 32 for segment in segments if segment.doc_id == 7})
        > 3
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for segment in segments:
        sequence = sequences[segment.sequence_id]
        assert sequence.ids[4 * segment.offset :].startswith(segment.ids)
        assert (segment.doc_id, segment.offset) in zip(
            sequence.doc_ids, sequence.offsets
        )


def test_empty_table(spark, tokenizer_file):
    assert collect_rows(pack_documents(documents(spark, []), tokenizer_file)) == []


@pytest.mark.skipif(
    not os.path.exists("/proc/self/statm"), reason="reads the memory of a Linux process"
)
def test_worker_does_not_leak_memory_across_tasks(tokenizer_file, sample):
    tokenizer_json = Path(tokenizer_file).read_text()
    texts = pa.array([row[1] or "" for row in sample[:200]])

    def measure_rss_after(num_tasks: int) -> int:
        for _ in range(num_tasks):
            Encoder(tokenizer_json).encode(texts)
        release_memory()
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    baseline_rss = measure_rss_after(4)
    assert measure_rss_after(16) - baseline_rss < 30 << 20
