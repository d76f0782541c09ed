import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlsift.llm import prefix_free, queries, suffix_dedup
from crawlsift.llm.arrays import RollingHashes, lengths_to_offsets
from crawlsift.llm.batches import CHUNK_BYTES
from crawlsift.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"the same words"])


def brute_force_dedup_bytes(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, removed_spans, kept_bytes) for each row by counting every byte window."""
    texts = [(row[1] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    results = []
    for row, text, hashes in zip(rows, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for start, h in enumerate(hashes):
            if counts[h] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                row[0],
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual_df = remove_repeated_bytes(
        with_clashing_columns(documents(spark, rows)), length, **options
    )
    assert_same_rows(
        actual_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_dedup_bytes(rows, length),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(FRAGMENTS, min_size=1), min_size=1),
    st.integers(1, 200),
    st.integers(1, 12),
)
def test_prefix_free_parsing_sorts_suffixes(doc_fragments, depth, spacing):
    texts = [b"".join(fragments) for fragments in doc_fragments]
    suffixes = [text[start:][:depth] for text in texts for start in range(len(text))]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffix_array, ranks = prefix_free.sort_suffixes(
        data, offsets, np.arange(len(data)), depth, spacing
    )
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    ranked_windows = {
        (suffixes[start], rank)
        for start, rank in zip(suffix_array, ranks)
        if len(suffixes[start]) == depth
    }
    assert len(ranked_windows) == len(dict(ranked_windows))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(FRAGMENTS, min_size=1), min_size=1), st.integers(2, 60))
def test_comparing_adjacent_suffixes_finds_all_duplicate_windows(doc_fragments, length):
    texts = [b"".join(fragments).ljust(length) for fragments in doc_fragments]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    starts = [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - length + 1)
    ]
    counts = Counter(data[start : start + length] for start in starts)
    is_duplicate, _ = suffix_dedup._Windows(length)._compare_neighbours(
        np.frombuffer(data, np.uint8), offsets
    )
    expected = [start for start in starts if counts[data[start : start + length]] > 1]
    assert np.flatnonzero(is_duplicate).tolist() == expected


def test_matches_brute_force_on_sample(spark, sample_folder, sample):
    expected = [
        (
            doc_id,
            len(row[1].encode()),
            len(row[1].encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (doc_id, spans, kept_bytes) in zip(
            sample, brute_force_dedup_bytes(sample, 400)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_folder), expected)


def test_handles_edge_case_rows_and_borderline_duplicates(spark):
    rows = make_edge_case_rows()
    passage = generate_text("passage", 400)
    long_text = rows[-1][1]
    rows += [
        (1, "<" + passage[:400] + ">"),
        (2, "[" + passage[:400] + "]"),
        (3, "<" + passage[500:899] + ">"),
        (4, "[" + passage[500:899] + "]"),
        (5, passage[1000:1200]),
        (6, passage[1200:1400]),
        (7, passage[1000:1400]),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "xyz" * 700),
        (11, "é" + "ж" * 199 + "!à"),
        (12, "ũ" + "ж" * 199 + "!á"),
        (13, long_text[CHUNK_BYTES - 250 : CHUNK_BYTES + 450]),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [3, 24, 90])
def test_matches_brute_force_on_random_overlapping_texts(spark, length):
    rng, texts = random.Random(length), ["ab"]
    for _ in range(150):
        prefixes = ["".join(rng.choices("ab é", k=rng.randrange(60))) for _ in range(3)]
        texts.append(
            "".join(
                prefix + rng.choice(texts)[rng.randrange(50) :][: rng.randrange(160)]
                for prefix in prefixes
            )
        )
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_splitting_oversized_shards_preserves_results(spark):
    passage = generate_text("quoted", 75)
    rows = [
        (i, f"{generate_text(i, 20)} {passage} {generate_text(-i, 20)}")
        for i in range(200)
    ]
    rows += [
        (i, f"{generate_text(i, 9)} {'over and ' * (i - 160)}") for i in range(200, 260)
    ]
    assert_matches_brute_force(spark, rows, 400, shard_bytes=900)


def test_sorts_only_unresolved_candidate_segments(spark, monkeypatch):
    sorted_byte_count = spark.sparkContext.accumulator(0)

    class CountingWindows(suffix_dedup._Windows):
        def _compare_neighbours(self, data, offsets):
            sorted_byte_count.add(len(data))
            return super()._compare_neighbours(data, offsets)

    monkeypatch.setattr(suffix_dedup, "_Windows", CountingWindows)
    originals = [generate_text(i, 400) for i in range(30)]
    near_duplicates = [re.sub("(.{380}).", r"\1#", text) for text in originals[15:]]
    overlapping_texts = [
        f"{generate_text(-i, 30)} {generate_text('quoted', 90)} {generate_text(i, 30, 'de')}"
        for i in (1, 2)
    ]
    assert_matches_brute_force(
        spark,
        list(
            enumerate(
                [*originals, *originals[:15], *near_duplicates, *overlapping_texts]
            )
        ),
        400,
    )
    assert 0 < sorted_byte_count.value < 5_000


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2**64.
    texts = [
        "".join(alphabet[i.bit_count() % 2] for i in range(2048))
        for alphabet in ("ab", "ba")
    ]
    assert (
        len(
            {
                RollingHashes(np.frombuffer(text.encode(), np.uint8))
                .sliding(2048)
                .item()
                for text in texts
            }
        )
        == 1
    )
    segments_df = spark.createDataFrame(
        [(0, text.encode(), 1) for text in texts],
        "shard long, bytes binary, copies long",
    )
    assert collect_rows(suffix_dedup._Windows(2048).repeats(segments_df)) == []


def test_duplicate_threshold_uses_byte_length_not_word_count(spark, tmp_path):
    passages = [generate_text(f"shared {i}", 51 + i) for i in range(30)]
    assert min(map(len, passages)) < 400 < max(map(len, passages))
    cases = [(generate_text(f"clean {i}", 200), 0) for i in range(30)]
    for separator in "<>":
        for i, passage in enumerate(passages):
            text = separator.join(
                [
                    generate_text(f"before {separator}{i}", 70),
                    passage,
                    generate_text(f"after {separator}{i}", 70),
                ]
            )
            cases.append((text, len(passage) if len(passage) >= 400 else 0))
    documents(spark, list(enumerate(text for text, _ in cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual_df = queries.repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, len(text), n_removed)
            for doc_id, (text, n_removed) in enumerate(cases)
        ],
    )


def test_empty_table(spark):
    assert collect_rows(remove_repeated_bytes(documents(spark, []))) == []
