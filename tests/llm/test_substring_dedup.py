import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlsift.llm import queries
from crawlsift.llm.arrays import find_runs, mix64
from crawlsift.llm.recompression import compute_window_signatures
from crawlsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_dedup_words(rows: list[tuple], length: int) -> list[list[str]]:
    """Return each row's words after removing every window that also occurs in a row with a lower ID."""
    tokenized_docs = [split_words(row[1]) for row in rows]
    window_hashes = [
        [
            hash(tuple(words[i : i + length]))
            for i in range(len(words) - length + 1)
            if row[0] is not None
        ]
        for row, words in zip(rows, tokenized_docs)
    ]
    min_id_by_hash = dict(
        sorted(
            ((h, row[0]) for row, hashes in zip(rows, window_hashes) for h in hashes),
            reverse=True,
        )
    )
    results = []
    for row, words, hashes in zip(rows, tokenized_docs, window_hashes):
        duplicate_starts = [
            start for start, h in enumerate(hashes) if min_id_by_hash[h] < row[0]
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        results.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    actual = collect_rows(
        remove_repeated_passages(with_clashing_columns(documents(spark, rows)), length)
    )
    expected = zip((row[0] for row in rows), brute_force_dedup_words(rows, length))
    assert_same_rows([(row[0], split_words(row[1])) for row in actual], expected)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([[0], [1], [2], [0] * 7, [0, 1] * 6, range(3, 9)]), min_size=1
    ),
    st.integers(1, 50),
)
def test_window_signatures_match_iff_words_match(fragments, length):
    words = [word for fragment in fragments for word in fragment]
    starts = np.arange(len(words) - length + 1)
    anchors, signatures = compute_window_signatures(
        mix64(np.array(words, np.uint64)), starts, length
    )
    windows = [tuple(words[start : start + length]) for start in starts]
    assert (
        len(set(windows))
        == len(set(signatures))
        == len(set(zip(windows, anchors, signatures)))
    )


def test_adjacent_windows_usually_share_anchor():
    anchors, _ = compute_window_signatures(
        mix64(np.arange(20_049, dtype=np.uint64)), np.arange(20_000), 50
    )
    assert find_runs(anchors)[1].mean() > 6


def test_matches_brute_force_on_sample(spark, sample_folder, sample):
    def summarize(doc_id: int, words: list[str], kept_words: list[str]) -> tuple:
        return (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )

    expected = [
        summarize(row[0], split_words(row[1]), kept_words)
        for row, kept_words in zip(sample, brute_force_dedup_words(sample, 50))
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)


def test_handles_edge_case_rows_and_borderline_duplicates(spark):
    rows = make_edge_case_rows()
    words = generate_text("passage", 300).split()
    rows += [
        (0, " ".join(words)),
        (1, "x " + "\n".join(words[:50]) + " y"),
        (2, "x " + " ".join(words[100:149]) + " y"),
        (-1, " ".join(words[200:260])),
        (None, " ".join(words)),
        (3, generate_text("no id", 80)),
        (4, f"{generate_text('own', 60)} {generate_text('own', 60)}"),
        (5, "la " * 50),
        (6, "do " + "la " * 400 + "re"),
        (1000, " ".join(rows[-1][1].split()[20_000:90_000])),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("length", [1, 9, 50])
def test_matches_brute_force_on_random_overlapping_texts(spark, length):
    rng = random.Random(length)
    tokenized_docs = [["a"]]
    for _ in range(150):
        prefixes = [rng.choices("abc", k=rng.randrange(40)) for _ in range(3)]
        tokenized_docs.append(
            sum(
                (
                    prefix
                    + rng.choice(tokenized_docs)[rng.randrange(40) :][
                        : rng.randrange(90)
                    ]
                    for prefix in prefixes
                ),
                [],
            )
        )
    assert_matches_brute_force(
        spark,
        [(rng.randrange(100), " ".join(words)) for words in tokenized_docs],
        length,
    )


def test_preserves_whitespace_of_remaining_words(spark):
    docs_df = documents(
        spark, [(1, " a  b\tc "), (2, "x\n\ny a b c\nz  w"), (3, None), (4, "a b c")]
    )
    assert_same_rows(
        remove_repeated_passages(docs_df, min_words=3).select(
            "doc_id", "text", "removed_spans"
        ),
        [
            (1, " a  b\tc ", []),
            (2, "x\n\ny z  w", [{"start": 2, "end": 5}]),
            (3, None, []),
            (4, "", [{"start": 0, "end": 3}]),
        ],
    )


def test_empty_table(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
