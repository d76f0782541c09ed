from collections import Counter

import pyarrow.parquet as pq

from crawlsift.llm import queries
from crawlsift.llm.quality import clean_lines, evaluate_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_sample_metrics_and_predictions_match_reference(spark, sample_folder, sample):
    quality_df = queries.line_quality(spark, sample_folder)
    actual = collect_rows(quality_df.select(*METRIC_COLUMNS, "kept"))
    assert_same_rows(
        [row[:-1] for row in actual], [expected_metrics(*row[:2]) for row in sample]
    )

    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (labels[row[0]], row[-1]) for row in actual if row[0] in labels and not row[-2]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert not any(
        node in get_query_plan(quality_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    rows = make_edge_case_rows() + [
        (1, "a a a a a a"),
        (2, "x\nx\n\n \n \nx\r\nx"),
        (3, f"a b c d e {generate_text(3, 40)} a b c d e"),
        (4, f"a b c d e {generate_text(4, 39)} a b c d e"),
        (5, generate_text(5, 9)),
        (6, generate_text(6, 10)),
        (7, "no break <b>#1</b>"),
    ]
    quality_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        quality_df.select(*METRIC_COLUMNS), [expected_metrics(*row[:2]) for row in rows]
    )
    assert_same_rows(
        quality_df.filter("kept").select("doc_id"),
        zip([901, 901, 901, None, None, 904, 3, 6]),
    )


def test_each_rule_removes_matching_lines(spark):
    # The notices and the phone number are synthetic test data.
    valid = [
        generate_text(1, 90),
        "",
        "She said “stop.”",
        "It costs $5. Call 555-0100",
        "これは文です。",
    ]
    navigation = [
        "Home | News | About us.",
        "Shop > Garden > Tools",
        "Read more...",
        "12 comments",
    ]
    boilerplate = ["Copyright 2021 Example Ltd.", "This site uses cookies."]
    punctuation = [
        "a heading without an end",
        "BUY!!! NOW!!! CHEAP!!!",
        "win$$$ big### today***.",
    ]
    text = "\n".join(navigation + valid[:2] + punctuation + valid[2:] + boilerplate)
    cleaned = clean_lines(documents(spark, [(1, text)])).first()
    assert cleaned.clean_text == "\n".join(valid)
    assert (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    ) == (4, 2, 3)
    assert cleaned.kept


def test_rejects_documents_exceeding_max_loss(spark):
    rows = [(1, "Seven..\nbad"), (2, "Sixth.\nbad"), (3, "bad"), (4, " \n"), (5, None)]
    assert_same_rows(
        clean_lines(documents(spark, rows), max_loss=0.3).select(
            "doc_id", "lost_share", "kept"
        ),
        [
            (1, 0.3, True),
            (2, 1 / 3, False),
            (3, 1.0, False),
            (4, 1.0, False),
            (5, 1.0, False),
        ],
    )


def test_empty_table(spark):
    assert collect_rows(evaluate_quality(documents(spark, []))) == []
