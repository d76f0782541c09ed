import zlib

import pyarrow as pa
import pytest

from crawlsift.llm import queries
from crawlsift.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 150, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_clashing_columns(
            documents(
                spark, LABELLED_DOCS + make_edge_case_rows() + [(0, "x y", "und")]
            )
        )
    )


def test_identifies_languages_of_held_out_sample_documents(
    spark, sample_folder, sample
):
    result_df = queries.document_languages(spark, sample_folder)
    actual = collect_rows(result_df)
    languages = {row[0]: row[2] for row in sample}
    assert_same_rows(
        [row[:2] for row in actual],
        [(key, zlib.crc32(b"%d" % key) % 5 == 0) for key in languages],
    )
    correct = [
        predicted == languages[doc_id]
        for doc_id, held_out, predicted, _ in actual
        if held_out
    ]
    assert sum(correct) >= 0.99 * len(correct)
    assert all(0 <= row[3] <= 1 for row in actual)
    plan = get_query_plan(result_df.filter("score > 0.5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_prefers_known_words_and_backs_off_for_unseen_words(spark):
    model = train_language_model(
        documents(
            spark, [(1, "abcde " + "x " * 20, "one"), (2, "abcdef zabcde " * 9, "two")]
        )
    )
    languages, scores = model.predict(pa.array(["ABCDE", "qbcdef", "qabq", "qxq", "q"]))
    assert languages.tolist() == ["one", "two", "two", "one", "one"]
    assert min(scores[:4]) > 0.5 and scores[4] == 0


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("de", "en", "ru")
    undetermined = [(1, None), (2, ""), (2, " \n"), (None, "12 + 3 = 15 😀 ́")]
    known = [(3, generate_text("new", 6, "ru"), "ru")] * 2 + [
        (4, f"{generate_text(4, 90_000)} {generate_text(4, 130_000, 'de')}", "de")
    ]
    docs = with_clashing_columns(
        documents(spark, undetermined + known + [(5, "これは文です")])
    )
    assert_same_rows(
        identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred", "round(score, 1)"
        ),
        [(row[0], "und", 0.0) for row in undetermined]
        + [(row[0], row[2], 1.0) for row in known]
        + [(5, "de", 0.0)],
    )


def test_breaks_ties_alphabetically_by_language(spark):
    model = train_language_model(documents(spark, [(1, "same", "b"), (2, "same", "a")]))
    assert [values.tolist() for values in model.predict(pa.array(["same"]))] == [
        ["a"],
        [0.5],
    ]


def test_model_respects_max_entries(spark):
    small_model = train_language_model(
        documents(spark, LABELLED_DOCS), rows_per_language=10, max_entries=2000
    )
    assert 0 < len(small_model.features) <= 2000
    assert small_model.predict(
        pa.array([generate_text("new", 20, lang) for lang in SYLLABLES])
    )[0].tolist() == list(SYLLABLES)


def test_empty_tables(spark, model):
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), train_language_model(documents(spark, []))
    )
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]
