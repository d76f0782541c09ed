import pytest

import corpus_pipeline
from crawlsift import storage
from tests.llm.corpus import (
    SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

STAGES = dict(corpus_pipeline.STAGES)
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    clean = [
        (n, generate_text(n, 200, lang), lang, lang)
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    clean += [
        (30, generate_text(30, 4000), "en", "en"),
        (31, f"{generate_text(31, 90)} {passage}", "en", "en"),
    ]
    unknown_lang = [(40, "12 34 !!", "en", "en"), (41, "これは文です", None, "en")]
    duplicates = [
        (50, clean[0][1], "en", "de"),
        (51, clean[30][1] + " indeed", "en", "en"),
    ]
    overlapping = [
        (60, f"{passage} {generate_text(60, 80)}", None, "en"),
        (61, passage, "en", "en"),
    ]
    docs = documents(spark, clean + unknown_lang + duplicates + overlapping)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == SCHEMA.names
        results.append([row[:4] for row in collect_rows(docs)])
    lang_filtered, near_deduped, substring_deduped, mixed = results
    assert_same_rows(
        [row[:2] for row in lang_filtered],
        [row[:2] for row in clean + duplicates + overlapping],
    )
    assert_same_rows(
        [row[:2] for row in near_deduped], [row[:2] for row in clean + overlapping]
    )
    assert_same_rows(
        substring_deduped, clean + [(60, generate_text(60, 80), "en", "en")]
    )
    word_counts = {
        source: sum(len(split_words(row[1])) for row in mixed if row[3] == source)
        for source in ("de", "en")
    }
    assert word_counts == {"de": 2 * 3000, "en": 1.5 * 10_230 - 2 * 3000}

    first_segments_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert_same_rows(first_segments_df.select("doc_id"), [row[:1] for row in mixed])


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("language_id", [901, 901, 901, None, None, -5, 904]),
        ("simhash_near_dedup", [900, 901, 901, None, None, -5, 904]),
        ("substring_dedup", [row[0] for row in make_edge_case_rows()]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, name, kept_ids):
    filtered_df = STAGES[name](
        spark, with_clashing_columns(documents(spark, make_edge_case_rows())), ""
    )
    assert filtered_df.columns == SCHEMA.names
    actual = collect_rows(filtered_df.select("doc_id", "text"))
    assert_same_rows([row[:1] for row in actual], zip(kept_ids))
    assert set(actual) <= {row[:2] for row in make_edge_case_rows()}


@pytest.mark.parametrize(
    "name, left_out", [("source_mixing", {900, 902, 903}), ("best_fit_packing", set())]
)
def test_mixing_and_packing_stages_handle_edge_case_rows(spark, name, left_out):
    result_df = STAGES[name](
        spark, with_clashing_columns(documents(spark, make_edge_case_rows())), ""
    )
    assert {row.doc_id for row in result_df.collect()} == {
        row[0] for row in make_edge_case_rows()
    } - left_out


@pytest.mark.parametrize("name", ["language_id", "best_fit_packing"])
def test_stages_use_small_arrow_batches_unless_configured(spark, name):
    STAGES[name](spark, documents(spark, []), "")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "8m"
    spark.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    STAGES[name](spark, documents(spark, []), "")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_language_id_on_unlabelled_input_drops_only_texts_without_letters(spark):
    filtered_df = STAGES["language_id"](
        spark, documents(spark, [(1, "word"), (2, "42"), (3, None)]), ""
    )
    assert collect_rows(filtered_df.select("doc_id", "lang")) == [(1, "und")]


def test_cli_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert (
        sequences_df.columns == ["sequence_id", "ids", "doc_ids", "offsets"]
        and sequences_df.isEmpty()
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
