import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from crawlsift.llm import queries
from crawlsift.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

# The insults are made up for the test.
TOXIC_WORDS = ["grobnik", "Grobniks!", "zwumpf", "zwumpfy"]
TRAINING_DOCS = [
    (
        n,
        f"{generate_text(n, 40)} {TOXIC_WORDS[n // 4 % 4] * (n % 4 == 0)} {generate_text(-n, 20)}",
    )
    for n in range(200)
]


def create_labels_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (900, 0),
        (901, 0),
    ]
    return train_toxicity_model(
        with_clashing_columns(documents(spark, TRAINING_DOCS + make_edge_case_rows())),
        create_labels_df(spark, labels),
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    actual = collect_rows(queries.toxicity_scores(spark, str(data_dir)))
    assert len(actual) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    for doc_id, held_out, score, predicted in actual:
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )

    labels_by_id = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (labels_by_id[row[0]], row[3])
        for row in actual
        if row[1] and row[0] in labels_by_id
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_handles_unseen_spellings_and_edge_case_rows(spark, model):
    toxic_rows = [
        (1, f"{generate_text('a', 30)} GROBNIKISH"),
        (None, "zwumpfs"),
        (2, generate_text("b", 110_000) + " zwumpf" * 4000),
    ]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, toxic_rows + make_edge_case_rows())),
        model,
        threshold=0.3,
    )
    assert_same_rows(
        scored_df.selectExpr("doc_id", "predicted", "score between 0 and 1"),
        [(row[0], 1, True) for row in toxic_rows]
        + [(row[0], 0, True) for row in make_edge_case_rows()],
    )


def test_toxicity_threshold_is_inclusive(spark, model):
    docs_df = documents(spark, [(1, "")])
    assert (
        score_toxicity(
            docs_df, model, threshold=score_toxicity(docs_df, model).first().score
        )
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize(
    "marks, predicted",
    [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1), ([(3, 1), (4, 0)], 0)],
)
def test_degenerate_training_data_yields_constant_score(spark, marks, predicted):
    docs_df = documents(spark, [(1, "one text"), (2, "another"), (3, None), (4, "")])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, marks))
    )
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_empty_table(spark, model):
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []
