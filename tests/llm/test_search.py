import numpy as np
import pyarrow as pa
import pytest

from crawlsift.llm import search
from crawlsift.llm.search import quantize, top_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


def random_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], (900, 1), p=[0.003, 0.997])
    return {
        "uneven": rng.normal(size=(900, 12))
        * np.geomspace(300, 3, 12)
        * rng.lognormal(size=(900, 1)),
        "ties": rng.integers(-1, 2, (900, 4)),
        "beyond float precision": rng.integers(10**9, 10**9 + 3, (900, 4)) * signs,
    }[kind].astype(np.int64)


@pytest.mark.parametrize(
    "kind, block_components",
    [("uneven", 400), ("ties", 300), ("beyond float precision", 10**6)],
)
def test_search_matches_brute_force(spark, kind, block_components):
    rows = list(enumerate(random_vectors(kind).tolist()))
    queries = rows[::9] + [(-1, [-x for x in rows[0][1]])]
    result_df = top_inner_products(
        *(spark.createDataFrame(data, SCHEMA) for data in (queries, rows)),
        5,
        block_components,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    inner_products = search._inner_products
    matrix = (rng.normal(size=(20_000, 32)) * np.geomspace(1000, 10, 32)).astype(
        np.int64
    )
    table = pa.table(
        {
            "vec_id": range(len(matrix)),
            "vector": matrix.tolist(),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda *args: pair_counts.append(len(args[2])) or inner_products(*args),
    )

    band = search._Band(
        table, search._Basis(np.linalg.svd(matrix.T @ matrix)[0], head_width=8)
    )
    band.search(table[:50].append_column("floor", [[-(2**63)] * 50]).to_batches()[0], 5)
    assert sum(pair_counts) < 0.03 * 50 * len(matrix)


def test_handles_edge_case_rows(spark):
    valid = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [-1.0]),
        (3, []),
        (4, [0.0, 0.0, 9.0]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid + invalid + [(10, [1e9])], "vec_id long, embedding array<float>"
    )
    vectors_df = with_clashing_columns(quantize(embeddings_df, 256))
    expected = [
        (vec_id, [int(x * 256 // 1) for x in vector]) for vec_id, vector in valid
    ]
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 9),
        brute_force_top_k(list(dict(expected).items()), expected, 9),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = top_inner_products(vectors_df, vectors_df, 5)
    assert collect_rows(result_df) == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
