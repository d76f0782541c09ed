"""Exact top-k inner product search over integer vectors, pruned by norms and SVD-rotated partial sums.

Vectors are range-partitioned into bands by descending norm. The highest-norm vectors give each query a lower bound on
its k-th score, and the query only searches bands whose norms are large enough to reach it. Within a band, the leading
coordinates in the SVD basis give a partial sum, and Cauchy-Schwarz bounds the remainder (Li et al., 2017). Bounds are
only used for pruning; the remaining candidates are scored with integer arithmetic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.llm.arrays import find_runs
from crawlsift.llm.batches import Batches, flatten_lists, map_batches

# Inner products of vectors up to this norm fit in a signed 64-bit integer.
MAX_NORM = 3e9

_NO_SCORE = np.iinfo(np.int64).min
# Bounds are widened by this fraction of the product of the norms, well above any floating-point rounding error.
_TOLERANCE = 1e-9
# The partial sum covers the leading singular directions that account for this fraction of the total energy.
_HEAD_ENERGY = 0.8
_TILE_QUERIES, _TILE_VECTORS = 1024, 256
_COMPONENTS_PER_CHUNK = 1 << 20
_MATCH_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dim` columns."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


@dataclass(frozen=True)
class _Basis:
    """Right singular vectors as columns, by descending singular value, and the number used in the partial sum."""

    rotation: np.ndarray
    head_width: int

    def split(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors as a matrix, plus summary vectors whose inner products upper-bound the exact ones."""
        exact = _to_padded_matrix(vectors, len(self.rotation))
        rotated = exact @ self.rotation
        residual = np.linalg.norm(rotated[:, self.head_width :], axis=1)
        slack = math.sqrt(_TOLERANCE) * np.linalg.norm(rotated, axis=1)
        return exact, np.column_stack([rotated[:, : self.head_width], residual, slack])


def _fit_basis(vectors: DataFrame, dim: int) -> _Basis:
    """Compute the SVD basis from the Gram matrix, so only `dim` x `dim` values are collected to the driver."""

    def compute_gram_matrix(batches: Batches) -> Iterator[list]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield [np.arange(gram.size), gram.ravel()]

    partial_sums = map_batches(
        vectors.select("vector"), compute_gram_matrix, "cell long, product double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    rotation, energies, _ = np.linalg.svd(sums["product"].to_numpy().reshape(dim, dim))
    return _Basis(
        rotation,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum())) + 1,
    )


def _inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    chunk_count = 1 + len(left_rows) * left.shape[1] // _COMPONENTS_PER_CHUNK
    chunks = zip(
        np.array_split(left_rows, chunk_count), np.array_split(right_rows, chunk_count)
    )
    return np.concatenate([np.einsum("ij,ij->i", left[i], right[j]) for i, j in chunks])


class _Band:
    """A search index over one band of vectors, sorted by descending norm."""

    def __init__(self, vectors: pa.Table, basis: _Basis):
        vectors = vectors.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        self._basis = basis
        self._ids = vectors["vec_id"].to_numpy()
        self._norms = vectors["norm"].to_numpy()
        self._exact, self._summaries = basis.split(vectors["vector"].combine_chunks())

    def search(self, queries: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's top-k matches that score at least its lower bound, `floor`.

        Returns the matches as (query index, vec_id, score) rows, and the updated lower bounds.
        """
        ids, norms, min_scores = (
            queries[name].to_numpy().copy() for name in ("vec_id", "norm", "floor")
        )
        exact, summaries = self._basis.split(queries["vector"])
        top_k = np.empty((0, 3), np.int64)
        for start in range(0, len(self._ids), _TILE_VECTORS):
            active_idx = np.flatnonzero(
                norms * self._norms[start] * (1 + _TOLERANCE) >= min_scores
            )
            if not len(active_idx):
                break
            upper_bounds = (
                summaries[active_idx] @ self._summaries[start : start + _TILE_VECTORS].T
            )
            rows, columns = np.nonzero(upper_bounds >= min_scores[active_idx, None])
            query_idx = active_idx[rows]
            candidate_idx = start + columns
            scores = _inner_products(exact, self._exact, query_idx, candidate_idx)
            is_match = (scores >= min_scores[query_idx]) & (
                ids[query_idx] != self._ids[candidate_idx]
            )

            top_k = np.concatenate(
                [
                    top_k,
                    np.column_stack([query_idx, self._ids[candidate_idx], scores])[
                        is_match
                    ],
                ]
            )
            top_k = top_k[np.lexsort([top_k[:, 1], -top_k[:, 2], top_k[:, 0]])]
            ranks = np.arange(len(top_k)) - np.repeat(*find_runs(top_k[:, 0]))
            kth_matches = top_k[ranks == k - 1]
            min_scores[kth_matches[:, 0]] = kth_matches[:, 2]
            top_k = top_k[ranks < k]
        return top_k, min_scores


def _iter_tiles(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _TILE_QUERIES):
            yield batch[start : start + _TILE_QUERIES]


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct valid rows with their `norm` and occurrence count (`copies`)."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.groupBy(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("vector").cast("array<long>").alias("vector"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("norm", F.sqrt(squared_norm))
        .filter(F.col("vec_id").isNotNull() & (F.col("norm") <= MAX_NORM))
    )


def _count_and_width(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()


def _with_score_lower_bounds(
    queries: DataFrame, bands: DataFrame, basis: _Basis, k: int, seed_rows: int
) -> DataFrame:
    """Add `floor`, a lower bound on each query's k-th score, and `last_band`, the last band that can reach it.

    The bound comes from searching the `seed_rows` highest-norm vectors.
    """
    seed_band = _Band(
        bands.orderBy(F.desc("norm"), "vec_id").limit(seed_rows).toArrow(), basis
    )
    band_stats = (
        bands.groupBy("band").agg(F.max("norm").alias("norm")).toArrow().sort_by("band")
    )
    band_ids = band_stats["band"].to_numpy()
    max_norms = band_stats["norm"].to_numpy()

    def compute_bounds(batches: Batches) -> Iterator[list]:
        for tile in _iter_tiles(batches):
            _, min_scores = seed_band.search(tile, k)
            required_norms = (
                min_scores / np.maximum(tile["norm"].to_numpy(), 1) * (1 - _TOLERANCE)
            )
            band_counts = np.searchsorted(-max_norms, -required_norms, side="right")
            yield [
                tile["vec_id"],
                tile["vector"],
                tile["norm"],
                min_scores,
                band_ids[band_counts - 1],
            ]

    unseeded = queries.select(
        "vec_id", "vector", "norm", F.lit(_NO_SCORE).alias("floor")
    )
    return map_batches(
        unseeded,
        compute_bounds,
        "vec_id long, vector array<long>, norm double, floor long, last_band int",
    )


def _search_bands(
    queries: DataFrame, bands: DataFrame, basis: _Basis, k: int, block_count: int
) -> DataFrame:
    """Return each query's top-k matches per band, up to `last_band`. A task holds one band and one query block."""

    def search_band(query_block: pa.Table, vectors: pa.Table) -> pa.Table:
        band = _Band(vectors, basis)
        matches = [np.empty((0, 4), np.int64)]
        for tile in _iter_tiles(query_block.to_batches()):
            top_k, _ = band.search(tile, k)
            query_keys = [
                tile[name].to_numpy()[top_k[:, 0]] for name in ("vec_id", "query_hash")
            ]
            matches.append(np.column_stack([*query_keys, top_k[:, 1:]]))
        return pa.table(
            list(np.concatenate(matches).T),
            ["query_id", "query_hash", "vec_id", "score"],
        )

    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(block_count)).cast("int")
    probes = queries.withColumns(
        {"query_hash": F.xxhash64("vector"), "block": block_id}
    )
    probes = probes.withColumn("band", F.explode(F.sequence(F.lit(0), "last_band")))
    replicated_bands = bands.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    cogrouped = probes.groupBy("block", "band").cogroup(
        replicated_bands.groupBy("block", "band")
    )
    return cogrouped.applyInArrow(search_band, _MATCH_SCHEMA)


def _merge_top_k(matches: DataFrame, k: int, band_count: int) -> DataFrame:
    """Merge per-band matches into each query's top k.

    A query with ties in every band has k matches from each, so a salted merge runs first to limit skew.
    """

    def keep_top_k(df: DataFrame, *extra_keys: Column) -> DataFrame:
        by_score = Window.partitionBy("query_id", "query_hash", *extra_keys).orderBy(
            F.desc("score"), "vec_id"
        )
        return df.withColumn("rank", F.row_number().over(by_score)).filter(
            F.col("rank") <= k
        )

    salt = F.pmod(F.xxhash64("vec_id"), F.lit(math.isqrt(band_count)))
    return keep_top_k(keep_top_k(matches, salt)).select(
        "query_id", "rank", "vec_id", "score"
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_components: int = 1 << 20
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Either can be arbitrarily large,
    as they are processed in blocks of about `block_components` values. Ties are broken by the smaller id, and a query
    never matches its own id.

    Rows are skipped if the id, the vector or any component is null, or if the norm exceeds `MAX_NORM`. Shorter vectors
    are zero-padded. Queries are deduplicated, while each copy of a duplicate vector gets its own rank.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    with storage.temporary_folder(spark, "search") as work_dir:
        queries = storage.materialize(_distinct_vectors(queries), "queries", work_dir)
        vectors = storage.materialize(_distinct_vectors(vectors), "vectors", work_dir)
        (query_count, query_dim), (vector_count, dim) = _count_and_width(
            queries
        ), _count_and_width(vectors)
        if not query_count or not vector_count:
            return _merge_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k, 1)
        dim = max(dim, query_dim)
        block_rows = math.ceil(block_components / dim)

        bands = (
            vectors.repartitionByRange(
                math.ceil(vector_count / block_rows),
                F.desc("norm"),
                F.xxhash64("vec_id", "vector"),
            )
            .withColumn("band", F.spark_partition_id())
            .withColumn(
                "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
            )
        )
        bands = storage.materialize(
            bands.select("band", "vec_id", "vector", "norm"), "bands", work_dir
        )
        basis = _fit_basis(vectors, dim)
        seeded = storage.materialize(
            _with_score_lower_bounds(queries, bands, basis, k, k + block_rows // 8),
            "floors",
            work_dir,
        )
        band_count = seeded.agg(F.max("last_band")).first()[0] + 1
        candidate_bands = bands.filter(F.col("band") < band_count)
        matches = _search_bands(
            seeded, candidate_bands, basis, k, math.ceil(query_count / block_rows)
        )
        return storage.materialize(_merge_top_k(matches, k, band_count), "matches")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Components that are not finite or would overflow a long become null.
    """

    def to_integer(x):
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return embeddings.select(
        "vec_id", F.transform("embedding", to_integer).alias("vector")
    )
