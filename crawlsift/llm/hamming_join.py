"""Hamming-distance self-join: bucket fingerprints by their Golay keys, then verify each candidate pair.

Candidate pairs never leave a task, which emits only a spanning forest of its matches. The output for a dense cluster
is therefore linear in the cluster's size.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.llm import golay
from crawlsift.llm.arrays import find_runs
from crawlsift.llm.batches import Batches, rebatch_by_key, map_batches
from crawlsift.llm.groups import with_group_values
from crawlsift.operators.skew import get_shuffle_partitions

_KEYS_PER_TASK = 4_000_000


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair of nodes (union-find). `roots` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return (high, low) edges spanning the components formed by pairs within `max_distance` in a run of equal keys."""
    _, sizes = find_runs(keys)
    has_candidates = np.repeat(sizes > 1, sizes)
    keys = keys[has_candidates]
    fingerprints = fingerprints[has_candidates]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    starts, sizes = find_runs(keys)
    bucket_ends = np.repeat(starts + sizes, sizes)

    roots = np.arange(len(distinct))
    rows = np.arange(len(keys))
    for step in range(1, sizes.max(initial=0)):
        rows = rows[rows + step < bucket_ends[rows]]
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + step]).view(np.uint64)
        matched_rows = rows[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_sets(roots, nodes[matched_rows], nodes[matched_rows + step])
    has_parent = roots != np.arange(len(distinct))
    return [distinct[has_parent], distinct[roots[has_parent]]]


def _generate_sorted_keys(fingerprints: DataFrame, count: int) -> DataFrame:
    """Generate all (key, fingerprint) rows, sorted by key.

    Range partitioning on both columns keeps the tasks balanced even when a key is skewed.
    """

    def generate_keys(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield golay.fuzzy_keys(batch["fingerprint"].to_numpy())

    tasks = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        math.ceil(count * golay.MEAN_KEYS / _KEYS_PER_TASK),
    )
    keyed = map_batches(
        fingerprints.repartition(tasks, "fingerprint"),
        generate_keys,
        "key long, fingerprint long",
    )
    return keyed.repartitionByRange(tasks, "key", "fingerprint").sortWithinPartitions(
        "key"
    )


def _join_small_buckets(
    keyed: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return (high, low) edges for small buckets within one partition, and (key, fingerprint) rows for deferred ones.

    A bucket is deferred if it exceeds `block_rows`, or if it is the first or last in its partition and so may cross
    a partition boundary.
    """

    def null_columns(like: np.ndarray) -> list[np.ndarray]:
        return [np.ma.masked_all(len(like), np.int64)] * 2

    def join_buckets(batches: Batches) -> Iterator[list]:
        keys = fingerprints = deferred = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            fingerprints = np.concatenate(
                [fingerprints, batch["fingerprint"].to_numpy()]
            )
            starts, sizes = find_runs(keys)
            deferred = np.concatenate(
                [
                    deferred[-1:] if len(deferred) else keys[:1],
                    keys[starts[sizes > block_rows]],
                ]
            )
            is_deferred = np.isin(keys, deferred)
            is_incomplete = ~is_deferred & (keys == keys[-1])
            is_ready = ~is_deferred & ~is_incomplete
            high, low = _find_spanning_edges(
                keys[is_ready], fingerprints[is_ready], max_distance
            )
            yield [high, low, *null_columns(high)]
            yield [
                *null_columns(keys[is_deferred]),
                keys[is_deferred],
                fingerprints[is_deferred],
            ]
            keys = keys[is_incomplete]
            fingerprints = fingerprints[is_incomplete]
        yield [*null_columns(keys), keys, fingerprints]

    return map_batches(
        keyed, join_buckets, "high long, low long, key long, fingerprint long"
    )


def _join_in_blocks(keyed: DataFrame, max_distance: int, block_rows: int) -> DataFrame:
    """Find edges in buckets of any size by hashing each bucket into blocks and joining each block pair as a `cell`."""

    def join_cells(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "cell"):
            yield _find_spanning_edges(
                batch["cell"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
            )

    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = (
        with_group_values(
            keyed, ["key"], F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(
                "key", F.least(block, "other"), F.greatest(block, "other")
            ).alias("cell"),
            "fingerprint",
        )
    )
    return map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        join_cells,
        "high long, low long",
    )


def link_fingerprints(
    rows: DataFrame, max_distance: int, block_rows: int, work_dir: str
) -> DataFrame:
    """Return (high, low) edges between `fingerprint` values.

    The edges form the same connected components as the set of all pairs within `max_distance`. Intermediate tables
    and the result are materialized in `work_dir`.
    """
    distinct, count = storage.materialize_and_count(
        rows.select("fingerprint").distinct(), "distinct", within=work_dir
    )
    joined = _join_small_buckets(
        _generate_sorted_keys(distinct, count), max_distance, block_rows
    )
    joined = storage.materialize(joined, "buckets", work_dir)
    edges = joined.filter(F.col("key").isNull()).select("high", "low")
    deferred = joined.filter(F.col("key").isNotNull()).select("key", "fingerprint")
    edges = edges.union(_join_in_blocks(deferred, max_distance, block_rows))
    return storage.materialize(edges.distinct(), "links", work_dir)
