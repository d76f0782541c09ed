"""Assign blocks from multiple sources to shards as a global random shuffle would, without enumerating all blocks.

Shards are the leaves of a binary tree. Each node splits its per-source block counts between its children with one
multivariate hypergeometric draw, seeded by the node. Any task can therefore compute a shard's allocation by
traversing the tree from the root.
"""

import numpy as np

from crawlsift.llm.arrays import lengths_to_parent_indices, expand_ranges, mix64

# NumPy's hypergeometric sampler requires a population of less than one billion.
MAX_BLOCKS = 10**9 - 1
_FEISTEL_ROUNDS = 4


def compute_shard_allocation(
    quotas: np.ndarray, shard: int, shard_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards and to this shard."""
    total = int(quotas.sum())
    offsets, counts = np.zeros_like(quotas), quotas
    low, high = 0, shard_count
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shard_count - total * low // shard_count
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) selected by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    active_idx = np.arange(len(permuted))
    while len(active_idx):
        bits = half_bits[active_idx]
        mask = (1 << bits) - 1
        left = permuted[active_idx] >> bits
        right = permuted[active_idx] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64(right ^ keys[active_idx], round_idx) & mask,
            )
        permuted[active_idx] = left << bits | right
        active_idx = active_idx[permuted[active_idx] >= sizes[active_idx]]
    return permuted.astype(np.int64)


def draw_blocks(
    quotas: np.ndarray, shard: int, shard_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's source and block indices. Shards get disjoint ranges of each source's permuted blocks."""
    offsets, counts = compute_shard_allocation(quotas, shard, shard_count, seed)
    sources = lengths_to_parent_indices(counts)
    return sources, permute(
        expand_ranges(offsets, counts),
        quotas[sources],
        mix64(sources.astype(np.uint64), seed),
    )
