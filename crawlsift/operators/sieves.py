"""Prefilters that use size-bounded broadcasts to drop non-matching rows before a shuffle."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsift import storage
from crawlsift.functions.base import total
from crawlsift.schemas import require_schema

# Hashed keys take 8 bytes each, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum total size when broadcasting full rows, including per-row hash table overhead.
MAX_BROADCAST_BYTES = 128 << 20
_HASH_ENTRY_BYTES = 64

# Each Bloom filter block is a Spark bitmap of 2**15 bits. A key sets three bits in one block.
_BLOCK_BITS = 1 << 15
# Maximum Bloom filter bits per key. With fewer than two, most rows would pass as false positives.
_BITS_PER_KEY = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits within `MAX_BROADCAST_BYTES`, using its measured size rather than an estimate."""
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in df.columns
    )
    return (
        df.agg(total(sum(lengths, F.lit(_HASH_ENTRY_BYTES)))).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def _apply_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame, num_blocks: int
) -> DataFrame:
    """Keep rows whose `key_hash` may be in `hashes`. Only `num_blocks` bitmaps are broadcast."""

    def get_block_index(hash_value: Column) -> Column:
        return F.pmod(F.shiftright(hash_value, 45), F.lit(num_blocks))

    def get_bit_positions(hash_value: Column) -> list[Column]:
        return [
            F.pmod(F.shiftright(hash_value, shift), F.lit(_BLOCK_BITS))
            for shift in (0, 15, 30)
        ]

    def is_bit_set(bit: Column) -> Column:
        byte = F.conv(
            F.hex(F.substr("_bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
        ).cast("int")
        return F.getbit(byte, bit % 8) == 1

    bitmaps = (
        hashes.distinct()
        .withColumn("_block", get_block_index(F.col("_wanted")))
        .repartition("_block")
        .select(
            "_block",
            F.explode(F.array(get_bit_positions(F.col("_wanted")))).alias("_bit"),
        )
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    may_match = reduce(
        and_,
        map(is_bit_set, get_bit_positions(key_hash)),
        get_block_index(key_hash) == F.col("_block"),
    )
    return df.join(F.broadcast(bitmaps), may_match, "left_semi")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df` on the map side, before an exact join shuffles them.

    `keys_df` is counted unless `key_count` gives an upper bound. Small key sets are broadcast as hashes, larger ones
    as a Bloom filter of at most `MAX_BROADCAST_BYTES`. Beyond several hundred million keys, no rows are dropped.
    """
    # Equal values of different types hash differently, which would silently drop rows.
    require_schema(keys_df, StructType([df.schema[name] for name in key]))
    count = keys_df.count() if key_count is None else key_count
    key_hash = F.xxhash64(*key)
    hashes = keys_df.select(key_hash.alias("_wanted"))
    if count <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(hashes), key_hash == F.col("_wanted"), "left_semi")
    num_bits = min(count * _BITS_PER_KEY, 8 * MAX_BROADCAST_BYTES)
    return (
        _apply_bloom_filter(df, key_hash, hashes, math.ceil(num_bits / _BLOCK_BITS))
        if num_bits >= 2 * count
        else df
    )


def prefilter_for_parsing(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Apply `prefilter_by_keys`, plus a semi join for large key sets: a shuffle is cheaper than parsing false positives.

    Adaptive query execution splits the skewed partitions of that shuffle. Callers must still apply an exact join.
    """
    count = keys_df.count() if key_count is None else key_count
    if count <= MAX_BROADCAST_KEYS:
        return prefilter_by_keys(df, keys_df, key, count)
    distinct_keys, count = storage.materialize_and_count(
        keys_df.select(*key).distinct(), "wanted-keys"
    )
    prefiltered = prefilter_by_keys(df, distinct_keys, key, count)
    return (
        prefiltered
        if count <= MAX_BROADCAST_KEYS
        else prefiltered.join(distinct_keys, list(key), "left_semi")
    )
