"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard fills slots in a lookup table in the order of its own permutation. Slot counts differ by at most one, and
adding or removing a shard moves few rows between the other shards. The table depends only on the shard names. Rows
are assigned with Spark expressions and a broadcast join, without a shuffle.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The table is broadcast. At this size it uses at most a few hundred MB and balances 20,000 shards to within 1%.
MAX_TABLE_SIZE = 1 << 21


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def _iter_slot_preferences(shard: str, table_size: int) -> Iterator[int]:
    """Iterate over all slots in a shard's preference order. The size is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def fill_table(shards: Sequence[str], table_size: int) -> list[int]:
    """Return the index in `shards` of each slot's owner.

    Slots are assigned round-robin in shard name order, with each shard taking its next preferred free slot.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Name at least one shard, and each only once")
    if not max(len(shards), 2) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"table_size must be between the number of shards and {MAX_TABLE_SIZE}"
        )
    if any(
        table_size % divisor == 0 for divisor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError("table_size must be a prime")

    owners: dict[int, int] = {}
    preferences = [_iter_slot_preferences(shard, table_size) for shard in shards]
    round_robin = itertools.cycle(sorted(range(len(shards)), key=shards.__getitem__))
    for shard in itertools.islice(round_robin, table_size):
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
    return [owners[slot] for slot in range(table_size)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], table_size: int
) -> DataFrame:
    """Build the `slot`-to-`shard` lookup table. The query plan embeds it as one literal rather than one per slot."""
    owners = F.from_json(F.lit(str(fill_table(shards, table_size))), "array<int>")
    slots = spark.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "owner")
    )
    return slots.select("slot", F.lit(list(shards))[F.col("owner")].alias("shard"))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: Sequence[str] = ("doc_id",),
    table_size: int = 65_537,
) -> DataFrame:
    """Add the `slot` that each row's `key` hashes to and the `shard` that owns that slot.

    Keep `table_size` fixed when shards change, and use 100 times the shard count for balance within 1%. Rows with
    equal keys go to the same shard, with null treated as a regular value. Only the key columns are read.
    """
    lookup = build_lookup_table(df.sparkSession, shards, table_size)
    slot = F.pmod(F.xxhash64(*key), F.lit(table_size)).cast("int")
    with_slots = df.withColumn("slot", slot).drop("shard")
    return with_slots.join(
        F.broadcast(lookup), with_slots["slot"] == lookup["slot"], "left"
    ).drop(lookup["slot"])


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `assign_shards` to a new Parquet table partitioned by shard, and return that table.

    The only shuffle is a rebalance, so an oversized shard is split across multiple write tasks.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
