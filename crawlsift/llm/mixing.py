"""Mixes sources according to target weights and distributes the result across shuffled shards.

Each source's documents are arranged in a random order, which is repeated or truncated to reach the source's target.
This stream is split into fixed-size blocks of words, and each document belongs to the block in which it starts. The
splitting tree allocates these exact block quotas to shards, and each shard is shuffled independently. Planning moves
only ids and sizes.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.llm import splitting_tree
from crawlsift.llm.batches import Batches, map_batches, create_literal_df
from crawlsift.llm.documents import (
    ROW_KEY,
    SPACE,
    WORD,
    to_keyed_rows,
    row_key,
    text_or_empty,
    word_count,
)
from crawlsift.llm.groups import collect_groups, join_group_aggregates
from crawlsift.operators.skew import get_shuffle_partitions

Source = str | None
Weights = Mapping[Source, float]

# The list of sources and their quotas is sent to every task, so a column with more distinct values is rejected.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a data mix.

    `inventory` has one row per document: `doc_id`, `source`, `size`, `source_size` and the source's `target`.
    `placements` has one row per occurrence of a document: its `epoch`, sampled `words`, `shard` and `position`.
    """

    docs: DataFrame
    inventory: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return the inventory with each document's `shards` and its total words `taken` across all epochs."""
        doc_usage = self.placements.groupBy(*ROW_KEY).agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        defaults = {
            "taken": F.coalesce("taken", F.lit(0)),
            "shards": F.coalesce("shards", F.array()),
        }
        return (
            join_group_aggregates(self.inventory, doc_usage, ROW_KEY, "left")
            .withColumns(defaults)
            .drop(*ROW_KEY)
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus clustered by shard: one row per occurrence, with `epoch`, `shard` and `position`."""
        placement_cols = ["epoch", "shard", "position"]
        text = F.col("row.text")
        sampled_text = F.when(
            F.col("words") < F.col("size"), _first_words(text, F.col("words"))
        ).otherwise(text)
        return (
            to_keyed_rows(self.docs.drop(*placement_cols), "source")
            .join(self.placements, ROW_KEY)
            .select(
                F.col("row").withField("text", sampled_text).alias("row"),
                *placement_cols,
            )
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "position")
            .select("row.*", *placement_cols)
        )


def _first_words(text: Column, count: Column) -> Column:
    spaced_words = F.regexp_extract_all(text, F.lit(rf"\G{SPACE}*+{WORD}"), 0)
    return F.array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, scale: float, max_epochs: float
) -> dict:
    """Allocate a budget of `scale` times the total size across sources by weight.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the other sources.
    """
    shares = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if min([scale, max_epochs, *shares.values()]) < 0:
        raise ValueError("Weights, scale and max_epochs must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(scale) * sum(sizes.values())
    remaining_weight = sum(shares.values())
    for source in sorted(
        filter(shares.get, sizes), key=lambda source: sizes[source] / shares[source]
    ):
        target = min(
            remaining_words * shares[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def _assign_source_offsets(inventory: DataFrame, seed: int, work_dir: str) -> DataFrame:
    """Return each distinct row with its number of `copies` and its starting word `offset` within its source.

    Rows are ordered by a hash, whose leading bits partition each source into stripes. Cumulative sums are computed
    within each stripe and over the stripe totals, so a large source is spread across all tasks.
    """
    stripe_bits = (4 * get_shuffle_partitions(inventory.sparkSession)).bit_length()
    distinct = (
        inventory.filter(F.col("size") > 0)
        .groupBy(*ROW_KEY, "number", "size", "source_size", "quota")
        .agg(F.count("*").alias("copies"), F.sum("size").alias("length"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "row_hash"))
        .withColumn("stripe", F.shiftright("lot", 64 - stripe_bits))
    )
    distinct = storage.materialize(distinct, "distinct", work_dir)

    def sum_preceding_lengths(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("length").over(window) - F.col("length")

    stripe_key = ["number", "stripe"]
    stripe_totals = distinct.groupBy(*stripe_key).agg(F.sum("length").alias("length"))
    stripes = stripe_totals.select(
        *stripe_key,
        sum_preceding_lengths(["number"], ["stripe"]).alias("stripe_offset"),
    )
    offset = F.col("stripe_offset") + sum_preceding_lengths(
        stripe_key, ["lot", *ROW_KEY]
    )
    return distinct.join(stripes, stripe_key).withColumn("offset", offset)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the `shard` assigned to each `block` of each source `number`."""
    shard_count = math.ceil(quotas.sum() / shard_blocks)

    def draw_blocks(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources, blocks = splitting_tree.draw_blocks(
                    quotas, shard, shard_count, seed
                )
                yield [sources, blocks, np.full(len(blocks), shard)]

    blocks = map_batches(
        spark.range(shard_count), draw_blocks, "number long, block long, shard long"
    )
    # Spark underestimates the blocks as one row per shard, and would broadcast them without this hint.
    return blocks.hint("shuffle_hash")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    scale: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the corpus's word count, using each document at most `ceil(max_epochs)` times.

    `weights` maps each `source` to its weight, or is a callable that builds this mapping from the sorted list of
    sources. Null is a valid source and sorts last; sources without a weight are excluded. Each source meets its word
    target exactly, which may truncate one of its documents. `block_words` is increased if the mix would otherwise
    reach a billion blocks.

    The plan is deterministic for the given rows and seed, regardless of row order or partitioning. Null, empty and
    blank texts have size 0 and are never sampled. Duplicate rows (same id, source and text) all count and are placed
    together; if they are the ones truncated, the source misses its target by less than one word per copy.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        *row_key("source"),
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    doc_sizes = storage.materialize(doc_sizes, "sizes")
    sizes = collect_groups(doc_sizes, "source", F.sum("size"), MAX_SOURCES)
    targets = compute_source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, scale, max_epochs
    )
    quotas = [round(target) for target in targets.values()]
    sources = create_literal_df(
        spark,
        zip(range(len(sizes)), sizes, sizes.values(), targets.values(), quotas),
        "number long, source string, source_size long, target double, quota long",
    )
    inventory = join_group_aggregates(doc_sizes, F.broadcast(sources), ["source"])

    block_words = max(
        block_words, math.ceil(sum(quotas) / (splitting_tree.MAX_BLOCKS - MAX_SOURCES))
    )
    blocks = _assign_blocks_to_shards(
        spark, -(-np.array(quotas, np.int64) // block_words), shard_blocks, seed
    )
    window = Window.partitionBy("shard").orderBy(F.xxhash64("lot", "epoch"), *ROW_KEY)
    with storage.temporary_folder(spark, "mixing") as work_dir:
        placements = (
            _assign_source_offsets(inventory, seed, work_dir)
            .withColumn(
                "epoch",
                F.explode(F.sequence(F.lit(0), F.expr("quota div source_size"))),
            )
            .withColumn(
                "start", F.col("epoch") * F.col("source_size") + F.col("offset")
            )
            .withColumn("words", F.least("size", F.expr("(quota - start) div copies")))
            .filter(F.col("words") > 0)
            .withColumn("block", F.expr(f"start div {block_words}"))
            .join(blocks, ["number", "block"])
            .select(
                *ROW_KEY,
                "size",
                "epoch",
                "words",
                "shard",
                (F.row_number().over(window) - 1).alias("position"),
            )
        )
        return MixPlan(
            docs,
            inventory.drop("number", "quota"),
            storage.materialize(placements, "placements"),
        )
