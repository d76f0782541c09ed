"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of edges never grows, and the number of steps is polylogarithmic even for long chains. No step collects a
node's adjacency list, so components can be arbitrarily large.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.llm.groups import join_group_aggregates, with_group_values


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return join_group_aggregates(edges, min_neighbours_df, ["low"], "left").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    is_changed = F.col("low") != F.col("smallest")
    return with_group_values(edges, ["high"], F.min("low").alias("smallest")).select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        is_changed.alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its component. Edges must have `high` > `low`."""
    with storage.temporary_folder(edges.sparkSession, "components") as temp_folder:
        steps, stable_steps = itertools.cycle([_small_star, _large_star]), 0
        while stable_steps < 2:
            updated_df = (
                next(steps)(edges.select("high", "low"))
                .groupBy("high", "low")
                .agg(F.max("moved").alias("moved"))
            )
            edges, num_changed = storage.materialize_and_count(
                updated_df, "edges", F.col("moved"), within=temp_folder
            )
            stable_steps = 0 if num_changed else stable_steps + 1
        return storage.materialize(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root")),
            "roots",
        )
