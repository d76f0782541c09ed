"""Resolve archived redirect chains to their final URLs."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import column_function
from crawlsift.functions.urls import capture_time, is_valid_url, record_id, site_host
from crawlsift.operators.history import CAPTURE_ORDER
from crawlsift.operators.skew import keep_last, salted_left_join
from crawlsift.schemas import RECORD_KEY

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
RESOLVED = "resolved"
MISSING = "missing"
LOOP = "loop"

# Number of Arrow batches a task combines when following redirects: half a million URLs by default.
_BATCHES_PER_CHUNK = 50


@column_function
def redirect_target(address: Column, http_status: Column, location: Column) -> Column:
    """Return a response's redirect URL, or null. A location with a single leading '/' resolves against the origin."""
    origin = F.regexp_extract(address, r"(?s)\A.*?://[^/?#]*|\A.*", 0)
    is_root_relative = location.startswith("/") & ~location.startswith("//")
    target = F.when(is_root_relative, F.concat(origin, location)).otherwise(location)
    return F.when(http_status.isin(*REDIRECT_STATUSES) & (location != ""), target)


def _init_chains(records: DataFrame) -> DataFrame:
    """Initialize a redirect chain for each URL from its latest response. `outcome` is null while a chain is pending.

    A URL that does not redirect resolves to itself. One that redirects starts with one hop, to `final_uri`. Hop counts
    are floating point because a chain in a loop may double in length until an integer would overflow.
    """
    responses = records.where(
        (F.col("warc_type") == "response") & F.col("http_status").isNotNull()
    ).select(
        "target_uri",
        capture_time("warc_date").alias("captured_at"),
        *RECORD_KEY,
        "warc_date",
        redirect_target("target_uri", "http_status", "http_location").alias("next_uri"),
    )
    valid_responses = responses.where(
        F.col("captured_at").isNotNull() & is_valid_url("target_uri")
    )
    has_content = F.col("next_uri").isNull()
    return keep_last(valid_responses, ["target_uri"], CAPTURE_ORDER).select(
        "target_uri",
        F.when(has_content, RESOLVED).alias("outcome"),
        F.coalesce("next_uri", "target_uri").alias("final_uri"),
        F.when(has_content, 0.0).otherwise(1.0).alias("hops"),
        F.when(has_content, record_id("target_uri", "warc_date")).alias("final_id"),
    )


def _follow_local_redirects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Advance pending chains within each chunk by pointer jumping, and mark those that never exit it as loops."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        chains = pd.concat(chunk, ignore_index=True)
        next_idx = pd.Index(chains["target_uri"]).get_indexer(chains["final_uri"])
        uris = chains["final_uri"].to_numpy(copy=True)
        hops = chains["hops"].to_numpy(copy=True)
        for _ in range(len(chains).bit_length()):
            active = np.flatnonzero(next_idx >= 0)
            targets = next_idx[active]
            uris[active], hops[active], next_idx[active] = (
                uris[targets],
                hops[active] + hops[targets],
                next_idx[targets],
            )
        yield chains.assign(
            outcome=np.where(next_idx >= 0, LOOP, None), final_uri=uris, hops=hops
        )


def _extend_chains(
    pending: DataFrame, pending_count: int, chains: DataFrame, temp_dir: str
) -> DataFrame:
    """Extend each pending chain with the chain starting at its `final_uri`, so lengths grow by repeated doubling.

    Most redirects stay on the same site, so chains are first partitioned by site and followed without a join.
    Spark splits a site that is too large for one task.
    """
    by_site = (
        pending.withColumn("site", site_host("target_uri"))
        .hint("rebalance", "site")
        .drop("site")
    )
    advanced = storage.materialize(
        by_site.mapInPandas(_follow_local_redirects, chains.schema), "walks", temp_dir
    )
    successors = chains.select(
        F.col("target_uri").alias("final_uri"),
        F.struct(*chains.columns[1:]).alias("ahead"),
    )
    return salted_left_join(
        advanced, successors, ["final_uri"], ["target_uri"], pending_count
    ).select(
        "target_uri",
        F.coalesce("outcome", F.nvl2("ahead", "ahead.outcome", F.lit(MISSING))).alias(
            "outcome"
        ),
        F.coalesce("ahead.final_uri", "final_uri").alias("final_uri"),
        (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
        "ahead.final_id",
    )


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Resolve the final destination of each URL whose latest response is a redirect, with no hop limit.

    `outcome` is 'resolved' if the chain ends at a non-redirect response, identified by `final_id`; 'missing' if it
    ends at a URL that was never captured; or 'loop'. `final_uri` and `hops` are null for loops.

    A chain of n hops takes at most about log2(n) joins. If a join completes no chain, all remaining chains are loops:
    on any terminating path, the pending chain closest to the end would have completed.
    """
    is_pending = F.col("outcome").isNull()
    chains, pending_count = storage.materialize_and_count(
        _init_chains(records), "walks", is_pending
    )
    completed: list[DataFrame] = []
    previous_pending_count = None
    while pending_count not in (0, previous_pending_count):
        with storage.temporary_folder(records.sparkSession, "redirects") as temp_dir:
            extended = _extend_chains(
                chains.where(is_pending),
                pending_count,
                reduce(DataFrame.union, completed, chains),
                temp_dir,
            )
            completed.append(chains.where(~is_pending))
            previous_pending_count = pending_count
            chains, pending_count = storage.materialize_and_count(
                extended, "walks", is_pending
            )
    is_acyclic = F.col("outcome") != LOOP
    return (
        reduce(DataFrame.union, completed, chains)
        .where(F.col("hops") > 0)
        .fillna(LOOP, ["outcome"])
        .withColumn("final_uri", F.when(is_acyclic, F.col("final_uri")))
        .withColumn("hops", F.when(is_acyclic, F.col("hops")).cast("int"))
    )
