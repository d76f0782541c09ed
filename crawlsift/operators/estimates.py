"""Approximate statistics for planning an extraction. Each takes a single pass using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.mime import sniff_type
from crawlsift.functions.urls import is_valid_url, site_host
from crawlsift.operators.records import drop_system_records

# The theta sketch is exact up to 2**13 distinct values and has a standard error of 1.1% beyond that.
_THETA_BITS = 13
# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Per-task sketches are pre-aggregated into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def _select_host_urls(records_df: DataFrame) -> DataFrame:
    valid_df = drop_system_records(records_df).filter(is_valid_url("target_uri"))
    return valid_df.select(site_host("target_uri").alias("host"), "target_uri")


def estimate_distinct_urls_per_host(records_df: DataFrame) -> DataFrame:
    """Return the exact record count and approximate distinct URL count for each host."""
    sketch = F.theta_sketch_agg(F.xxhash64("target_uri"), _THETA_BITS)
    return (
        _select_host_urls(records_df)
        .groupBy("host")
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_estimate(sketch).alias("approx_urls"),
        )
    )


def find_frequent_hosts(records_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return estimated counts for every host with over `share` of all records, and for none with under `share / 2`.

    A frequent-items sketch with m counters has an error below 4/m of the row count. The sketch is sized to keep the
    error below a quarter of `share`, and the filter threshold is three quarters of `share`.
    """
    num_counters = round(32 / share)
    num_candidates = round(2 / share)
    partial_df = (
        _select_host_urls(records_df)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("records"),
            F.expr(f"approx_top_k_accumulate(host, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregation would fail on it.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("records").alias("records"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged_df.select(
            "records",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")),
        )
        .filter(F.col("count") >= F.col("records") * (0.75 * share))
        .select(F.col("item").alias("host"), F.col("count").alias("approx_records"))
    )


def estimate_payload_quantiles(
    records_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the exact payload count, maximum size and approximate size percentiles for each sniffed type."""
    payload_size = F.length("payload").cast("bigint")
    quantiles = F.percentile_approx(
        payload_size,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        drop_system_records(records_df)
        .filter(F.col("payload").isNotNull())
        .groupBy(sniff_type("payload").alias("content_type"))
        .agg(
            F.count("*").alias("records"),
            F.max(payload_size).alias("max_bytes"),
            *(
                quantiles[index].alias(f"p{percentile}_bytes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
