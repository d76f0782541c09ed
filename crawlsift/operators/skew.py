"""Operators for skewed data, where one hot key holds a large share of all rows.

Rows for a frequently crawled home page or a repeatedly delivered record must not all end up in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.operators.sieves import prefilter_by_keys

# Keys above this row count are salted, with several salts per `HOT_KEY_ROWS` rows since salts often share a partition.
HOT_KEY_ROWS = 10_000
_SALTS_PER_SHARE = 16
# Limit on the broadcast list of salted keys. Any key past the limit holds under 1 / `_MAX_SALTED_KEYS` of all rows.
_MAX_SALTED_KEYS = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    values = F.struct(*(name for name in df.columns if name not in key))
    last_per_key = df.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last")
    )
    return last_per_key.select(
        *(name if name in key else f"_last.{name}" for name in df.columns)
    )


def salted_left_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Left-join `df` to a `table` that has one row per key, salting hot keys to distribute them across tasks.

    The table is prefiltered so that few non-matching rows are shuffled. Rows with a hot key are salted by a hash
    of their `spread_by` columns, and only hot keys have their table row replicated for each salt. The keys of
    `df` are scanned more than once, and counted unless `row_count` is provided.
    """
    row_count = df.count() if row_count is None else row_count
    table = prefilter_by_keys(table, df, key, row_count)
    if row_count <= HOT_KEY_ROWS:
        return df.join(table, list(key), "left")

    key_hash = F.xxhash64(*key)
    hot_keys = (
        df.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS)
        .orderBy(F.desc("count"), "_hash")
        .limit(_MAX_SALTED_KEYS)
        .select(
            "_hash",
            F.ceil(F.col("count") / HOT_KEY_ROWS * _SALTS_PER_SHARE).alias("_salts"),
        )
    )
    num_salts = F.least(
        F.coalesce("_salts", F.lit(1)),
        F.lit(4 * get_shuffle_partitions(df.sparkSession)),
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.withColumn("_hash", key_hash)
            .join(F.broadcast(hot_keys), "_hash", "left")
            .drop("_hash")
        )

    salted = (
        with_salt_count(df)
        .withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts) + 1)
        .drop("_salts")
    )
    replicated = (
        with_salt_count(table)
        .withColumn("_salt", F.explode(F.sequence(F.lit(1), num_salts)))
        .drop("_salts")
    )
    return salted.join(replicated, [*key, "_salt"], "left").drop("_salt")


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` into similarly sized slices by a unique `order_by`, and add the partition id as `slice`.

    This bounds a window over (slice, key) for any key. Keys that span slices are completed from the slice boundary
    values, which take a few rows per shuffle partition. Range boundaries come from sampling, so the result is
    materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return storage.materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )
