import pytest
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.llm.batches import create_literal_df
from crawlsift.llm.groups import collect_groups, in_groups_having, with_group_values
from tests.support import get_query_plan, collect_rows

NUM_ROWS = 300_000


@pytest.fixture
def skewed(spark, settings):
    """Create a DataFrame where a third of the rows share one key, and scale down the AQE skew thresholds to match."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 24)
    settings("spark.sql.files.minPartitionNum", 12)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    columns = ["xxhash64(id) AS row_hash", "IF(id % 3 = 0, NULL, id DIV 3) AS key"]
    df = spark.range(NUM_ROWS, numPartitions=12).selectExpr(*columns)
    return storage.materialize(df, "skewed")


@pytest.mark.parametrize("operator", [with_group_values, in_groups_having])
def test_skewed_key_is_split_across_partitions(skewed, operator):
    result_df = operator(skewed, ["key"], (F.count("*") > 1).alias("is_repeated"))
    # Spark detects skew by size in bytes, so keep row_hash from being pruned; rows also carry it in the operators.
    counts = [
        row[1]
        for row in result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("row_hash"))
        .collect()
    ]
    assert sum(counts) == NUM_ROWS and max(counts) < 0.1 * NUM_ROWS


def test_collect_groups_sorts_labels_and_enforces_limit(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("b",)], "label string")
    assert list(collect_groups(df, "label", F.count("*"), 3).items()) == [
        ("B", 1),
        ("b", 2),
        (None, 1),
    ]
    with pytest.raises(ValueError, match="more than 2"):
        collect_groups(df, "label", F.count("*"), 2)


@pytest.mark.parametrize("rows", [[], [("å", 2**40, 0.5), (None, 0, None)]])
def test_literal_df_uses_local_table_scan(spark, rows):
    df = create_literal_df(spark, iter(rows), "label string, size long, rate double")
    assert collect_rows(df) == rows and "LocalTableScan" in get_query_plan(df)
