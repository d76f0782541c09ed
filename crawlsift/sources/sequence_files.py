"""Read SequenceFiles with Text keys and Text values, as written by `sinks.sequence_files`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import hadoop
from crawlsift.functions.routing import KINDS


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the key-value pairs in one folder as `id` and `value`."""
    return hadoop.read_sequence_files(spark, folder).toDF("id", "value")


def read_routed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the key-value pairs in the html, plaintext and others subfolders of `folder` as `kind`, `id` and `value`."""
    pairs_by_kind = (
        read_pairs(spark, f"{folder}/{kind}").select(F.lit(kind).alias("kind"), "*")
        for kind in KINDS
    )
    return reduce(DataFrame.union, pairs_by_kind)
