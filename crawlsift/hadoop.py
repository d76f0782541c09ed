"""Wrappers for public Hadoop and Spark APIs that PySpark does not expose. All direct JVM access is in this module."""

import re

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`, using the session's configuration so its credentials apply."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's Text keys and values as two string columns, using Scala's `sequenceFile[String, String]`."""
    sc = spark._jsc.sc()
    string_tag = (
        _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING().clsTag()
    )
    from_text = _get_java_class(
        spark, "org.apache.spark.WritableConverter"
    ).stringWritableConverterFn()
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    pair_rdd = sc.sequenceFile(
        escaped_path,
        sc.defaultMinPartitions(),
        string_tag,
        string_tag,
        from_text,
        from_text,
    )
    return DataFrame(
        spark._jsparkSession.createDataset(
            pair_rdd, _string_pair_encoder(spark)
        ).toDF(),
        spark,
    )


def write_sequence_files(pairs_df: DataFrame, folder: str) -> None:
    """Write two string columns to a new folder as Text keys and values, using Scala's `saveAsSequenceFile`.

    The PySpark equivalent pickles every row to a Python worker and back, which costs more than the write itself.
    """
    spark = pairs_df.sparkSession
    string_tag = (
        _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING().clsTag()
    )
    to_text = _get_java_class(
        spark, "org.apache.spark.WritableFactory"
    ).stringWritableFactory()
    pair_rdd = getattr(pairs_df._jdf, "as")(_string_pair_encoder(spark)).rdd()
    as_writer = _get_java_class(
        spark, "org.apache.spark.rdd.RDD"
    ).rddToSequenceFileRDDFunctions
    as_writer(pair_rdd, string_tag, string_tag, to_text, to_text).saveAsSequenceFile(
        folder, _get_java_class(spark, "scala.Option").empty()
    )


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _string_pair_encoder(spark: SparkSession) -> JavaObject:
    encoders = _get_java_class(spark, "org.apache.spark.sql.Encoders")
    return encoders.tuple(encoders.STRING(), encoders.STRING())
