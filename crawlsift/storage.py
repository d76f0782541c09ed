"""Utilities for the cluster's shared storage: output path checks and scratch space for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlsift import hadoop, settings

SCRATCH_SETTING = "spark.checkpoint.dir"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with its scheme and authority, as Spark would resolve it."""
    file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any path already exists. Jobs call this to fail fast before processing their input."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"The output folder {path} already exists")


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raises FileExistsError if the path already exists."""
    file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} already exists")


@cache
def _app_scratch_folder(context: SparkContext, shared: str | None) -> str:
    """Create the application's root scratch folder, which is deleted when its JVM exits."""
    folder = (
        _new_path(shared, "crawlsift")
        if shared
        else f"file:{tempfile.mkdtemp(prefix='crawlsift-')}"
    )
    file_system, hadoop_path = hadoop.get_filesystem_and_path(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path, good until the application ends, below the shared folder named in `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder, since the machines of a cluster
    cannot see each other's disks.
    """
    context = spark.sparkContext
    shared = spark.conf.get(SCRATCH_SETTING, None) or context.getCheckpointDir()
    if not shared and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    return _new_path(_app_scratch_folder(context, shared), label)


def _new_path(parent: str, label: str) -> str:
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = hadoop.get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str, within: str | None = None) -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    This truncates the lineage, so the result is computed only once and survives executor loss. It remains valid for
    the lifetime of the `temporary_folder` passed as `within`, or otherwise until the application ends.
    """
    spark = df.sparkSession
    folder = _new_path(within, label) if within else scratch_folder(spark, label)
    with settings.defaults(spark, settings.INTERMEDIATE_STEP_SETTINGS):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame,
    label: str,
    condition: Column | None = None,
    within: str | None = None,
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the number of rows matching `condition`, counted during the write."""
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    materialized = materialize(
        df.observe(observation, count.alias("rows")), label, within
    )
    return materialized, observation.get["rows"]
