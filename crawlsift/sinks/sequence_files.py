"""Writers for SequenceFiles with Text keys and values, for tools that read Hadoop formats."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift import hadoop, storage
from crawlsift.functions.routing import KINDS


def write_pairs(pairs: DataFrame, folder: str) -> None:
    """Write `id` and `value` to a new folder. Hadoop Text cannot be null, so a null value is written as ''."""
    hadoop.write_sequence_files(
        pairs.select("id", F.coalesce("value", F.lit(""))), folder
    )


def kind_folders(folder: str) -> list[str]:
    return [f"{folder}/{kind}" for kind in KINDS]


def write_routed_pairs(pairs: DataFrame, folder: str) -> None:
    """Write `id` and `value` to the html, plaintext or others subfolder of `folder`, according to `kind`.

    Nothing is written if any of the three already exists. The writes run concurrently and each evaluates `pairs`, so
    materialize it first if it is expensive to compute.
    """
    spark = pairs.sparkSession
    storage.require_absent(spark, *kind_folders(folder))

    def write_kind(kind: str, output_folder: str) -> None:
        write_pairs(pairs.filter(F.col("kind") == kind), output_folder)

    with ThreadPoolExecutor(len(KINDS)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(write_kind), kind, output_folder
            )
            for kind, output_folder in zip(KINDS, kind_folders(folder))
        ]
    for future in futures:
        future.result()
