"""A Parquet table with one row per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsift import storage
from crawlsift.operators.sieves import fits_broadcast
from crawlsift.operators.skew import keep_last
from crawlsift.settings import WIDE_ROW_SETTINGS, defaults
from crawlsift.sinks.commits import CommitLog, Version

_MAX_FOLDERS = 8
# Up to this size, shuffling a folder is cheaper than checking whether a broadcast join could avoid the shuffle.
SMALL_FOLDER_BYTES = 32 << 20


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the changed rows rather than the table size.

    Each upsert appends a data folder. Reads keep the latest row per key, ordered by the `newest_by` columns, with ties
    going to the last write. When there are too many folders, those of similar size are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._schema = schema
        self._key = list(key)
        self._newest_by = list(newest_by)

    def exists(self) -> bool:
        return self._log.current().number > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts do not change the result."""
        return self._combine(self._log.current().folders)

    def keys(self) -> DataFrame:
        """Return the key and `newest_by` columns of every current row, without reading any other column."""
        versions = self._scan(*self._log.current().folders).select(
            *self._key, *self._newest_by
        )
        return (
            keep_last(versions, self._key, self._newest_by)
            if self._newest_by
            else versions.distinct()
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and return its rows as stored.

        Missing columns become null. Readers see the previous version until the write is committed.
        """
        base_version = self._log.current()
        folder = self._write(df)
        version = self._log.commit(base_version, [*base_version.folders, folder])
        if len(version.folders) > _MAX_FOLDERS:
            self._merge_from(self._first_of_like_size(version.folders), version)
        return self._scan(folder)

    def compact(self) -> None:
        """Merge all folders into one, so that reading is a plain scan."""
        version = self._log.current()
        if len(version.folders) > 1:
            self._merge_from(0, version)

    def _first_of_like_size(self, folders: list[str]) -> int:
        """Return the index of the first folder to compact.

        The last two folders are always included. An older folder is added only if the newer ones total at least half
        its size, so large folders are rarely rewritten.
        """
        sizes = [storage.total_bytes(self._spark, folder) for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return start

    def _merge_from(self, start: int, version: Version) -> None:
        merged_folder = self._write(self._combine(version.folders[start:]))
        self._log.commit(version, [*version.folders[:start], merged_folder])

    def _write(self, df: DataFrame) -> str:
        folder = self._log.new_folder()
        with defaults(df.sparkSession, WIDE_ROW_SETTINGS):
            df.to(self._schema).sortWithinPartitions(self._key).write.parquet(folder)
        return folder

    def _scan(self, *folders: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _winners(self, folders: list[str]) -> DataFrame:
        if len(folders) <= 1:
            return self._scan(*folders)
        folder_dfs = (
            self._scan(folder).withColumn("_folder", F.lit(index))
            for index, folder in enumerate(folders)
        )
        return keep_last(
            reduce(DataFrame.union, folder_dfs),
            self._key,
            [*self._newest_by, "_folder"],
        ).drop("_folder")

    def _combine(self, folders: list[str]) -> DataFrame:
        """Return the latest row per key, like `_winners`.

        Avoids shuffling the oldest and largest folder when the keys of the other folders are small enough to broadcast.
        """
        if (
            len(folders) <= 1
            or storage.total_bytes(self._spark, folders[0]) <= SMALL_FOLDER_BYTES
        ):
            return self._winners(folders)
        new_keys = self._scan(*folders[1:]).select(self._key)
        if not fits_broadcast(new_keys):
            return self._winners(folders)
        base = self._scan(folders[0])
        updates = self._winners(folders[1:])
        if self._newest_by:
            recency = F.struct(*self._newest_by)
            matched = base.join(F.broadcast(new_keys), self._key, "left_semi").select(
                *self._key, recency.alias("_rival")
            )
            updates = updates.join(F.broadcast(matched), self._key, "left").filter(
                recency == F.greatest(recency, "_rival")
            )
            new_keys = updates.select(self._key)
        unchanged = base.join(F.broadcast(new_keys), self._key, "left_anti")
        return unchanged.select(self._schema.names).union(
            updates.select(self._schema.names)
        )
