"""Atomic commits of data folders to a table."""

import uuid
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import SparkSession

from crawlsift import storage


class Version(NamedTuple):
    """A table version and its data folders, oldest first. Version 0 means the table does not exist yet."""

    number: int
    folders: list[str]


class CommitLog:
    """Version log for the table at `path`. Supports one writer at a time and any number of readers.

    A writer writes to a new folder, then publishes `_versions/<number>`, a small manifest listing the table's
    folders. Uncommitted data from an interrupted writer is never read. No data is renamed or overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so an exponential search avoids a directory listing."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        folder_names = (
            storage.read_text(self._spark, self._version_file(number)).split()
            if number
            else []
        )
        return Version(number, [f"{self._path}/{name}" for name in folder_names])

    def new_folder(self) -> str:
        return f"{self._path}/data-{uuid.uuid4().hex}"

    def commit(self, base_version: Version, folders: list[str]) -> Version:
        """Publish `folders` as the version after `base_version`. Fail if another writer has already committed it.

        This conflict check is a safeguard, not a lock: simultaneous commits are reliably detected only on HDFS.
        """
        manifest = "".join(f"{folder.rpartition('/')[2]}\n" for folder in folders)
        try:
            storage.publish_text(
                self._spark, self._version_file(base_version.number + 1), manifest
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another writer has changed {self._path}; nothing was committed"
            ) from error
        return Version(base_version.number + 1, folders)

    def _version_file(self, number: int) -> str:
        return f"{self._path}/_versions/{number:010d}"

    def _is_free(self, number: int) -> bool:
        return not storage.exists(self._spark, self._version_file(number))
