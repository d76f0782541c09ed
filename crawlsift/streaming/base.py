"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crawlsift.settings import ROCKSDB_STATE_SETTINGS, WIDE_ROW_SETTINGS, defaults


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output in `folder` and resumes from there on restart.

    No job uses a watermark, so late data is never dropped.
    """

    # Whether the job's state grows with its input. If so, it uses the RocksDB state store unless the session overrides it.
    has_growing_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table_folder = f"{self.folder}/table"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a `trigger_interval` such as '1 minute', it runs until stopped. Otherwise it processes all available input
        and terminates.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._writer(stream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with defaults(
            stream.sparkSession,
            WIDE_ROW_SETTINGS
            | (ROCKSDB_STATE_SETTINGS if self.has_growing_state else {}),
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...
