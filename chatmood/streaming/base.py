"""Base class for streaming tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingTable(ABC):
    """A table stored in ``<path>/table``, with its streaming checkpoint in ``<path>/checkpoint``.

    Restarting on the same path resumes from the checkpoint. Spark replays an interrupted batch, and
    the replay replaces any output of the first attempt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table_path = f"{path}/table"
        self._checkpoint_path = f"{path}/checkpoint"

    def start(
        self, lines: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start processing a stream with a ``raw_line`` column. The returned query runs until it is stopped."""
        return (
            self._checkpointed(lines).trigger(processingTime=trigger_interval).start()
        )

    def catch_up(self, lines: DataFrame) -> None:
        """Process all currently available lines, then stop."""
        self.wait(self._checkpointed(lines).trigger(availableNow=True).start())

    def wait(self, query: StreamingQuery) -> None:
        """Block until the query terminates, and raise its exception if it failed."""
        query.awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    @abstractmethod
    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        """Apply the table's transformations and return a stream writer for its sink."""

    def _checkpointed(self, lines: DataFrame) -> DataStreamWriter:
        return self._writer(lines).option("checkpointLocation", self._checkpoint_path)
