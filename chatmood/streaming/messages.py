"""Streaming tables with one row per message. Spark's file sink appends each batch exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatmood.models.scoring import Scorer, with_sentiment
from chatmood.operators.parsing import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    LineCounts,
    extract_messages,
)
from chatmood.scratch import HIGH_COMPRESSION_CODEC
from chatmood.streaming.base import StreamingTable
from chatmood.streaming.distinct import deduplicate_stream

LINE_METRICS = "lines"

_REPORT_INTERVAL_SECONDS = 10


class ScoredMessages(StreamingTable):
    """All messages, parsed, pseudonymized and scored.

    Each batch's ``LineCounts`` are reported in the query progress as observed metrics under ``LINE_METRICS``.
    """

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer):
        super().__init__(spark, path)
        self._scorer = scorer
        self.line_counts = LineCounts()

    def wait(self, query: StreamingQuery) -> None:
        """Block until the query terminates, logging each batch's counts and adding them to ``line_counts``."""
        last_reported_batch_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_reported_batch_id
                    and LINE_METRICS in progress.observedMetrics
                ):
                    self.line_counts += LineCounts(
                        **progress.observedMetrics[LINE_METRICS].asDict()
                    ).report()
                    last_reported_batch_id = progress.batchId

    def read(self) -> DataFrame:
        """Return the scored messages. ``line_no`` is null if the source does not provide line numbers."""
        schema = f"file_name string, line_no bigint, {MESSAGE_SCHEMA}, sentiment float"
        return self._spark.read.schema(schema).parquet(self._table_path)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        messages = extract_messages(lines.observe(LINE_METRICS, *LineCounts.metrics()))
        return (
            with_sentiment(messages, self._scorer)
            .writeStream.format("parquet")
            .option("path", self._table_path)
        )


class DistinctMessages(StreamingTable):
    """Deduplicated messages. Duplicates from the logger are dropped no matter how late they arrive."""

    def read(self) -> DataFrame:
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(self._table_path)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        messages = deduplicate_stream(
            extract_messages(lines).select(*MESSAGE_FIELDS), pseudonyms=["user_hash"]
        )
        return messages.writeStream.format("parquet").options(
            path=self._table_path, compression=HIGH_COMPRESSION_CODEC
        )
