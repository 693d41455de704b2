"""Streaming tables of running aggregates. Each batch upserts only the rows that it changed."""

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamWriter

from chatmood.functions.times import DAY, MINUTE, period_number, period_start
from chatmood.models.scoring import Scorer, with_sentiment
from chatmood.operators.emotes import emote_totals
from chatmood.operators.parsing import extract_messages
from chatmood.operators.profiles import (
    CHANNEL_STATS_SCHEMA,
    mean_sentiment,
    with_uniqueness,
)
from chatmood.operators.timeline import timed
from chatmood.operators.vocabulary import Vocabulary
from chatmood.sources.stored import UpsertTable
from chatmood.streaming.base import StreamingTable
from chatmood.streaming.distinct import aggregate_with_distinct_count


class ChannelStats(StreamingTable):
    """Streaming equivalent of ``profiles.channel_stats``, covering all messages so far."""

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer):
        super().__init__(spark, path)
        self._table = UpsertTable(
            spark, self._table_path, CHANNEL_STATS_SCHEMA, key=["channel"]
        )
        self._scorer = scorer

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        messages = with_sentiment(extract_messages(lines), self._scorer)
        channels = aggregate_with_distinct_count(
            messages, "channel", "user_hash", ["sentiment"]
        ).selectExpr(
            "channel",
            "sentiment / n_rows AS avg_sentiment",
            "n_rows AS total_messages",
            "n_distinct AS total_chatters",
        )
        return _create_upsert_writer(channels, self._table)


class ChannelWindows(StreamingTable):
    """Per-channel sentiment in tumbling event-time windows. Late lines update their window."""

    SCHEMA = "channel string, window_start timestamp, n_messages bigint, n_negative bigint, avg_sentiment double"

    def __init__(
        self, spark: SparkSession, path: str, scorer: Scorer, window_minutes: int = 10
    ):
        super().__init__(spark, path)
        day = period_number("window_start", DAY)
        self._table = UpsertTable(
            spark,
            self._table_path,
            self.SCHEMA,
            key=["channel", "window_start"],
            day=day,
        )
        self._scorer = scorer
        self._seconds = window_minutes * MINUTE

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        messages = with_sentiment(timed(extract_messages(lines)), self._scorer)
        windows = messages.groupBy(
            "channel", period_start("sent_at", self._seconds).alias("window_start")
        ).agg(
            count("*").alias("n_messages"),
            count_if(col("sentiment") < 0).alias("n_negative"),
            avg("sentiment").alias("avg_sentiment"),
        )
        return _create_upsert_writer(windows, self._table)


class RepetitiveUsers(StreamingTable):
    """Active users who mostly send duplicate messages. Users are removed once they exceed ``max_uniqueness``."""

    SCHEMA = "user_hash string, total_messages bigint, uniq_messages bigint, uniqueness double"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_messages: int = 20,
        max_uniqueness: float = 0.5,
    ):
        super().__init__(spark, path)
        self._table = UpsertTable(
            spark, self._table_path, self.SCHEMA, key=["user_hash"]
        )
        self._min_messages = min_messages
        self._max_uniqueness = max_uniqueness

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        users = aggregate_with_distinct_count(
            extract_messages(lines), "user_hash", "message"
        )
        users = users.toDF("user_hash", "total_messages", "uniq_messages")
        # Message counts never decrease, so a user below the minimum was never inserted and needs no tombstone.
        active_users = with_uniqueness(
            users.where(col("total_messages") >= self._min_messages)
        )
        return _create_upsert_writer(
            active_users.withColumn(
                "deleted", col("uniqueness") > self._max_uniqueness
            ),
            self._table,
        )


class EmoteSentiment(StreamingTable):
    """Mean sentiment and match count per emote, as in ``emotes.emote_sentiment``.

    Each micro-batch is matched and aggregated by the batch operator, which handles skewed emotes and large
    vocabularies better than a streaming join. The stored totals are the only state.
    """

    SCHEMA = "emote string, n_messages bigint, sentiment_sum double"

    def __init__(
        self, spark: SparkSession, path: str, scorer: Scorer, vocabulary: Vocabulary
    ):
        super().__init__(spark, path)
        self._table = UpsertTable(spark, self._table_path, self.SCHEMA, key=["emote"])
        self._scorer = scorer
        self._vocabulary = vocabulary

    def read(self) -> DataFrame:
        return self._table.read().select(
            "emote", mean_sentiment().alias("avg_sentiment"), "n_messages"
        )

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.select("raw_line").writeStream.foreachBatch(self._add_batch)

    def _add_batch(self, lines: DataFrame, batch_id: int) -> None:
        numbered_lines = lines.withColumns(
            {"file_name": lit(""), "line_no": monotonically_increasing_id()}
        )
        totals = emote_totals(
            extract_messages(numbered_lines), self._vocabulary, self._scorer
        )
        self._table.accumulate(
            batch_id, totals, {"n_messages": add, "sentiment_sum": add}
        )


def _create_upsert_writer(totals: DataFrame, table: UpsertTable) -> DataStreamWriter:
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.apply(batch_id, batch_df)
    )
