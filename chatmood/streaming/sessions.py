"""Sessionization: group each user's messages in a channel into sessions separated by an inactivity gap.

Spark's built-in session windows require a watermark and would drop late lines. Instead, the stored
sessions act as the state, and each batch extends, merges or inserts sessions for the users it contains.
Sessions are stored split at midnight UTC and merged on read, so a batch reads and writes only the days
its lines fall on, regardless of how late a line or how long a session is. Each batch and each read
shuffles the sessions once, because every step operates on rows co-located by session key. The number of
shuffle partitions scales with the row count, so that each task can sort its partition in memory.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lead,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from chatmood.functions.hashing import pack_user_hash, unpack_user_hash
from chatmood.functions.times import DAY, MINUTE, period_number
from chatmood.models.scoring import Scorer, with_sentiment
from chatmood.operators.joins import build_key_filter
from chatmood.operators.parsing import extract_messages
from chatmood.operators.profiles import mean_sentiment, rollup_totals
from chatmood.operators.timeline import timed
from chatmood.session import get_shuffle_partitions
from chatmood.sources.stored import UpsertTable
from chatmood.streaming.base import StreamingTable

_SESSION_KEY_COLUMNS = ["channel", "user_hash"]

# When stored rows outnumber a batch's spans by more than this factor, prefilter them by key before the shuffle.
_LONG_HISTORY_THRESHOLD = 4

# A task sorts its rows up to three times, and each sort that exceeds memory spills all of them to disk.
_ROWS_PER_TASK = 300_000


class ChatSessions(StreamingTable):
    """All sessions so far, including open ones. Inactivity longer than ``gap_minutes`` starts a new session."""

    # Times are stored as epoch seconds so that Parquet statistics can be used for data skipping.
    SCHEMA = "channel string, user_hash string, first bigint, last bigint, n_messages bigint, sentiment_sum double"

    def __init__(
        self, spark: SparkSession, path: str, scorer: Scorer, gap_minutes: int = 30
    ):
        super().__init__(spark, path)
        self._table = UpsertTable(
            spark,
            self._table_path,
            self.SCHEMA,
            key=[*_SESSION_KEY_COLUMNS, "first"],
            day=_span_start_day(),
        )
        self._scorer = scorer
        self._gap = gap_minutes * MINUTE

    def read(self) -> DataFrame:
        versions = (
            self._table.versions()
            .drop("day")
            .withColumn("user_hash", pack_user_hash("user_hash"))
        )
        versions = versions.repartition(
            self._tasks_for(versions.count()), *_SESSION_KEY_COLUMNS
        )
        return self._joined(
            _get_latest_spans(versions, _SESSION_KEY_COLUMNS), _SESSION_KEY_COLUMNS
        ).select(
            "channel",
            unpack_user_hash("user_hash").alias("user_hash"),
            timestamp_seconds("start").alias("first_at"),
            timestamp_seconds("last").alias("last_at"),
            "n_messages",
            mean_sentiment().alias("avg_sentiment"),
        )

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.select("raw_line").writeStream.foreachBatch(self._add_batch)

    def _add_batch(self, lines: DataFrame, batch_id: int) -> None:
        spans = self._spans(lines).persist()
        try:
            self._table.apply(
                batch_id,
                self._changes(self._beside_stored(spans, batch_id)),
                in_day_order=True,
            )
        finally:
            spans.unpersist()

    def _spans(self, lines: DataFrame) -> DataFrame:
        """Aggregate messages into spans (partial sessions), using time buckets the length of the session gap.

        A user's messages in one channel and bucket always belong to the same session. Pre-aggregating
        within Arrow batches leaves few rows per bucket, even for a hot key such as a spam bot.
        """
        group_keys = [*_SESSION_KEY_COLUMNS, "day", "slot"]
        aggregations = [
            ("second", "min"),
            ("second", "max"),
            ("second", "count"),
            ("sentiment", "sum"),
        ]

        def pre_aggregate_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buckets = (
                    pa.table(batch)
                    .group_by(group_keys, use_threads=False)
                    .aggregate(aggregations)
                )
                spans = buckets.rename_columns(
                    [*group_keys, "first", "last", "n_messages", "sentiment_sum"]
                )
                yield from spans.drop_columns("slot").sort_by(
                    [(name, "ascending") for name in _SESSION_KEY_COLUMNS]
                ).to_batches()

        messages = with_sentiment(timed(extract_messages(lines)), self._scorer).select(
            "channel",
            pack_user_hash("user_hash").alias("user_hash"),
            period_number("sent_at", DAY).cast("bigint").alias("day"),
            period_number("sent_at", self._gap).alias("slot"),
            unix_seconds("sent_at").alias("second"),
            col("sentiment").cast("double"),
        )
        agg_schema = (
            "first bigint, last bigint, n_messages bigint, sentiment_sum double"
        )
        return messages.mapInArrow(
            pre_aggregate_buckets,
            f"channel string, user_hash binary, day bigint, {agg_schema}",
        )

    def _beside_stored(self, spans: DataFrame, batch_id: int) -> DataFrame:
        """Union new spans with the stored versions for their days, range-partitioned by day and session key.

        Stored versions of session keys that are not in the batch may also be included.
        """
        counts_by_day = dict(spans.groupBy("day").count().collect())
        stored = self._table.versions(batch_id, counts_by_day).withColumn(
            "user_hash", pack_user_hash("user_hash")
        )
        n_new = sum(counts_by_day.values())
        n_stored = stored.count()
        if n_stored > _LONG_HISTORY_THRESHOLD * n_new:
            stored = build_key_filter(spans, _SESSION_KEY_COLUMNS)(stored)
            n_stored = stored.count()
        all_spans = stored.unionByName(spans, allowMissingColumns=True)
        return all_spans.repartitionByRange(
            self._tasks_for(n_stored + n_new), "day", *_SESSION_KEY_COLUMNS
        )

    def _tasks_for(self, n_rows: int) -> int:
        min_partitions = min(
            get_shuffle_partitions(self._spark),
            self._spark.sparkContext.defaultParallelism,
        )
        return max(min_partitions, math.ceil(n_rows / _ROWS_PER_TASK))

    def _changes(self, spans: DataFrame) -> DataFrame:
        """Return upserts for sessions that contain a new span, and tombstones for stored sessions merged into them."""
        is_stored = col("batch").isNotNull()
        partition_columns = ["day", *_SESSION_KEY_COLUMNS]
        unchanged = bool_and(is_stored).alias("unchanged")
        stored_starts = collect_list(when(is_stored, col("first"))).alias(
            "stored_starts"
        )
        sessions = self._joined(
            _get_latest_spans(spans, partition_columns),
            partition_columns,
            unchanged,
            stored_starts,
        )
        starts = explode(array_union(array("start"), "stored_starts"))
        changes = sessions.where("NOT unchanged").withColumn("first", starts)
        return changes.withColumns(
            {
                "deleted": col("first") != col("start"),
                "user_hash": unpack_user_hash("user_hash"),
            }
        )

    def _joined(
        self, spans: DataFrame, partition_columns: list[str], *extra_aggs: Column
    ) -> DataFrame:
        """Merge spans no more than the session gap apart into one row per session, with its ``start`` time."""
        window = Window.partitionBy(*partition_columns).orderBy("first", "batch")
        max_previous_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spans.withColumn("after_pause", col("first") - max_previous_end > self._gap)
            .withColumn("session", count_if("after_pause").over(window))
            .groupBy(*partition_columns, "session")
            .agg(
                F.min("first").alias("start"),
                F.max("last").alias("last"),
                *rollup_totals(),
                *extra_aggs,
            )
        )


def _get_latest_spans(spans: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Return all new spans (null ``batch``) and the latest version of each stored span, unless it is deleted."""
    next_start = lead("first").over(
        Window.partitionBy(*partition_columns).orderBy("first", "batch")
    )
    flagged_spans = spans.withColumn("replaced", next_start.eqNullSafe(col("first")))
    return flagged_spans.where("batch IS NULL OR NOT (replaced OR deleted)")


def _span_start_day() -> Column:
    return floor(col("first") / DAY)
