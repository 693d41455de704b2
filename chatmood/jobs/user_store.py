"""Update user profiles incrementally with each log delivery, without reprocessing old logs."""

from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    substring,
    when,
)

from chatmood.functions.hashing import fingerprint, pack_user_hash, unpack_user_hash
from chatmood.operators.joins import build_key_filter
from chatmood.operators.profiles import (
    mean_sentiment,
    message_totals,
    rollup_totals,
    with_uniqueness,
)
from chatmood.sources.stored import AppendTable, UpsertTable

_PROFILE_SCHEMA = (
    "user_hash string, n_messages bigint, sentiment_sum double, uniq_messages bigint, "
    "first_delivery int, last_delivery int"
)

# Per-delivery totals by user and text fingerprint. ``text`` is null if the user sent it in an earlier delivery.
_TEXT_SCHEMA = "user_hash string, text binary, n_messages bigint, sentiment_sum double"

# Fingerprints are compared per user. At this length, the collision probability for a billion texts is below 1e-20.
_TEXT_FINGERPRINT_BYTES = 16

# When the history exceeds this multiple of the delivery size, prefilter it so only likely matches are shuffled.
_LARGE_HISTORY_RATIO = 4

_TEXT_KEY = ["user_hash", "text"]
_MERGE_FUNCTIONS = {
    "n_messages": add,
    "sentiment_sum": add,
    "uniq_messages": add,
    "first_delivery": least,
    "last_delivery": greatest,
}


class UserProfileStore:
    """A persistent store of per-user totals, message fingerprints and merged delivery IDs.

    A delivery is committed by the final write, which records its ID. After a failure, the next
    merge starts from the last committed state and overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._texts = AppendTable(spark, f"{path}/texts", _TEXT_SCHEMA)
        self._totals = UpsertTable(
            spark, f"{path}/totals", _PROFILE_SCHEMA, key=["user_hash"]
        )
        self._merged = AppendTable(spark, f"{path}/deliveries", "delivery int")

    def merge(self, delivery_id: int, messages: DataFrame) -> bool:
        """Merge a delivery's scored messages. Return False and change nothing if it was already merged."""
        committed_batches = self._merged.batches()
        if (
            not self._merged.read(committed_batches)
            .where(col("delivery") == delivery_id)
            .isEmpty()
        ):
            return False
        batch_id = len(committed_batches)

        incoming = _with_text_key(messages, fingerprint("message"))
        seen_keys = _with_text_key(
            self._texts.read(committed_batches).where("text IS NOT NULL"), col("text")
        ).select(*_TEXT_KEY)
        user_filter = None
        if (
            committed_batches
            and self._texts.read(committed_batches).count()
            > _LARGE_HISTORY_RATIO * messages.count()
        ):
            seen_keys = build_key_filter(incoming, _TEXT_KEY)(seen_keys)
            user_filter = build_key_filter(messages, ["user_hash"])
        texts = incoming.groupBy(*_TEXT_KEY).agg(*message_totals())
        texts = texts.join(
            seen_keys.withColumn("is_known", lit(True)).hint("merge"), _TEXT_KEY, "left"
        )
        new_text = when(isnull("is_known"), col("text"))
        self._texts.write(
            batch_id,
            texts.withColumns(
                {"user_hash": unpack_user_hash("user_hash"), "text": new_text}
            ),
        )

        deltas = (
            self._texts.read([batch_id])
            .groupBy("user_hash")
            .agg(*rollup_totals(), count("text").alias("uniq_messages"))
            .withColumns(
                {"first_delivery": lit(delivery_id), "last_delivery": lit(delivery_id)}
            )
        )
        self._totals.accumulate(batch_id, deltas, _MERGE_FUNCTIONS, narrow=user_filter)
        self._merged.write(
            batch_id,
            self._spark.range(1, numPartitions=1).withColumn(
                "delivery", lit(delivery_id)
            ),
        )
        return True

    def profiles(self) -> DataFrame:
        """Return the ``profiles.user_stats`` columns plus the first and last delivery each user appeared in."""
        totals = self._totals.read(before=self._merged.next_batch())
        return with_uniqueness(
            totals.withColumn("total_messages", col("n_messages"))
        ).select(
            "user_hash",
            mean_sentiment().alias("avg_sentiment"),
            "total_messages",
            "uniq_messages",
            "uniqueness",
            "first_delivery",
            "last_delivery",
        )


def _with_text_key(df: DataFrame, text_fingerprint: Column) -> DataFrame:
    return df.withColumns(
        {
            "user_hash": pack_user_hash("user_hash"),
            "text": substring(text_fingerprint, 1, _TEXT_FINGERPRINT_BYTES),
        }
    )
