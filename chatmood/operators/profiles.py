"""Aggregate statistics for channels, users and message texts.

All counts are exact. Spark partitions a distinct count by (key, value) before summing by key, and
pre-aggregates within each task, so a channel or bot with most of the messages is not a bottleneck.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from chatmood.functions.hashing import pack_user_hash, unpack_user_hash
from chatmood.functions.stats import confidence_interval_95, t_critical_95
from chatmood.functions.text import first_word
from chatmood.models.scoring import Scorer, with_sentiment
from chatmood.operators.joins import HotKeys
from chatmood.operators.ranking import highest_first, top_k, with_row_number

CHANNEL_STATS_SCHEMA = (
    "channel string, avg_sentiment double, total_messages bigint, total_chatters bigint"
)
USER_STATS_SCHEMA = "user_hash string, avg_sentiment double, total_messages bigint, uniq_messages bigint, uniqueness double"


def message_totals() -> list[Column]:
    """Return the aggregates ``n_messages`` and ``sentiment_sum``, which unlike a mean are additive."""
    return [F.count("*").alias("n_messages"), F.sum("sentiment").alias("sentiment_sum")]


def rollup_totals() -> list[Column]:
    """Return the aggregates that roll up ``message_totals`` to a coarser grain."""
    return [
        F.sum("n_messages").alias("n_messages"),
        F.sum("sentiment_sum").alias("sentiment_sum"),
    ]


def mean_sentiment() -> Column:
    """Return the mean sentiment for a single row of ``message_totals``."""
    return col("sentiment_sum") / col("n_messages")


def pooled_sentiment() -> Column:
    """Return the mean sentiment across rows of ``message_totals``, weighted by message count."""
    return F.sum("sentiment_sum") / F.sum("n_messages")


def channel_stats(messages: DataFrame) -> DataFrame:
    """Return each channel's mean sentiment, message count and distinct chatter count."""
    return (
        _with_packed_user_hash(messages)
        .groupBy("channel")
        .agg(
            avg("sentiment").alias("avg_sentiment"),
            F.count("*").alias("total_messages"),
            count_distinct("user_hash").alias("total_chatters"),
        )
    )


def user_stats(messages: DataFrame, stored: bool = False) -> DataFrame:
    """Return each user's mean sentiment along with the columns of ``user_activity``.

    Distributing a user's messages across tasks requires a second shuffle of nearly as many rows.
    ``stored`` messages are cheap to rescan, so hot users are detected first and only their rows are distributed.
    """
    mean = avg("sentiment").alias("avg_sentiment")
    if not stored:
        return _aggregate_by_user(messages, mean)
    hot_rows, other_rows = HotKeys(messages, "user_hash").split(messages)
    return _aggregate_by_user(other_rows, mean, spread=False).union(
        _aggregate_by_user(hot_rows, mean)
    )


def user_activity(messages: DataFrame) -> DataFrame:
    """Return each user's ``total_messages``, distinct message count (``uniq_messages``) and ``uniqueness``."""
    return _aggregate_by_user(messages)


def user_message_counts(messages: DataFrame) -> DataFrame:
    """Return each user's ``total_messages``."""
    return messages.groupBy("user_hash").agg(F.count("*").alias("total_messages"))


def with_uniqueness(users: DataFrame) -> DataFrame:
    """Add the fraction of a user's messages that are distinct. A low value indicates a repetitive user."""
    return users.withColumn("uniqueness", col("uniq_messages") / col("total_messages"))


def user_channel_totals(messages: DataFrame) -> DataFrame:
    """Compute ``message_totals`` per channel and user."""
    return messages.groupBy("channel", "user_hash").agg(*message_totals())


def home_channels(messages: DataFrame) -> DataFrame:
    """Return each user's most active channel, with their mean sentiment there and in all other channels."""
    sort_key = struct(
        (-col("n_messages")).alias("rank"), "channel", "n_messages", "sentiment_sum"
    )
    users = (
        user_channel_totals(messages)
        .groupBy("user_hash")
        .agg(
            F.count("*").alias("n_channels"),
            F.min(sort_key).alias("home"),
            *rollup_totals(),
        )
    )
    return users.selectExpr(
        "user_hash",
        "n_channels",
        "home.channel AS home_channel",
        "home.n_messages / n_messages AS home_share",
        "home.sentiment_sum / home.n_messages AS home_sentiment",
        "try_divide(sentiment_sum - home.sentiment_sum, n_messages - home.n_messages) AS away_sentiment",
    )


def sentiment_weightings(messages: DataFrame) -> DataFrame:
    """Return each channel's mean sentiment, weighted equally per message, per user and per distinct text.

    Large differences between the three, or a high ``top_user_share``, indicate that a few heavy posters
    or repeated texts dominate the channel's sentiment. Grouping sets compute all of them in one scan.
    """
    groups = messages.groupingSets(
        [("channel", "user_hash"), ("channel", "message")],
        "channel",
        "user_hash",
        "message",
    ).agg((grouping("message") == 1).alias("is_user"), *message_totals())
    is_user = col("is_user")
    user_messages = when(is_user, col("n_messages"))
    return groups.groupBy("channel").agg(
        (F.sum(when(is_user, col("sentiment_sum"))) / F.sum(user_messages)).alias(
            "by_message"
        ),
        avg(when(is_user, mean_sentiment())).alias("by_user"),
        avg(when(~is_user, mean_sentiment())).alias("by_text"),
        (F.max(user_messages) / F.sum(user_messages)).alias("top_user_share"),
    )


def channel_intervals(messages: DataFrame) -> DataFrame:
    """Compute a 95% confidence interval for each channel's mean sentiment; null if it has only one chatter.

    Messages from the same user are not independent, especially a spammer's, so this uses a
    cluster-robust standard error with one cluster per chatter. That estimate is noisy when there
    are few chatters, which the Student's t critical value accounts for.
    """
    count = col("n_messages").cast("double")
    total = col("sentiment_sum")
    n_chatters = F.count("*")
    mean = pooled_sentiment()
    residual_ss = (
        F.sum(total * total)
        - 2 * mean * F.sum(total * count)
        + mean * mean * F.sum(count * count)
    )
    std_error = sqrt(
        try_divide(n_chatters, n_chatters - 1) * greatest(residual_ss, lit(0.0))
    ) / F.sum(count)
    by_channel = user_channel_totals(messages).groupBy("channel")
    return by_channel.agg(
        F.sum("n_messages").alias("n_messages"),
        n_chatters.alias("n_chatters"),
        mean.alias("avg_sentiment"),
        *confidence_interval_95(mean, std_error, t_critical_95(n_chatters - 1)),
    )


def first_word_bias(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare full-message and first-word scoring per channel: both means and the number of sign flips."""
    scored = messages.withColumn("shortened", scorer(first_word("message")))
    return scored.groupBy("channel").agg(
        F.count("*").alias("n_messages"),
        avg("sentiment").alias("whole_sentiment"),
        avg("shortened").alias("first_word_sentiment"),
        count_if((col("sentiment") < 0) != (col("shortened") < 0)).alias("n_flipped"),
    )


def compare_with_baseline(messages: DataFrame, baseline: Scorer) -> DataFrame:
    """Return each channel's mean score and rank under both the model and an uninformative baseline."""
    means = messages.groupBy("channel").agg(
        F.count("*").alias("n_messages"),
        avg("sentiment").alias("model_mean"),
        avg(baseline(col("message"))).alias("baseline_mean"),
    )
    ranked = with_row_number(
        means, highest_first("model_mean", "channel"), "model_place"
    )
    return with_row_number(
        ranked, highest_first("baseline_mean", "channel"), "baseline_place"
    )


def most_repeated_messages(
    messages: DataFrame, scorer: Scorer, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent repeated texts. ``n_users`` separates popular phrases from one user's spam.

    Only these texts are scored, and their distinct users and channels are counted in a second scan.
    """
    order = highest_first("n_messages", "message")
    counts = messages.groupBy("message").agg(F.count("*").alias("n_messages"))
    top_messages = top_k(counts.where("n_messages > 1"), order, k)
    message_stats = (
        messages.join(broadcast(top_messages), "message")
        .groupBy("place", "message", "n_messages")
        .agg(
            count_distinct("user_hash").alias("n_users"),
            count_distinct("channel").alias("n_channels"),
        )
    )
    return with_sentiment(message_stats, scorer)


def _aggregate_by_user(
    messages: DataFrame, *extra_aggs: Column, spread: bool = True
) -> DataFrame:
    packed = _with_packed_user_hash(messages)
    users = (
        (packed if spread else packed.repartition("user_hash"))
        .groupBy("user_hash")
        .agg(
            *extra_aggs,
            F.count("*").alias("total_messages"),
            count_distinct("message").alias("uniq_messages"),
        )
    )
    return with_uniqueness(users.withColumn("user_hash", unpack_user_hash("user_hash")))


def _with_packed_user_hash(messages: DataFrame) -> DataFrame:
    """Pack ``user_hash``: a distinct count shuffles nearly every row, and the hex digest would dominate its size."""
    return messages.withColumn("user_hash", pack_user_hash("user_hash"))
