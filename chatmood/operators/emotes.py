"""Emote sentiment and usage statistics, derived from the messages that contain each emote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    nullif,
    posexplode,
    signum,
    size,
    sqrt,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from chatmood.functions.stats import confidence_interval_95, pearson
from chatmood.functions.text import distinct_tokens
from chatmood.models.scoring import (
    NEGATIVE,
    POSITIVE,
    Scorer,
    ensure_sentiment,
    with_sentiment,
)
from chatmood.operators.joins import (
    with_join_hint,
    build_key_filter,
    prepare_for_skew_join,
)
from chatmood.operators.parsing import LINE_KEY
from chatmood.operators.profiles import mean_sentiment, message_totals, pooled_sentiment
from chatmood.operators.ranking import highest_first, top_k_per_group
from chatmood.operators.vocabulary import Vocabulary, explode_tokens, is_any_message
from chatmood.scratch import materialize

EMOTE_SENTIMENT_SCHEMA = (
    "emote string, avg_sentiment double, n_messages bigint, name_sentiment float"
)


def emote_totals(
    messages: DataFrame, vocabulary: Vocabulary, scorer: Scorer
) -> DataFrame:
    """Compute ``message_totals`` per emote, counting a message once per list of its channel that has the emote.

    Messages without a ``sentiment`` column are matched first, so only those containing an emote are scored.
    If the vocabulary is too large to index, its Bloom filter's few false positives are scored as well.
    """
    is_scored = "sentiment" in messages.columns
    if not is_scored and (vocabulary.indexed or not vocabulary.filtered):
        matches = with_sentiment(
            vocabulary.matches(messages.select(*LINE_KEY, "channel", "message")), scorer
        )
        return (
            matches.withColumn("emote", explode("emotes_in_msg"))
            .groupBy("emote")
            .agg(*message_totals())
        )
    if is_scored and vocabulary.small:
        uses = vocabulary.uses(messages).selectExpr(
            "*", "1L AS n_messages", "double(sentiment) AS sentiment_sum"
        )
    elif vocabulary.filtered:
        candidates = ensure_sentiment(vocabulary.candidates(messages), scorer)
        uses = vocabulary.aggregate_candidates(candidates, message_totals())
    else:
        uses = vocabulary.aggregate_uses(messages, message_totals())
    return uses.groupBy("emote").agg(
        F.sum(col("n_lists") * col("n_messages")).alias("n_messages"),
        F.sum(col("n_lists") * col("sentiment_sum")).alias("sentiment_sum"),
    )


def emote_sentiment(
    messages: DataFrame, vocabulary: Vocabulary, scorer: Scorer
) -> DataFrame:
    """Return each emote's mean sentiment from ``emote_totals`` and the model's score for its name alone."""
    return emote_totals(messages, vocabulary, scorer).select(
        "emote",
        mean_sentiment().alias("avg_sentiment"),
        "n_messages",
        scorer(col("emote")).cast("float").alias("name_sentiment"),
    )


def name_agreement(emotes: DataFrame) -> DataFrame:
    """Measure agreement between the two ``emote_sentiment`` scores, bucketed by order of magnitude of usage."""
    context_score = col("avg_sentiment")
    name_score = col("name_sentiment").cast("double")
    n_digits = length(col("n_messages").cast("string"))
    return emotes.groupBy(
        F.pow(lit(10), n_digits - 1).cast("bigint").alias("usage_band")
    ).agg(
        count("*").alias("n_emotes"),
        count_if(signum(context_score) * signum(name_score) > 0).alias("n_same_sign"),
        avg(F.abs(context_score - name_score)).alias("mean_gap"),
        pearson(context_score, name_score).alias("r"),
    )


def compare_with_human_labels(emotes: DataFrame, examples: DataFrame) -> DataFrame:
    """Compare both ``emote_sentiment`` scores with the mean human label (1 or -1) of each emote's examples."""
    label_score = when(col("verdict") == POSITIVE, 1).when(
        col("verdict") == NEGATIVE, -1
    )
    labels = explode_tokens(examples).groupBy("emote")
    labels = labels.agg(
        count(label_score).alias("n_examples"),
        avg(label_score).alias("human_sentiment"),
    )
    human_sign = nullif(signum("human_sentiment"), lit(0.0))
    return emotes.join(labels, "emote", "left").select(
        "emote",
        "avg_sentiment",
        "name_sentiment",
        zeroifnull("n_examples").alias("n_examples"),
        "human_sentiment",
        (signum("avg_sentiment") == human_sign).alias("context_agrees"),
        (signum("name_sentiment") == human_sign).alias("name_agrees"),
    )


def sentiment_intervals(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute a 95% confidence interval for each emote's mean sentiment, with a ``leaning`` if it excludes zero."""
    n_messages = count("*")
    mean = avg("sentiment")
    interval = confidence_interval_95(mean, stddev_samp("sentiment") / sqrt(n_messages))
    by_emote = vocabulary.uses(messages).groupBy("emote")
    return by_emote.agg(
        n_messages.alias("n_messages"), mean.alias("avg_sentiment"), *interval
    )


def sentiment_by_channel(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return mean sentiment per channel and emote, with the channel's mean and the emote's cross-channel mean."""
    totals = materialize(
        vocabulary.aggregate_uses(messages, message_totals(), any_message=True)
    )
    emotes = totals.where(~is_any_message())
    channels = totals.where(is_any_message()).select(
        "channel", mean_sentiment().alias("channel_sentiment")
    )
    pooled = emotes.groupBy("emote").agg(pooled_sentiment().alias("pooled_sentiment"))
    return (
        emotes.withColumn("avg_sentiment", mean_sentiment())
        .join(channels, "channel")
        .join(prepare_for_skew_join(pooled), "emote")
        .select(
            "channel",
            "emote",
            "n_messages",
            "avg_sentiment",
            "channel_sentiment",
            "pooled_sentiment",
        )
    )


def top_emotes_per_channel(
    messages: DataFrame, vocabulary: Vocabulary, k: int = 5
) -> DataFrame:
    """Return each channel's ``k`` most used emotes, with their distinct user count and mean sentiment."""
    usage = vocabulary.aggregate_uses(
        messages, [*message_totals(), count_distinct("user_hash").alias("n_users")]
    )
    return top_k_per_group(
        usage, "channel", highest_first("n_messages", "emote"), k
    ).select(
        "channel",
        "place",
        "emote",
        "n_messages",
        "n_users",
        mean_sentiment().alias("avg_sentiment"),
    )


def channel_usage(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each channel's listed and used emote counts, and its mean sentiment with and without emotes."""
    # One group per message that contains emotes, plus one total group per channel.
    line_key = when(~is_any_message(), struct(*LINE_KEY)).alias("line")
    groups = (
        vocabulary.uses(messages, any_message=True)
        .groupBy("channel", line_key)
        .agg(*message_totals(), collect_set("emote").alias("emotes"))
        .select("*", posexplode("emotes").alias("position", "emote"))
    )
    is_first_emote = ~is_any_message() & (col("position") == 0)
    usage = groups.groupBy("channel").agg(
        (count_distinct("emote") - 1).alias("n_used"),
        F.max(when(is_any_message(), col("n_messages"))).alias("n_messages"),
        F.max(when(is_any_message(), col("sentiment_sum"))).alias("sum_all"),
        count_if(is_first_emote).alias("n_emote_messages"),
        F.sum(when(is_first_emote, mean_sentiment()).otherwise(0.0)).alias("sum_with"),
    )
    listed_counts = vocabulary.entries.groupBy("channel").agg(
        count("*").alias("n_listed")
    )
    return usage.join(listed_counts, "channel", "left").selectExpr(
        "channel",
        "coalesce(n_listed, 0) AS n_listed",
        "n_used",
        "n_messages",
        "n_emote_messages",
        "try_divide(sum_with, n_emote_messages) AS sentiment_with",
        "try_divide(sum_all - sum_with, n_messages - n_emote_messages) AS sentiment_without",
    )


def unlisted_uses(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each known emote, count the uses that are excluded because the message's channel does not list it."""
    tokens = explode_tokens(messages).transform(
        build_key_filter(vocabulary.known, ["emote"])
    )
    by_channel = vocabulary.look_up(
        tokens.groupBy("channel", "emote").agg(*message_totals()), "left"
    )
    is_unlisted = col("n_lists").isNull()
    n_unlisted = F.sum(when(is_unlisted, col("n_messages")))
    by_token = by_channel.groupBy("emote").agg(
        F.sum(when(is_unlisted, 0).otherwise(col("n_messages"))).alias("n_listed"),
        n_unlisted.alias("n_unlisted"),
        count_if(is_unlisted).alias("n_channels"),
        (F.sum(when(is_unlisted, col("sentiment_sum"))) / n_unlisted).alias(
            "unlisted_sentiment"
        ),
    )
    return by_token.where("n_channels > 0").join(
        vocabulary.known.hint("merge"), "emote"
    )


def rescore_emote_only(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rescore emote-only messages using their emotes' mean sentiment in messages that also contain text.

    A text model cannot score such messages meaningfully. ``context_sentiment`` is null if none of a
    message's emotes ever occurs together with a non-emote token.
    """
    with_token_counts = messages.withColumn(
        "n_tokens", size(distinct_tokens("message"))
    )
    emote_messages = materialize(
        vocabulary.held(with_token_counts, ["sentiment", "n_tokens"])
    )
    uses = emote_messages.select(
        "*", size("emotes").alias("n_emotes"), explode("emotes").alias("emote")
    )
    context_scores = (
        uses.where("n_emotes < n_tokens")
        .groupBy("emote")
        .agg(avg("sentiment").alias("context"))
    )
    return (
        uses.where("n_emotes = n_tokens")
        .join(with_join_hint(context_scores, vocabulary.small), "emote", "left")
        .groupBy(*LINE_KEY, "sentiment", "n_emotes")
        .agg(avg("context").alias("context_sentiment"))
    )
