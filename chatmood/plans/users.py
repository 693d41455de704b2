"""User-level queries."""

from pyspark.sql import DataFrame, SparkSession

from chatmood.models.scoring import with_sentiment
from chatmood.operators import (
    clustering,
    correlations,
    distributions,
    mentions,
    parsing,
    profiles,
    ranking,
    sampling,
    sketches,
)
from chatmood.operators.correlations import USER_MEASURES
from chatmood.plans.dataset import Dataset, Source


def user_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's mean sentiment, activity and message uniqueness across all channels."""
    return Dataset(spark, source).users


def first_word_user_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute user profiles from only the first word of each message."""
    dataset = Dataset(spark, source)
    return profiles.user_stats(
        with_sentiment(parsing.keep_first_word(dataset.messages), dataset.scorer)
    )


def most_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 users by message count."""
    return ranking.top_k(
        user_stats(spark, source),
        ranking.highest_first("total_messages", "user_hash"),
        20,
    )


def sample_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic 10% sample of user profiles for plotting and model fitting."""
    dataset = Dataset(spark, source)
    # Sample the users' messages rather than their profiles, which cuts model inference by about 90%.
    return profiles.user_stats(
        with_sentiment(sampling.sample_users(dataset.messages), dataset.scorer)
    )


def drop_last_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users left after dropping the 1,000,000 least active and, separately, the 100 least active."""
    counts = profiles.user_message_counts(Dataset(spark, source).messages)
    return ranking.drop_last_rows(
        counts, ranking.highest_first("total_messages", "user_hash"), [1_000_000, 100]
    )


def user_home_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's primary channel, with their sentiment in that channel and in all others."""
    return profiles.home_channels(Dataset(spark, source).scored)


def user_mention_network(spark: SparkSession, source: Source) -> DataFrame:
    """Analyze the user mention graph, including mention sentiment and user centrality."""
    dataset = Dataset(spark, source)
    return mentions.mention_network(dataset.messages, dataset.scorer)


def user_sentiment_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate user sentiment with message uniqueness and activity."""
    return correlations.sentiment_correlations(user_stats(spark, source), USER_MEASURES)


def user_rank_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute user rank correlations, which are robust to outliers such as high-volume bots."""
    return correlations.sentiment_rank_correlations(
        user_stats(spark, source), USER_MEASURES
    )


def user_trend_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Fit trend lines of uniqueness and activity on sentiment, for the user sample and for all users."""
    users = user_stats(spark, source)
    return sampling.report_sample_and_population(
        users, lambda df: correlations.sentiment_trends(df, USER_MEASURES)
    )


def activity_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of messages per user, for the user sample and for all users."""
    users = profiles.user_message_counts(Dataset(spark, source).messages)
    return sampling.report_sample_and_population(
        users, lambda df: distributions.box_stats(df, "total_messages")
    )


def activity_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return users outside the ``activity_box_stats`` outlier fences, with their message uniqueness."""
    users = profiles.user_activity(Dataset(spark, source).messages).drop(
        "uniq_messages"
    )
    outliers = sampling.report_sample_and_population(
        users, lambda df: distributions.box_outliers(df, "total_messages")
    )
    return outliers.select(
        "population", "user_hash", "side", "total_messages", "uniqueness"
    )


def user_scatter_density(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 2D histogram of sentiment against uniqueness for all users."""
    return distributions.scatter_density(user_stats(spark, source))


def cluster_users(spark: SparkSession, source: Source) -> DataFrame:
    """Group users into five clusters by sentiment, message uniqueness and activity."""
    return clustering.cluster_users(user_stats(spark, source))


def approx_user_uniqueness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each user's message uniqueness without storing their distinct messages."""
    return sketches.approx_uniqueness(Dataset(spark, source).messages)


def approx_user_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of activity, uniqueness and sentiment across all users."""
    return sketches.approx_quantiles(
        user_stats(spark, source), [*USER_MEASURES, "avg_sentiment"]
    )
