"""Channel-level queries."""

from pyspark.sql import DataFrame, SparkSession

from chatmood.models.scoring import baseline_scorer
from chatmood.operators import (
    audience,
    audits,
    bootstrap,
    correlations,
    distributions,
    effects,
    overlap,
    profiles,
    ranking,
    sampling,
    sketches,
    timeline,
)
from chatmood.operators.reshape import union_with_label
from chatmood.plans.dataset import Dataset, Source
from chatmood.scratch import materialize


def channel_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's mean sentiment, message count and distinct chatter count."""
    return Dataset(spark, source).channels


def channel_leaderboards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most positive and ten most negative channels."""
    return ranking.sentiment_leaderboards(
        channel_stats(spark, source).drop("total_messages"), "channel"
    )


def channel_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of mean channel sentiment, centered on neutral."""
    return distributions.histogram(channel_stats(spark, source))


def channel_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report channels that are silently dropped or duplicated by joins to the lookup tables."""
    dataset = Dataset(spark, source)
    return audits.channel_coverage(
        dataset.messages, dataset.metadata, dataset.table("emote_lists")
    )


def channel_audience_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Join each channel's sentiment to its audience metrics and emote count."""
    dataset = Dataset(spark, source)
    return audience.audience_profile(
        dataset.channels, dataset.metadata, dataset.vocabulary.lists
    )


def audience_sentiment_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate channel sentiment with average viewers and watch time."""
    dataset = Dataset(spark, source)
    enriched_df = audience.with_metadata(dataset.channels, dataset.metadata)
    return correlations.sentiment_correlations(
        enriched_df, correlations.CHANNEL_MEASURES
    )


def corr_emote_count_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate emote count with sentiment, for channels with metadata and for all channels with an emote list."""
    dataset = Dataset(spark, source)
    counts_df = audience.with_emote_count(dataset.channels, dataset.vocabulary.lists)
    counts_df = materialize(counts_df.select("channel", "avg_sentiment", "emote_count"))
    populations = {
        "with_metadata": audience.with_metadata(counts_df, dataset.metadata),
        "all_listed": counts_df,
    }
    results = {
        name: correlations.sentiment_correlations(df, ["emote_count"])
        for name, df in populations.items()
    }
    return union_with_label("population", results).drop("measure")


def bootstrap_study_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bootstrap confidence intervals for the study's five correlations to assess their significance."""
    dataset = Dataset(spark, source, store_scores=True)
    users = materialize(dataset.users)
    channels = materialize(audience.with_metadata(dataset.channels, dataset.metadata))
    dfs = dict.fromkeys(correlations.USER_MEASURES, users) | dict.fromkeys(
        correlations.CHANNEL_MEASURES, channels
    )
    dfs["emote_count"] = materialize(
        audience.with_emote_count(channels, dataset.vocabulary.lists)
    )
    return bootstrap.correlation_intervals(dfs)


def channel_sentiment_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a multiple regression of channel sentiment on viewers, watch time and emote count."""
    predictors = [*correlations.CHANNEL_MEASURES, "emote_count"]
    return correlations.sentiment_log_regression(
        channel_audience_profile(spark, source), predictors
    )


def sentiment_by_audience_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate chat sentiment by channel language, maturity rating and audience size."""
    dataset = Dataset(spark, source)
    return audience.sentiment_by_segment(dataset.scored, dataset.metadata)


def channel_sentiment_weightings(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much highly active users and duplicate messages affect each channel's sentiment."""
    return profiles.sentiment_weightings(Dataset(spark, source).scored)


def channel_sentiment_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 95% confidence interval for each channel's sentiment, to show which ranks are significant."""
    return profiles.channel_intervals(Dataset(spark, source).scored)


def first_word_channel_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the bias in each channel's sentiment from scoring only the first word of each message."""
    dataset = Dataset(spark, source)
    return profiles.first_word_bias(dataset.scored, dataset.scorer)


def channel_sentiment_vs_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Compare channel rankings from the model with those from an uninformative baseline scorer."""
    return profiles.compare_with_baseline(
        Dataset(spark, source).scored, baseline_scorer()
    )


def channel_daily_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily message volume, chatters and sentiment per channel, with a trailing weekly mean."""
    return timeline.daily_sentiment(Dataset(spark, source).scored)


def chat_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the minutes in which a channel's message volume spikes, with their sentiment and top emote."""
    dataset = Dataset(spark, source)
    return timeline.chat_bursts(dataset.scored, dataset.vocabulary)


def chatter_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention of each channel's new chatters, to test whether initially negative ones churn more."""
    return timeline.retention(Dataset(spark, source).scored)


def sentiment_contagion(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how closely a message's sentiment tracks other users' messages in its channel in the prior minute."""
    return timeline.contagion(Dataset(spark, source).scored)


def channel_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return channel pairs that share at least five chatters, with their difference in sentiment."""
    return overlap.audience_overlap(Dataset(spark, source).scored)


def channel_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of channels linked by shared chatters and compute each community's sentiment."""
    return overlap.channel_communities(Dataset(spark, source).scored)


def channel_and_user_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each channel's effect on sentiment, controlling for user effects."""
    return effects.channel_and_user_effects(Dataset(spark, source).scored)


def approx_channel_chatters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct chatters per channel, per day and overall from materialized daily sketches."""
    daily_sketches = materialize(
        sketches.daily_chatter_sketches(Dataset(spark, source).messages)
    )
    return sketches.chatter_estimates(daily_sketches)


def estimate_channel_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each channel's sentiment by scoring a sample of at most 1,000 of its messages."""
    dataset = Dataset(spark, source)
    return sampling.estimate_channel_sentiment(dataset.messages, dataset.scorer)
