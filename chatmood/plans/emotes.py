"""Emote-level queries."""

from pyspark.sql import DataFrame, SparkSession

from chatmood.models import embeddings, training
from chatmood.operators import distributions, emote_graph, emotes, ranking
from chatmood.plans.dataset import Dataset, Source


def emote_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each emote's sentiment from the messages that contain it, and include the score of its name."""
    return Dataset(spark, source).emotes


def emote_leaderboards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten and bottom ten emotes by mean message sentiment."""
    return ranking.sentiment_leaderboards(emote_sentiment(spark, source), "emote")


def emote_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of mean emote sentiment, centered on neutral."""
    return distributions.histogram(emote_sentiment(spark, source))


def emote_name_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between the score of an emote's name and the sentiment of messages that contain it."""
    return emotes.name_agreement(emote_sentiment(spark, source))


def validate_emote_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each emote's inferred sentiment with human labels for the messages that contain it."""
    dataset = Dataset(spark, source)
    return emotes.compare_with_human_labels(
        dataset.emotes, training.usable_examples(dataset.table("labeled_messages"))
    )


def emote_sentiment_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 95% confidence interval for each emote's sentiment, since estimates for rare emotes are noisy."""
    dataset = Dataset(spark, source)
    return emotes.sentiment_intervals(dataset.scored, dataset.vocabulary)


def emote_sentiment_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each emote's sentiment across channels and against each channel's overall sentiment."""
    dataset = Dataset(spark, source)
    return emotes.sentiment_by_channel(dataset.scored, dataset.vocabulary)


def top_emotes_per_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's five most used emotes, with their reach and sentiment."""
    dataset = Dataset(spark, source)
    return emotes.top_emotes_per_channel(dataset.scored, dataset.vocabulary)


def channel_emote_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much of its emote set each channel uses, and compare sentiment with and without emotes."""
    dataset = Dataset(spark, source)
    return emotes.channel_usage(dataset.scored, dataset.vocabulary)


def unlisted_emote_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Report emote uses that go unmatched because the message's channel does not list the emote."""
    dataset = Dataset(spark, source)
    return emotes.unlisted_uses(dataset.scored, dataset.vocabulary)


def rescore_emote_only_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Rescore emote-only messages using their emotes' sentiment in messages that also contain words."""
    dataset = Dataset(spark, source)
    return emotes.rescore_emote_only(dataset.scored, dataset.vocabulary)


def emote_cooccurrence(spark: SparkSession, source: Source) -> DataFrame:
    """Return co-occurring emotes with their lift over chance and their sentiment."""
    return emote_graph.cooccurrence(_build_emote_sets(spark, source))


def propagate_emote_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Smooth the sentiment of rare emotes using the sentiment of co-occurring emotes."""
    return emote_graph.propagate_sentiment(_build_emote_sets(spark, source))


def emote_effect_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each emote's effect on sentiment, controlling for co-occurring emotes."""
    return emote_graph.effect_regression(_build_emote_sets(spark, source))


def emote_embedding_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each emote's ten nearest words by context embedding, to help interpret its meaning."""
    dataset = Dataset(spark, source)
    return embeddings.emote_neighbours(
        embeddings.term_vectors(dataset.messages, dataset.vocabulary)
    )


def _build_emote_sets(spark: SparkSession, source: Source) -> DataFrame:
    dataset = Dataset(spark, source)
    return emote_graph.emote_sets(dataset.scored, dataset.vocabulary)
