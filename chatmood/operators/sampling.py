"""Deterministic hash-based sampling. Results do not depend on partitioning or task retries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from chatmood.functions.hashing import uniform_hash
from chatmood.models.scoring import Scorer, ensure_sentiment
from chatmood.operators.parsing import LINE_KEY
from chatmood.operators.ranking import top_k_per_group
from chatmood.operators.reshape import union_with_label
from chatmood.scratch import materialize

# Channels with more than this share of all messages are downsampled before the shuffle.
# There are at most 1 / share of them, which bounds the size of the broadcast cutoff table.
_BUSY_CHANNEL_SHARE = 1e-5


def sample_users(users: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Sample approximately ``fraction`` of the users. Selection depends only on ``user_hash`` and the seed."""
    return users.where(uniform_hash("user_hash", seed) < fraction)


def hash_sample(df: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes of ``key_cols``, which must be a unique key.

    ``df`` is scanned twice. A plain top-k would send ``size`` rows from every task to a single reducer.
    Filtering out high hashes during the scan keeps the total across all tasks close to ``size``.
    """
    key_hash = xxhash64(*key_cols)
    fraction = _oversampled_size(size) / max(df.count(), 1)
    candidates = (
        df.where(key_hash < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(key_hash, *key_cols).limit(size)


def report_sample_and_population(
    users: DataFrame, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``report_fn`` on the user sample and on all users, and union the results labeled by ``population``."""
    all_users = materialize(users)
    return union_with_label(
        "population",
        {"sample": report_fn(sample_users(all_users)), "all": report_fn(all_users)},
    )


def estimate_channel_sentiment(
    messages: DataFrame, scorer: Scorer, sample_size: int = 1000, seed: int = 7
) -> DataFrame:
    """Estimate each channel's mean sentiment by scoring only a uniform sample of its messages.

    Each message gets a pseudorandom sort key (``ticket``), and the lowest ``sample_size`` per channel
    are selected. In high-volume channels, keys above a cutoff are filtered out during the scan (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", 2013). The probability of filtering out
    a message that belongs in the sample is below 1e-20.
    """
    totals = materialize(
        messages.groupBy("channel").agg(count("*").alias("total_messages"))
    )
    oversampled_size = _oversampled_size(sample_size)
    busy_threshold = totals.agg(F.sum("total_messages") * _BUSY_CHANNEL_SHARE).scalar()
    cutoffs = totals.where(
        col("total_messages") > greatest(busy_threshold, lit(oversampled_size))
    ).select("channel", (oversampled_size / col("total_messages")).alias("cutoff"))
    sort_key = shiftrightunsigned(xxhash64(lit(seed), *LINE_KEY), 11) / float(2**53)
    candidates = (
        messages.withColumn("ticket", sort_key)
        .join(broadcast(cutoffs), "channel", "left")
        .where("cutoff IS NULL OR ticket < cutoff")
    )
    sample = ensure_sentiment(
        top_k_per_group(candidates, "channel", ["ticket", *LINE_KEY], sample_size),
        scorer,
    )
    means = sample.groupBy("channel").agg(
        count("*").alias("n_scored"), avg("sentiment").alias("est_sentiment")
    )
    return totals.join(means, "channel")


def _oversampled_size(size: int) -> float:
    """Return the expected row count a Bernoulli sample needs so that P(fewer than ``size`` rows) < 1e-20."""
    return size + 10 * math.sqrt(size) + 100
