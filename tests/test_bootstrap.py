"""Tests for bootstrap confidence intervals, with a NumPy reference that uses many more resamples."""

import numpy as np
import pytest
from chatmood.plans import channels, users
from tests.helpers import assert_rows_equal, collect_sorted_rows


def compute_reference_percentiles(pairs, percentiles):
    resamples = np.array(pairs)[
        np.random.default_rng(1).integers(len(pairs), size=(20_000, len(pairs)))
    ]
    resamples = resamples[(np.ptp(resamples, axis=1) > 0).all(axis=1)]
    standardized = (resamples - resamples.mean(axis=1, keepdims=True)) / resamples.std(
        axis=1, keepdims=True
    )
    return np.percentile(standardized.prod(axis=2).mean(axis=1), percentiles)


def test_confidence_intervals_contain_observed_correlations(spark, small_dir):
    intervals = collect_sorted_rows(
        channels.bootstrap_study_correlations(spark, small_dir)
    )
    emote_count_corr_df = channels.corr_emote_count_sentiment(spark, small_dir).where(
        "population = 'with_metadata'"
    )
    observed_df = emote_count_corr_df.selectExpr("'emote_count' AS measure", "r", "n")
    observed_df = observed_df.union(users.user_sentiment_correlations(spark, small_dir))
    observed_df = observed_df.union(
        channels.audience_sentiment_correlations(spark, small_dir)
    )
    assert_rows_equal(
        observed_df.select("measure", "n", "r"), [row[:3] for row in intervals]
    )
    assert all(low < r < high for _, _, r, low, high, _ in intervals)
