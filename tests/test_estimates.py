"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from chatmood.models.scoring import as_scorer, batch_classifier
from chatmood.operators import sampling
from chatmood.plans import channels, users
from tests.helpers import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fraction_within_tolerance(estimates, exact_values, rel_tol, abs_tol):
    estimates = np.array(estimates)
    exact_values = np.array(exact_values)
    return np.mean(
        np.abs(estimates - exact_values) <= np.maximum(rel_tol * exact_values, abs_tol)
    )


def test_chatter_estimates(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT grain, CASE grain WHEN 'channel' THEN channel WHEN 'day' THEN log_date ELSE '' END,
          count(*), count(DISTINCT user_hash)
        FROM messages, (VALUES ('channel'), ('day'), ('all')) AS grains(grain) GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(channels.approx_channel_chatters(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    counts = [row[3] for row in estimated], [row[3] for row in exact]
    assert fraction_within_tolerance(*counts, 0.15, 3) == 1
    assert fraction_within_tolerance(*counts, 0.05, 1) >= 0.95


def test_uniqueness_estimates(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir, "SELECT user_hash, total_messages, uniq_messages FROM user_stats"
    )
    estimated = collect_sorted_rows(users.approx_user_uniqueness(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        1 <= distinct <= total and uniqueness == distinct / total
        for _, total, distinct, uniqueness in estimated
    )
    counts = [row[2] for row in estimated], [row[2] for row in exact]
    assert fraction_within_tolerance(*counts, 0.25, 5) == 1
    assert fraction_within_tolerance(*counts, 0.1, 1) >= 0.99


def test_quantile_estimates(spark, data_dir):
    estimated = collect_sorted_rows(users.approx_user_quantiles(spark, data_dir))
    measures = ["total_messages", "uniqueness", "avg_sentiment"]
    exact = np.array(
        fetch_sql_rows(data_dir, f"SELECT {', '.join(measures)} FROM user_stats")
    )
    assert len(estimated) == 21
    for measure, percentile, n, estimate in estimated:
        values = exact[:, measures.index(measure)]
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_sampled_channel_sentiment(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        "SELECT channel, total_messages, least(total_messages, 1000), avg_sentiment FROM channel_stats",
    )
    estimated = collect_sorted_rows(
        channels.estimate_channel_sentiment(spark, data_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (_, total, _, estimate), (*_, exact_mean) in zip(estimated, exact, strict=True):
        assert estimate == pytest.approx(
            exact_mean, abs=1e-9 if total <= 1000 else 0.07
        )


def test_scores_only_sampled_messages_and_sample_is_deterministic_per_seed(spark):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(len(texts))
        return [("POSITIVE", int(text) / 30_000) for text in texts]

    messages_df = spark.range(30_000).select(
        lit("log").alias("file_name"),
        col("id").alias("line_no"),
        when(col("id") < 5, "quiet").otherwise("busy").alias("channel"),
        col("id").cast("string").alias("message"),
    )
    scorer = as_scorer(batch_classifier(lambda: predict))
    baseline_rows = collect_sorted_rows(
        sampling.estimate_channel_sentiment(messages_df, scorer, sample_size=400)
    )
    assert scored_count.value == 405
    assert baseline_rows[0] == ("busy", 29_995, 400, pytest.approx(0.5, abs=0.05))
    repartitioned_rows = collect_sorted_rows(
        sampling.estimate_channel_sentiment(
            messages_df.repartition(3), scorer, sample_size=400
        )
    )
    reseeded_rows = collect_sorted_rows(
        sampling.estimate_channel_sentiment(
            messages_df, scorer, sample_size=400, seed=8
        )
    )
    assert repartitioned_rows == baseline_rows != reseeded_rows
