"""Tests for model inference on message text."""

import hashlib
import math
import os
import re
import uuid

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from chatmood.models import linear
from chatmood.models.scoring import (
    as_scorer,
    baseline_scorer,
    batch_classifier,
    with_prediction,
    with_sentiment,
)
from tests.helpers import assert_rows_equal, create_df, override_spark_conf

WEIGHTS = {"a": 700, "b": -700, "ab": -1, "k": 2500, "z": 3}


@pytest.fixture(scope="module")
def classifier(spark):
    return linear.word_weight_classifier(
        create_df(spark, "word string, weight int", [*WEIGHTS.items(), ("", 99)])
    )


def create_messages_df(spark, messages):
    return create_df(spark, "message string", [(message,) for message in messages])


def compute_expected_prediction(message):
    if message is None:
        return None, None, None, None
    total_weight = sum(
        WEIGHTS.get(word.lower(), 0) for word in re.findall("[A-Za-z]+", message)
    )
    confidence = float(np.float32(1 / (1 + math.exp(-abs(total_weight) / 1000))))
    label, sign = ("NEGATIVE", -1) if total_weight < 0 else ("POSITIVE", 1)
    return message, label, confidence, sign * confidence


@hypothesis_settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none() | st.text(alphabet="aAbBkZ@[`{ 1é\u212aİ\x00", max_size=10),
        min_size=50,
        max_size=50,
    )
)
def test_word_weight_classifier_matches_reference_formula(spark, classifier, messages):
    assert_rows_equal(
        with_prediction(create_messages_df(spark, messages), classifier),
        map(compute_expected_prediction, messages),
        tolerance=0,
    )


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_handles_long_empty_and_null_texts_across_arrow_batches(
    spark, classifier, large_types
):
    messages = ["", "", None, None, "a b", "x " * 50_000 + "ab", "k " * 5000]
    arrow_prefix = "spark.sql.execution.arrow"
    with override_spark_conf(
        spark,
        {
            f"{arrow_prefix}.maxRecordsPerBatch": "2",
            f"{arrow_prefix}.useLargeVarTypes": large_types,
        },
    ):
        predictions_df = with_prediction(
            create_messages_df(spark, messages).coalesce(1), classifier
        )
        assert_rows_equal(
            predictions_df, map(compute_expected_prediction, messages), tolerance=0
        )


def test_rejects_model_over_size_limit(spark):
    with override_spark_conf(spark, {linear.MODEL_LIMIT_SETTING: "500"}), pytest.raises(
        ValueError, match="more than 500 bytes"
    ):
        linear.word_weight_classifier(
            create_df(spark, "word string, weight int", WEIGHTS.items())
        )


def test_baseline_scorer_depends_only_on_text_and_seed(spark):
    messages = ["", "hi", "hi", "Hi", "hi ", "🎉"]
    for seed in (7, 8):
        uniform_values = [
            int(hashlib.md5(f"{seed}:{message}".encode()).hexdigest()[:8], 16) / 2**32
            for message in messages
        ]
        expected = [
            (message, float(np.float32(2 * u - 1)))
            for message, u in zip(messages, uniform_values, strict=True)
        ]
        assert_rows_equal(
            with_sentiment(create_messages_df(spark, messages), baseline_scorer(seed)),
            expected,
            tolerance=0,
        )


def test_batch_classifier_deduplicates_texts_and_skips_nulls(spark):
    def load_model():
        def predict(batch):
            assert len(batch) == len(set(batch))
            return [(message.upper(), 0.75) for message in batch]

        return predict

    messages_df = create_messages_df(
        spark, ["negative", "neutral", "negative", None, "positive"]
    ).coalesce(1)
    assert_rows_equal(
        with_sentiment(messages_df, as_scorer(batch_classifier(load_model))),
        [
            ("negative", -0.75),
            ("negative", -0.75),
            ("neutral", 0.75),
            ("positive", 0.75),
            (None, None),
        ],
    )


def test_worker_caches_model_across_tasks(spark):
    def load_model():
        instance_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda batch: [(instance_id, 0.5)] * len(batch)

    messages_df = spark.range(48, numPartitions=48).selectExpr("string(id) AS message")
    instance_ids = {
        row.label
        for row in with_prediction(messages_df, batch_classifier(load_model)).collect()
    }
    assert (
        len(instance_ids)
        == len({instance_id.split()[0] for instance_id in instance_ids})
        < 48
    )
