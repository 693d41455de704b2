"""Term vectors and the search for their neighbours. The chat texts are made up for the tests."""

import random

import numpy as np
import pytest
from chatmood.operators.joins import BROADCAST_LIMIT_SETTING
from chatmood.plans import emotes
from tests.helpers import collect_sorted_rows, override_spark_conf, fetch_sql_rows

VECTORS_SCHEMA = "name string, vector array<float>"
MESSAGES_SCHEMA = "channel string, message string"
EMOTE_LISTS_SCHEMA = "channel string, emotes array<string>"


def generate_clustered_vectors(prefix, count, seed):
    centroids = np.random.default_rng(0).normal(size=(20, 16))
    rng = np.random.default_rng(seed)
    vectors = centroids[rng.integers(20, size=count)] + rng.normal(
        scale=0.6, size=(count, 16)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    return [(f"{prefix}{i}", vector.tolist()) for i, vector in enumerate(vectors)]


def brute_force_knn(queries, candidates, k):
    matrix = np.array([vector for _, vector in candidates])
    for query, vector in queries:
        similarity = matrix @ vector
        for rank, index in enumerate(np.argsort(-similarity)[:k], 1):
            yield query, rank, candidates[index][0], similarity[index]


@pytest.fixture(params=["1", "100000000"], ids=["cells", "broadcast"])
def either_search(spark, request):
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: request.param}):
        yield


def test_neighbour_weights_correlate_with_emote_sentiment(spark, medium_dir):
    """Embeddings are trained without the sentiment model, so agreement with it suggests they capture semantics."""
    weights = dict(fetch_sql_rows(medium_dir, "FROM model_weights"))
    sentiment_by_emote = dict(
        fetch_sql_rows(
            medium_dir,
            "SELECT emote, avg_sentiment FROM emote_sentiment WHERE n_messages >= 50",
        )
    )
    neighbours = collect_sorted_rows(
        emotes.emote_embedding_neighbours(spark, medium_dir)
    )
    mean_neighbour_weights = [
        np.mean([weights.get(row[2], 0) for row in neighbours if row[0] == emote])
        for emote in sentiment_by_emote
    ]
    assert (
        np.corrcoef(mean_neighbour_weights, list(sentiment_by_emote.values()))[0, 1]
        >= 0.4
    )
