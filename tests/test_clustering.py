"""Tests for user clustering."""

import numpy as np
import pytest
from chatmood.plans import users
from tests.helpers import collect_sorted_rows, fetch_sql_rows

USERS_SCHEMA = (
    "user_hash string, avg_sentiment double, uniqueness double, total_messages bigint"
)


@pytest.mark.parametrize("dataset", ["medium_dir", "odd_dir"])
def test_clusters_are_compact_and_converged(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = collect_sorted_rows(users.cluster_users(spark, data_dir))
    profiles_sql = (
        "SELECT user_hash, avg_sentiment, uniqueness, total_messages FROM user_stats"
    )
    assert [row[:4] for row in rows] == fetch_sql_rows(data_dir, profiles_sql)

    features = np.array(
        [
            (sentiment, uniqueness, np.log(total))
            for _, sentiment, uniqueness, total, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([row[4] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == cluster_ids
        )
        >= 0.95
    )
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (features**2).sum()
