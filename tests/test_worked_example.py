"""Queries on a chat small enough to work out by hand. Names and lines are made up for the tests.

The model is so sure that ``up`` scores 1 and ``down`` -1; a text in which they cancel or are absent scores 0.5.
"""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from chatmood.functions.stats import t_critical_95
from tests.helpers import (
    assert_rows_equal,
    digest,
    create_df,
    make_log_line,
    write_dataset,
)

ANN, BOB, CY = map(digest, ("ann", "bob", "cy"))
MONDAY = date(2023, 5, 1)

LOGS = {
    "a-1.txt": [
        *[make_log_line("a", "ann", "up Pog", "10:00:00")] * 12,
        make_log_line("a", "bob", "down Sad", "10:01:00"),
        make_log_line("a", "ann", "down", "10:02:00"),
        make_log_line("a", "ann", "up down down", "10:03:00"),
        make_log_line("a", "ann", "up Pog", "10:00:00", "2023-05-08"),
        "",
        "cut off",
    ],
    "b-1.txt": [
        make_log_line("b", "bob", "hello Pog", "25:00:00"),
        make_log_line("b", "bob", "down", date="2023-05-02"),
        make_log_line("c", "cy", "down"),
    ],
}

# In channel a, ann's 15 messages sum to 11 and bob's single message scores -1. The mean is 0.625 and each user's
# residuals sum to +/-1.625, so the user-clustered standard error is sqrt(2 * 2 * 1.625^2) / 16.
CHANNEL_A_MARGIN_OF_ERROR = 12.7062 * 3.25 / 16


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = {
        "chat_lines": [
            (name, line_no, line)
            for name, lines in LOGS.items()
            for line_no, line in enumerate(lines)
        ],
        "log_files": [(name, datetime(2023, 5, 9)) for name in ("a-1.txt", "d-1.txt")],
        "channel_metadata": [(name, *["1"] * 7) for name in ("A", "b", "B")],
        "emote_lists": [("a", "['Pog', 'Sad']"), ("b", "['Pog']"), ("c", "[]")],
        "model_weights": [("up", 100_000), ("down", -100_000)],
        "labeled_messages": [
            (1, "so Sad Sad", "NEGATIVE"),
            (2, "Pog", "UNSURE"),
            (3, "Pog!", "POSITIVE"),
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("worked"), tables)


def test_t_critical_values_match_reference_table(spark):
    expected = [
        (1, 12.7062),
        (4, 2.7764),
        (10, 2.2281),
        (11, 2.2010),
        (30, 2.0423),
        (1000, 1.9623),
        (0, None),
    ]
    df = create_df(spark, "degrees bigint, t double", expected)
    assert_rows_equal(
        df.select("degrees", t_critical_95(col("degrees"))), expected, tolerance=5e-5
    )
