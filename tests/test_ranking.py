"""Tests for top-k lists and global ranking."""

import random
from itertools import accumulate

import pytest

from chatmood.operators import ranking
from tests.helpers import assert_rows_equal, create_df, override_spark_conf

RNG = random.Random(1)
ROWS = [(f"key{i}", RNG.choice([1, 1, 1, 2, 3, 50])) for i in range(2000)]
SORTED_ROWS = sorted(ROWS, key=lambda row: (-row[1], row[0]))
SORT_COLUMNS = ("n", "key")


@pytest.fixture
def table(spark):
    """Yield the test DataFrame with AQE coalescing disabled, so its eight range partitions are not merged into one."""
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_df(spark, "key string, n bigint", ROWS)


def test_row_numbers_are_consecutive_across_partitions(table):
    ranked_df = ranking.with_row_number(table, ranking.highest_first(*SORT_COLUMNS))
    assert len(ranked_df.inputFiles()) == 8
    assert_rows_equal(
        ranked_df, [(*row, row_number) for row_number, row in enumerate(SORTED_ROWS, 1)]
    )


def test_running_counts_accumulate_across_partitions(table):
    totals = accumulate(n for _, n in SORTED_ROWS)
    assert_rows_equal(
        ranking.with_running_count(
            table, ranking.highest_first(*SORT_COLUMNS), "n", "so_far"
        ),
        [(*row, total) for row, total in zip(SORTED_ROWS, totals, strict=True)],
    )


def test_drop_last_rows_handles_any_size(table):
    sizes = [0, 1, 700, 2000, 2001]
    assert_rows_equal(
        ranking.drop_last_rows(table, ranking.highest_first(*SORT_COLUMNS), sizes),
        [
            (size, *row)
            for size in sizes
            for row in SORTED_ROWS[: max(0, len(ROWS) - size)]
        ],
    )


def test_breaks_ties_by_code_point_and_sorts_nulls_last(spark):
    sentiment_df = create_df(
        spark,
        "emote string, avg_sentiment double",
        [("🎉", 0.5), ("＾", 0.5), ("a", 0.5), ("B", None)],
    )
    assert_rows_equal(
        ranking.sentiment_leaderboards(sentiment_df, "emote", k=2).drop(
            "avg_sentiment"
        ),
        [
            (polarity, *row)
            for polarity in ("positive", "negative")
            for row in [(1, "a"), (2, "＾")]
        ],
    )
