"""Storing messages and profiling their users. The chat is made up for the tests."""

import pyarrow.parquet as pq
import pytest

from chatmood.jobs import ingest
from chatmood.models.scoring import baseline_scorer
from chatmood.operators import profiles
from chatmood.operators.joins import HotKeys
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    make_log_line,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def logs(tmp_path):
    lines = [make_log_line("a", f"user{n % 20}", f"text {n % 3}") for n in range(200)]
    return write_files(
        tmp_path / "logs",
        {"a-1.txt": "\n".join(lines), "a-2.txt": "\n".join(lines[:150])},
    )


@pytest.fixture
def table(spark, tmp_path, logs):
    ingest.ingest_chat_logs(spark, logs, str(tmp_path / "table"), baseline_scorer())
    return tmp_path / "table"


def test_only_low_cardinality_columns_are_dictionary_encoded(table):
    row_groups = [
        metadata.row_group(0)
        for metadata in map(pq.read_metadata, table.glob("part-*"))
        if metadata.num_rows
    ]
    columns = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    dictionary_encoded = {
        column.path_in_schema for column in columns if column.has_dictionary_page
    }
    assert dictionary_encoded == {"log_date", "channel", "sentiment"}


@pytest.mark.parametrize("bot", ["sha2('bot', 224)", "'bot'", "NULL"])
def test_skew_handling_applies_only_to_hot_users(spark, bot):
    messages_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {bot}, sha2(string(nullif(id % 997, 5)), 224)) AS user_hash",
        "string(nullif(id % 23, 7)) AS message",
        "float(nullif(id % 5, 2) / 4) AS sentiment",
    )
    hot_df, non_hot_df = HotKeys(messages_df, "user_hash").split(messages_df)
    assert_rows_equal(
        hot_df, collect_sorted_rows(messages_df.where(f"user_hash <=> {bot}"))
    )
    assert hot_df.count() + non_hot_df.count() == 30_000

    user_stats_df = profiles.user_stats(messages_df, stored=True)
    assert get_executed_plan(user_stats_df).count("Exchange hashpartitioning") == 3
    assert_rows_equal(
        user_stats_df, collect_sorted_rows(profiles.user_stats(messages_df))
    )
