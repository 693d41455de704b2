"""Totals per emote, for vocabularies too large for an index. The chat is made up for the tests."""

import pytest

from chatmood.models.scoring import as_scorer, batch_classifier
from chatmood.operators import emotes
from chatmood.operators.joins import BROADCAST_LIMIT_SETTING
from chatmood.operators.vocabulary import Vocabulary
from tests.helpers import assert_rows_equal, create_df, override_spark_conf

QUERIES = [
    "validate_emote_sentiment",
    "emote_sentiment",
    "emote_histogram",
    "emote_leaderboards",
    "emote_name_agreement",
]

EMOTE_LISTS_SCHEMA = "channel string, emotes array<string>"


def test_scores_each_message_once_with_few_false_positives(spark):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(len(texts))
        return [("POSITIVE", 0.5)] * len(texts)

    messages_df = spark.range(2000).selectExpr(
        "'a' AS channel", "concat(if(id < 40, 'E1 E2 ', ''), id) AS message"
    )
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        vocabulary = Vocabulary(
            create_df(
                spark, EMOTE_LISTS_SCHEMA, [("a", [f"E{n}" for n in range(2000)])]
            )
        )
        totals_df = emotes.emote_totals(
            messages_df, vocabulary, as_scorer(batch_classifier(lambda: predict))
        )
        assert_rows_equal(totals_df, [("E1", 40, 20.0), ("E2", 40, 20.0)])
    assert 40 <= scored_count.value < 70


def test_false_positives_from_saturated_filter_are_not_counted(spark, monkeypatch):
    monkeypatch.setattr("chatmood.operators.list_filter._ENTRIES_PER_WORD", 10**6)
    emote_lists = [
        ("a", ["x\0y", "é", "", None, "é"]),
        ("a", ["x", "é"]),
        ("", ["é"]),
        (None, ["x"]),
        ("b", None),
    ]
    messages = [
        ("a", "é x x\0y é"),
        ("a", "x\0z é"),
        ("a", None),
        (None, "x é"),
        ("", "é  x"),
        ("b", "x"),
    ]
    messages_df = create_df(
        spark, "channel string, message string", messages
    ).selectExpr("*", "float(0.5) AS sentiment")
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: "8"}):
        vocabulary = Vocabulary(
            create_df(
                spark,
                EMOTE_LISTS_SCHEMA,
                [*emote_lists, ("c", [f"E{n}" for n in range(500)])],
            )
        )
        assert vocabulary.candidates(messages_df).count() == 5
        assert_rows_equal(
            emotes.emote_totals(messages_df, vocabulary, None),
            [("é", 3, 1.5), ("x", 1, 0.5), ("x\0y", 1, 0.5)],
        )
