"""Matching in the scan, for vocabularies too large for a hash table. The chat is made up for the tests."""

import pytest
from chatmood.operators.vocabulary import Vocabulary
from tests.helpers import assert_rows_equal, create_df

QUERIES = [
    "validate_emote_sentiment",
    "emote_sentiment",
    "emote_histogram",
    "emote_leaderboards",
    "emote_name_agreement",
]


def test_tokens_require_exact_match(spark):
    emote_lists = [
        ("a", ["x\0y", "é", "", None, "é"]),
        ("a", ["x"]),
        ("", ["é"]),
        (None, ["x"]),
        ("b", None),
    ]
    messages = [
        ("a", "é x x\0y"),
        ("a", "x\0z e\u0301"),
        ("a", None),
        (None, "x"),
        ("", "é  x"),
        ("b", "x"),
    ]
    vocabulary = Vocabulary(
        create_df(spark, "channel string, emotes array<string>", emote_lists)
    )
    matches_df = vocabulary.matches(
        create_df(spark, "channel string, message string", messages)
    ).drop("message")
    assert_rows_equal(matches_df, [("a", ["x\0y", "é"]), ("a", ["x"]), ("", ["é"])])
