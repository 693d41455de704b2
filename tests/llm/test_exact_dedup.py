"""Exact deduplication. The texts are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql.functions import length

from chatmood.llm import exact_dedup, queries, sql
from chatmood.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    override_spark_conf,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    add_conflicting_columns,
)

LONG_TEXT = "word " * 400_000
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a b",
            "a \t\nb",
            "a\vb",
            " a b",
            "A b",
            "a\u00a0b",
            LONG_TEXT + "x",
            LONG_TEXT + "y",
            LONG_TEXT + "\nx",
        ]
    ),
    *((doc_id, "hot") for doc_id in range(1000, 3000)),
    *[(50, "twice")] * 2,
    (50, "same id"),
    (None, "a b"),
    (None, "no id"),
]


def brute_force_exact_dedup(rows, hash_fn):
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows
    ]
    groups = {}
    for (doc_id, _), content in zip(rows, normalized_texts, strict=True):
        groups.setdefault(content, []).append(doc_id)
    for content, ids in groups.items():
        keep_id = min(set(ids) - {None}, default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, hash_fn(content))
            for doc_id in ids
        )


@pytest.mark.parametrize("limit", ["1", "1000000"], ids=["shuffled", "broadcast"])
def test_edge_cases_match_brute_force(spark, limit):
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: limit}):
        result_df = exact_dedup.find_exact_duplicates(
            add_conflicting_columns(create_documents_df(spark, ROWS).repartition(4))
        )
        assert_rows_equal(
            result_df,
            brute_force_exact_dedup(
                ROWS, lambda content: hashlib.sha256(content.encode()).hexdigest()
            ),
        )


def test_hash_collisions_are_resolved_by_content(spark):
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(
            create_documents_df(spark, ROWS), salts=3, digest=length
        ),
        brute_force_exact_dedup(ROWS, len),
    )


def test_partial_aggregation_precedes_salted_and_global_shuffles(spark):
    df = create_df(
        spark,
        "row_key struct<doc_id: bigint>, digest string, content string",
        [({"doc_id": 1}, "d", "c")],
    )
    plan = get_executed_plan(exact_dedup._merge_salted_groups(df.repartition(2), 4))
    assert re.search(
        r"(?s)hashpartitioning\(digest#\d+, \d.*hashpartitioning\(digest[^\n]*content.*partial_min",
        plan,
    )


@pytest.mark.parametrize(
    ("salts", "winners"),
    [(64, [(0, 100), (100, 100), (200, 100)]), (2, [(0, 200), (100, 100)])],
)
def test_hot_key_emits_at_most_one_row_per_task(spark, salts, winners):
    df = spark.range(300, numPartitions=3).selectExpr(
        "struct(id AS doc_id) AS row_key", "'d' digest", "'c' content"
    )
    assert_rows_equal(
        exact_dedup._deduplicate_per_salt(df, salts).select("keep_id", "group_size"),
        winners,
    )


def test_keeps_exactly_one_row_per_text(spark):
    rows = [
        (3, "a  b"),
        (2, "a b"),
        (2, "a b"),
        (2, "a b"),
        (3, "c"),
        (None, "d"),
        (None, "d"),
        (5, None),
        (6, ""),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(
        deduped_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [(2, "a b"), (3, "c"), (None, "d"), (5, None)]
        ],
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir),
        medium_dir,
        "documents",
        sql.EXACT_DUPLICATES_SQL,
    )


def test_empty_input(spark):
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(create_documents_df(spark, [])), []
    )
