"""Test the token ledger's incremental totals against a full recomputation."""

import random
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chatmood.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from chatmood.llm.token_counts import TokenLedger, build_deletes, build_upserts
from chatmood.llm.tokens import count_tokens, resolve_tokenizer_path
from chatmood.sources import filesystem
from tests.helpers import (
    create_arrow_table,
    assert_rows_equal,
    snapshot_files,
    create_df,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"


def compute_expected_counts(rows):
    n_docs, n_tokens = Counter(), Counter()
    for *group_key, count in rows:
        n_docs[*group_key] += 1
        n_tokens[*group_key] += count or 0
    return [
        (*group_key, n_docs[group_key], n_tokens[group_key]) for group_key in n_docs
    ]


@pytest.mark.parametrize("balance_every", [2, 32])
def test_totals_reflect_random_upserts_and_deletes(spark, tmp_path, balance_every):
    rng = random.Random(1)
    rows_by_version = {"v1": [], "v2": []}
    ledger = TokenLedger(spark, str(tmp_path / "tokens [new]"), balance_every)
    column_values = (
        [None, *range(25)],
        ["web", "books", None],
        ["en", None],
        [None, 0, 7, 10**12],
    )
    assert_rows_equal(ledger.totals(), [])
    for batch_index, version in enumerate(["v1", "v2", "v1", "v1"]):
        upsert_rows, delete_rows = (
            [tuple(map(rng.choice, column_values)) for _ in range(size)]
            for size in (15, 6)
        )
        upserts_df = build_upserts(
            add_conflicting_columns(create_df(spark, TOKEN_COUNTS_SCHEMA, upsert_rows)),
            version,
        )
        assert ledger.commit(
            f"day/{batch_index}",
            upserts_df.union(
                build_deletes(
                    create_df(spark, TOKEN_COUNTS_SCHEMA, delete_rows), version
                )
            ),
        )
        changed_ids = {row[0] for row in upsert_rows + delete_rows}
        rows_by_version[version] = [
            row for row in rows_by_version[version] if row[0] not in changed_ids
        ] + upsert_rows
        current_rows = (
            (source, lang, name, count)
            for name, rows in rows_by_version.items()
            for _, source, lang, count in rows
        )
        assert_rows_equal(ledger.totals(), compute_expected_counts(current_rows))
    assert ledger.batch_ids() == [f"day/{batch_index}" for batch_index in range(4)]


def test_commit_is_idempotent_across_failures_and_replays(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_df, updated_df = (
        build_upserts(create_df(spark, TOKEN_COUNTS_SCHEMA, [row]), "v1")
        for row in [(1, "web", "en", 5), (1, "web", "de", 8)]
    )
    assert ledger.commit("empty", initial_df.limit(0)) and ledger.commit(
        "first", initial_df
    )
    with (
        patch.object(
            filesystem, "create_file", side_effect=OSError("made up for the test")
        ),
        pytest.raises(OSError),
    ):
        ledger.commit("moved", updated_df)
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 5)])
    assert TokenLedger(spark, str(tmp_path)).commit("moved", updated_df)
    files_before = snapshot_files(tmp_path)
    assert (
        not ledger.commit("first", initial_df)
        and snapshot_files(tmp_path) == files_before
    )
    assert_rows_equal(ledger.totals(), [("web", "de", "v1", 1, 8)])


def test_commit_reads_latest_committed_snapshot_and_skips_older_entries(
    spark, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path), balance_every=2)
    upsert_dfs = [
        build_upserts(
            create_df(spark, TOKEN_COUNTS_SCHEMA, [(1, "web", "en", count)]), "v1"
        )
        for count in (1, 20, 300, 4000)
    ]
    ledger.commit("first", upsert_dfs[0])
    with (
        patch.object(
            filesystem, "create_file", side_effect=OSError("made up for the test")
        ),
        pytest.raises(OSError),
    ):
        ledger.commit("lost", upsert_dfs[1])
    ledger.commit("second", upsert_dfs[2])
    for entry_file in tmp_path.glob("entries/*/*.parquet"):
        entry_file.write_text("corrupted on purpose for the test")
    ledger.commit("third", upsert_dfs[3])
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 4000)])


def test_stream_resumes_without_double_counting_replayed_batch(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    changes_df = build_upserts(
        spark.readStream.schema(TOKEN_COUNTS_SCHEMA).parquet(str(input_dir)), "v1"
    )
    original_commit = ledger.commit

    def write_and_ingest(filename, rows):
        pq.write_table(
            create_arrow_table(TOKEN_COUNTS_SCHEMA, rows), input_dir / filename
        )
        ledger.writer("crawl", changes_df).trigger(
            availableNow=True
        ).start().awaitTermination()

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError("made up for the test")

    with (
        patch.object(ledger, "commit", commit_and_crash),
        pytest.raises(Exception, match="made up for the test"),
    ):
        write_and_ingest("a.parquet", [(1, "web", "en", 5), (2, "web", "en", 7)])
    write_and_ingest("b.parquet", [(1, "web", "de", 8)])
    assert ledger.batch_ids() == ["crawl/0", "crawl/1"]
    assert_rows_equal(
        ledger.totals(), [("web", "en", "v1", 1, 7), ("web", "de", "v1", 1, 8)]
    )


def test_counts_edge_case_texts_with_each_tokenizer(spark, tmp_path):
    rows = [
        (doc_id, f"source{doc_id % 2}", "en", text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    docs = add_conflicting_columns(
        create_df(spark, "doc_id bigint, source string, lang string, text string", rows)
    )
    ledger = TokenLedger(spark, str(tmp_path))
    expected = []
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER):
        ledger.commit(
            name, build_upserts(count_tokens(docs, resolve_tokenizer_path(name)), name)
        )
        tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
        expected += [
            (source, lang, name, len(tokenizer.encode(text or "")))
            for _, source, lang, text in rows
        ]
    assert_rows_equal(ledger.totals(), compute_expected_counts(expected))
