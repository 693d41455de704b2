"""Merging, ingesting and incremental loading. The chat lines are made up for the tests."""

import hashlib
from itertools import count

import pytest
from pyspark import TaskContext

from chatmood.jobs import ingest
from chatmood.jobs.user_store import UserProfileStore
from chatmood.models.scoring import as_scorer, batch_classifier
from chatmood.operators.parsing import LineCounts
from tests.helpers import (
    assert_rows_equal,
    digest,
    create_df,
    make_log_line,
    override_spark_conf,
    write_files,
)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def load_model():
        call_counter = count()

        def predict(texts):
            if next(call_counter) == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            return [("POSITIVE", 0.5)] * len(texts)

        return predict

    lines = "".join(
        f"{make_log_line('a', 'ann', str(i))}\ncut off\n" for i in range(100)
    )
    logs_dir = write_files(tmp_path / "logs", {"a-1.txt": lines, "a-2.txt": lines})
    table_path = str(tmp_path / "table")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        counts = ingest.ingest_chat_logs(
            spark, logs_dir, table_path, as_scorer(batch_classifier(load_model))
        )
    assert counts == LineCounts(messages=200, invalid=200)
    assert_rows_equal(
        ingest.read_messages(spark, table_path).select("message"),
        [(str(i),) for i in range(100)] * 2,
    )


def test_store_writes_truncated_hashes_and_deduplicates_against_full_hashes(
    spark, tmp_path
):
    schema = "user_hash string, message string, sentiment float"
    user_hash = digest("ann")
    store = UserProfileStore(spark, str(tmp_path))
    store.merge(1, create_df(spark, schema, [(user_hash, "hi", 0.5)]))
    full_hash_df = create_df(
        spark,
        "user_hash string, text binary",
        [(user_hash, hashlib.sha256(b"hi").digest())],
    )
    full_hash_df.write.parquet(str(tmp_path / "texts" / "batch=0"), mode="overwrite")
    for batch_id in (2, 3):
        store.merge(
            batch_id,
            create_df(spark, schema, [(user_hash, "hi", 0.5), (user_hash, "ho", 0.5)]),
        )
    assert_rows_equal(store.profiles(), [(user_hash, 0.5, 5, 2, 0.4, 1, 3)])
    new_hashes_df = (
        spark.read.parquet(str(tmp_path / "texts"))
        .where("batch > 0")
        .select("text")
        .dropna()
    )
    assert_rows_equal(new_hashes_df, [(hashlib.sha256(b"ho").digest()[:16],)])
