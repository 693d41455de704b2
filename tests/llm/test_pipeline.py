"""The stages of the corpus pipeline, on a corpus with a planted case for each. All texts are made up for the tests."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chatmood.llm import near_dedup, quality, queries
from chatmood.llm.batches import SLICE_SIZE
from chatmood.llm.tokens import resolve_tokenizer_path
from chatmood.scratch import materialize
from tests.helpers import create_arrow_table, create_df, collect_sorted_rows
from tests.llm.corpus import generate_random_words, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "\nSubscribe to our newsletter"


def generate_text(seed, n_words=120):
    return " ".join(generate_random_words(seed, n_words))


CLEAN_DOCS = {
    **{doc_id: generate_text(doc_id) + FOOTER for doc_id in range(40)},
    40: generate_text(40, 30_000),
    None: generate_text(41),
}
BAD_DOCS_BY_STAGE = {
    "quality_rules": {100: None, 101: "", 102: "too short", 103: "spam and eggs " * 50},
    "toxicity": {
        doc_id: f"{generate_text(doc_id)} idiot" for doc_id in range(200, 220)
    },
    "exact_dedup": {
        300: generate_text(1).replace(" ", "  "),
        301: generate_text(2) + FOOTER,
    },
    "near_dedup": {400: f"{generate_text(3)} more", 401: generate_text(4).upper()},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_DOCS.items(),
        (5, CLEAN_DOCS[5]),
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs.items()),
    ]
    rows = [
        (doc_id, text, None, "site" if doc_id != 40 else None, None)
        for doc_id, text in texts
    ]
    pq.write_table(
        add_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).toArrow(),
        corpus_dir / "documents.parquet",
    )
    labels = [
        (doc_id, int(doc_id in BAD_DOCS_BY_STAGE["toxicity"])) for doc_id, _ in texts
    ]
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir, monkeypatch):
    stage_outputs = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        stage_outputs.append(
            (materialized_df.columns, collect_sorted_rows(materialized_df))
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *BAD_DOCS_BY_STAGE,
        "packing",
    ]
    remaining_ids = {
        *CLEAN_DOCS,
        *(doc_id for bad_docs in BAD_DOCS_BY_STAGE.values() for doc_id in bad_docs),
    }
    for bad_docs, (columns, rows) in zip(
        BAD_DOCS_BY_STAGE.values(), stage_outputs[:-1], strict=True
    ):
        remaining_ids -= set(bad_docs)
        assert {row[0] for row in rows} == remaining_ids
        assert columns == spark.read.parquet(f"{data_dir}/documents.parquet").columns
        assert all(
            FOOTER not in text and n_chars == len(text)
            for _, text, _, _, n_chars, *_ in rows
        )
    assert [doc_id for doc_id, start, *_ in pieces if start == 0] == list(CLEAN_DOCS)


def test_build_resumes_after_failure_and_packs_clean_documents(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "corpus [v1]")
    injected_error = OSError("made up for the test")
    with patch.object(
        near_dedup, "drop_near_copies", side_effect=injected_error
    ), pytest.raises(OSError):
        corpus_pipeline.build(spark, data_dir, output_dir)
    with patch.object(quality, "drop_low_quality", side_effect=injected_error):
        output_paths = corpus_pipeline.build(spark, data_dir, output_dir)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_TOKENIZER)))
    pieces_by_doc = {}
    for _, doc_ids, lengths, token_ids in collect_sorted_rows(
        pq.read_table(output_paths["sequences"])
    ):
        assert len(token_ids) == 2048 or len(token_ids).bit_count() == 1
        for doc_id, length in zip(doc_ids, lengths, strict=True):
            pieces_by_doc.setdefault(doc_id, []).append(list(token_ids[:length]))
            token_ids = token_ids[length:]
        assert set(token_ids) <= {queries.PAD_ID}
    assert set(pieces_by_doc) == set(CLEAN_DOCS)
    for doc_id, text in CLEAN_DOCS.items():
        token_ids = [
            *tokenizer.encode(text.removesuffix(FOOTER), add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT_ID,
        ]
        assert sorted(pieces_by_doc[doc_id]) == sorted(
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert materialize(
        stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), data_dir)
    ).isEmpty(), name


@pytest.mark.parametrize("name", ["quality_rules", "toxicity", "near_dedup", "packing"])
def test_stage_splits_large_partition_into_small_arrow_batches(
    spark, data_dir, monkeypatch, name
):
    texts = [generate_text(seed, 20_000) for seed in range(30)]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    docs = materialize(docs.coalesce(1))
    n_bytes = spark.sparkContext.accumulator(0)
    n_oversized_batches = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs).mapInArrow
    original_conf = spark.conf.getAll

    def record_batch_size(batch):
        n_bytes.add(batch.nbytes)
        n_oversized_batches.add(batch.nbytes > 2 * SLICE_SIZE)
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert result_df.select("doc_id").distinct().count() == len(texts)
    assert n_bytes.value >= sum(map(len, texts)) > 3 * SLICE_SIZE
    assert n_oversized_batches.value == 0
    assert spark.conf.getAll == original_conf


def test_result_is_bound_to_caller_session(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    assert corpus_pipeline.run(spark, data_dir).sparkSession is spark
