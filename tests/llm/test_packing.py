"""Test sequence packing against a dense largest differencing implementation and by reconstructing documents."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatmood.llm import packing, queries
from chatmood.llm.tokens import resolve_tokenizer_path
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    read_table_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def dense_differencing(lengths, n_bins):
    partitions = [[0] * (n_bins - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(
                a + b
                for a, b in zip(
                    partitions.pop(), reversed(partitions.pop()), strict=True
                )
            )
        )
    return partitions[0]


@pytest.mark.parametrize("n_windows", [1, 2, 3, 17, 80])
def test_balance_bins_matches_largest_differencing_method(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**12), 60)
    bins = packing.balance_bins(lengths, n_windows)
    assert sorted(load for load, _ in bins) == list(
        filter(None, dense_differencing(lengths, n_windows))
    )
    assert all(load == sum(lengths[item] for item in items) for load, items in bins)
    assert sorted(item for _, items in bins for item in items) == list(range(60))


def test_pack_bins_adds_bins_until_all_items_fit():
    assert len(packing.pack_bins([6, 6, 6], 10)) == 3
    assert len(packing.pack_bins([6, 4, 7, 3, 10], 10)) == 3
    assert packing.pack_bins([], 10) == []
    with pytest.raises(ValueError, match="cannot fit"):
        packing.pack_bins([11], 10)


def test_sequences_contain_each_edge_case_piece_exactly_once(
    spark, tokenizer_path, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " ".join(generate_random_words(1, 20_000)),
    ]
    rows = [*enumerate(texts), *[(3, "repeated row")] * 200, (None, "no id")]
    pieces_df = packing.split_into_pieces(
        add_conflicting_columns(create_documents_df(spark, rows)), tokenizer_path, 64, 1
    )
    actual = []
    for _, doc_ids, lengths, token_ids in collect_sorted_rows(
        packing.assemble_sequences(
            packing.assign_to_sequences(pieces_df, 64, 50), 64, pad_id=-1
        )
    ):
        *pieces, padding = np.split(token_ids, np.cumsum(lengths))
        actual += [
            (doc_id, piece.tolist())
            for doc_id, piece in zip(doc_ids, pieces, strict=True)
        ]
        assert padding.tolist() == (
            [] if sum(lengths).bit_count() == 1 else [-1] * (64 - sum(lengths))
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, token_ids[start : start + 64])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), 64)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_sequence_assignment_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, 0, 1 + doc_id * 37 % 90, "kept", "replaced") for doc_id in range(300)
    ]
    pieces_df = create_df(
        spark,
        "doc_id bigint, start bigint, length bigint, row string, offset string",
        rows,
    )
    assert_rows_equal(
        packing.assign_to_sequences(pieces_df.repartition(5), 100, 64),
        collect_sorted_rows(packing.assign_to_sequences(pieces_df, 100, 64)),
    )


def test_query_covers_all_tokens_with_low_padding(spark, medium_dir, ids_of):
    encoded = {
        doc_id: ids_of(text)
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    pieces = collect_sorted_rows(queries.packed_pieces(spark, medium_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, crc, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(encoded[doc_id]))
        assert crc == zlib.crc32(
            np.array(encoded[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_lengths[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-2:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in encoded.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) >= 0.97 * 2048 * len(sequence_lengths)


def test_empty_input(spark):
    assert_rows_equal(queries.packing_plan(create_documents_df(spark, [])), [])
