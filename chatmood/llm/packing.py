"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

``split_into_pieces`` tokenizes documents and splits only those longer than a sequence.
``assign_to_sequences`` distributes the pieces into bounded-size groups and bin-packs each group into
as few sequences as it can. ``assemble_sequences`` builds the padded sequences.
"""

import heapq
import math
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatmood.llm.batches import (
    with_computed_columns,
    bytes_and_offsets,
    list_array,
    map_slices,
    lengths_to_offsets,
    get_texts,
)
from chatmood.llm.tokens import SLICE_BYTES, TextEncoder
from chatmood.operators.ranking import with_row_number
from chatmood.scratch import materialize
from chatmood.shipping import distribute_package

GROUP_PIECES = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

_NEARLY_FULL_RATIO = 0.97

# One bin of a partial partition: (total load, item indices).
Bin = tuple[int, list[int]]


def split_into_pieces(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``, where ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields only ``end_id``. Every row is treated as a separate document,
    even if it is a duplicate or has a null id. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        encoded = encoder.value.encode(get_texts(batch))
        ids = np.insert(encoded.values.to_numpy(), encoded.offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE
        )
        doc_tokens = encoded.value_lengths().to_numpy() + 1
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        start = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        ) * capacity
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": [piece.tobytes() for piece in np.split(ids, length.cumsum()[:-1])],
        }

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return map_slices(
        docs.select("doc_id", "text"), tokenize_and_split, schema, size=SLICE_BYTES
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int, max_group_size: int = GROUP_PIECES
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Offsets are contiguous from 0 and no sequence exceeds ``capacity``; sequence ids are not contiguous.
    Pieces are assigned to groups round-robin in hash order, so no group exceeds ``max_group_size`` even
    with duplicate rows, and the layout is independent of the partitioning. Empty input returns no rows.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        lengths = group["length"].to_numpy()
        sequence_id, offset = np.zeros((2, len(group)), np.int64)
        for bin_index, items in enumerate(pack_bins(lengths.tolist(), capacity)):
            sequence_id[items] = bin_index
            offset[items] = lengths[items].cumsum() - lengths[items]
        sequence_id += group["group"][0].as_py() * max_group_size
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_id, "offset": offset}
        )

    distribute_package(pieces.sparkSession)
    piece_struct = struct("*").alias("piece")
    row_id = monotonically_increasing_id().alias("row")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(piece_struct, row_id)
    )
    key_cols = ("doc_id", "start", "length")
    piece_keys = indexed_pieces.select(
        "row", *(col("piece")[name].alias(name) for name in key_cols)
    )
    ranked = with_row_number(piece_keys, [xxhash64(*key_cols), *key_cols, "row"])
    group_id = col("place") % max(1, math.ceil(indexed_pieces.count() / max_group_size))
    groups = ranked.select("row", "length", "place", group_id.alias("group")).groupBy(
        "group"
    )
    assignments = groups.applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    return indexed_pieces.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return ``sequence_id, doc_ids, lengths, input_ids``, padded to ``capacity`` unless the length is a power of two."""

    def unpack_ids(batch: pa.RecordBatch) -> dict:
        data, offsets = bytes_and_offsets(batch["ids"])
        return {
            "input_ids": list_array(
                data.view(TOKEN_ID_DTYPE).astype(np.int32),
                offsets // TOKEN_ID_DTYPE.itemsize,
            )
        }

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    sequences = sequences.select(
        "sequence_id", "pieces.doc_id", "pieces.length", concatenated_ids
    )
    sequences = sequences.toDF("sequence_id", "doc_ids", "lengths", "ids")
    length = size("input_ids")
    padding = array_repeat(
        lit(pad_id), when(bit_count(length) == 1, 0).otherwise(capacity - length)
    )
    unpacked = with_computed_columns(
        sequences, unpack_ids, "input_ids array<int>", drop=["ids"], by="ids"
    )
    return unpacked.withColumn("input_ids", concat("input_ids", padding))


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices, starting from the lower bound on the bin count.

    While any bin overflows, nearly full bins are closed and the remaining items are rebalanced.
    The bin count grows to make up for unused space in closed bins, or by enough to hold the
    overflow if no bin could be closed.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens cannot fit a sequence of {capacity}."
        )
    closed_bins, pending, extra_bins = [], list(range(len(lengths))), 0
    while pending:
        sizes = [lengths[item] for item in pending]
        bins = balance_bins(
            sizes, max(1, math.ceil(sum(sizes) / capacity)) + extra_bins
        )
        overflow = sum(load - capacity for load, _ in bins if load > capacity)
        remaining = []
        for load, positions in bins:
            items = [pending[position] for position in positions]
            if not overflow or _NEARLY_FULL_RATIO * capacity <= load <= capacity:
                closed_bins.append(items)
            else:
                remaining += items
        extra_bins = (
            extra_bins + math.ceil(overflow / capacity)
            if len(remaining) == len(pending)
            else 0
        )
        pending = remaining
    return closed_bins


def balance_bins(lengths: Sequence[int], n_bins: int) -> list[Bin]:
    """Split items into bins of near-equal load using the largest differencing method.

    Each item starts as its own partition. The two partitions with the largest difference between
    their maximum and minimum bin load are merged, pairing heaviest with lightest, until one remains.
    A partition is a heap of only its non-empty bins, so merge cost scales with the smaller side.
    """
    partitions = [
        (-length, item, [(length, [item])]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    max_loads = list(lengths)
    while len(partitions) > 1:
        (_, partition_id, larger), (_, other_id, smaller) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort()
        # Only the lightest bins on each side need merging; the rest pair with empty bins on the other side.
        lightest = [
            heapq.heappop(larger) for _ in range(len(larger) + len(smaller) - n_bins)
        ]
        max_loads[partition_id] = max(max_loads[partition_id], max_loads[other_id])
        for load, items in smaller:
            if lightest:
                other_load, other_items = lightest.pop()
                load = load + other_load
                items = other_items + items
                max_loads[partition_id] = max(max_loads[partition_id], load)
            heapq.heappush(larger, (load, items))
        min_load = larger[0][0] if len(larger) == n_bins else 0
        heapq.heappush(
            partitions, (min_load - max_loads[partition_id], partition_id, larger)
        )
    return partitions[0][2] if partitions else []
