"""Vectorized matching of messages against broadcast emote lists, with one lookup per token."""

from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, zeroifnull

from chatmood.operators.joins import fits_broadcast

# Maximum index overhead per entry, excluding its string: a key, a list id, and the hash and id of a new emote.
_ENTRY_BYTES = 20


def matcher_fits_broadcast(emote_lists: DataFrame) -> bool:
    """Return whether the index built from these ``channel, emotes`` rows is small enough to broadcast."""
    return fits_broadcast(
        emote_lists, _ENTRY_BYTES * zeroifnull(array_size("emotes")).cast("bigint")
    )


def build_list_matcher(emote_lists: DataFrame) -> Callable[[str, str], Column]:
    """Build a UDF of channel and message that returns a sorted array of matched emotes per list with a match.

    ``emote_lists`` has a ``channel`` and its distinct ``emotes`` per row, and must pass ``matcher_fits_broadcast``.
    The index is a few flat arrays, a fraction of the size of an equivalent hash table.
    """

    def hash_strings(strings: pa.Array, salt: int) -> np.ndarray:
        return pd.util.hash_array(
            strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            hash_key=f"{salt:016}",
            categorize=False,
        )

    def build_hash_index(values: pa.Array) -> tuple:
        for salt in count():
            hashes, ids = np.unique(hash_strings(values, salt), return_index=True)
            if len(hashes) == len(values):
                return values.cast(pa.string()), salt, hashes, ids.astype(np.int32)

    def lookup_ids(strings: pa.Array, hash_index: tuple) -> np.ndarray:
        """Return each string's id in the index, or -1. Candidates are found by hash and verified by equality."""
        values, salt, hashes, ids = hash_index
        if not len(values):
            return np.full(len(strings), -1)
        encoded = strings.cast(pa.string()).dictionary_encode()
        candidates = ids.take(
            hashes.searchsorted(hash_strings(encoded.dictionary, salt)), mode="clip"
        )
        verified = pc.if_else(
            pc.equal(values.take(candidates), encoded.dictionary),
            candidates.astype(np.int64),
            -1,
        )
        return verified.take(encoded.indices).fill_null(-1).to_numpy()

    channels, emotes = (column.combine_chunks() for column in emote_lists.toArrow())
    entries = emotes.flatten()
    list_ids = emotes.value_parent_indices().to_numpy().astype(np.int32)
    names = entries.unique().sort()
    channels = channels.dictionary_encode()
    keys = channels.indices.to_numpy().astype(np.int64)[list_ids] * len(names)
    keys += pc.index_in(entries, names).to_numpy()
    order = keys.argsort()
    tables = (
        build_hash_index(channels.dictionary),
        build_hash_index(names),
        keys[order],
        list_ids[order],
    )
    index = emote_lists.sparkSession.sparkContext.broadcast(tables)

    @arrow_udf("array<array<string>>")
    def find_emotes(channel: pa.Array, message: pa.Array) -> pa.Array:
        channel_index, emote_index, sorted_keys, key_list_ids = index.value
        emote_names = emote_index[0]
        tokens = pc.split_pattern(message, " ")
        emote_id = lookup_ids(tokens.flatten(), emote_index)
        row = tokens.value_parent_indices().to_numpy()[emote_id >= 0]
        emote_id = emote_id[emote_id >= 0]
        row, emote_id = np.divmod(
            np.unique(row * len(emote_names) + emote_id), max(len(emote_names), 1)
        )

        # A token produces one hit for each of its channel's lists that contains it.
        probe_keys = (
            lookup_ids(channel, channel_index)[row] * len(emote_names) + emote_id
        )
        end = sorted_keys.searchsorted(probe_keys, "right")
        n_hits = end - sorted_keys.searchsorted(probe_keys)
        token_idx = np.repeat(np.arange(len(probe_keys)), n_hits)
        list_id = key_list_ids[
            np.arange(len(token_idx)) + (end - n_hits.cumsum())[token_idx]
        ]
        hits = np.stack([emote_id[token_idx], list_id, row[token_idx]])
        emote_id, list_id, row = hits[:, np.lexsort(hits)]

        starts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(list_id, prepend=-1))
        per_list = pa.ListArray.from_arrays(
            np.append(starts, len(row)), emote_names.take(emote_id)
        )
        return pa.ListArray.from_arrays(
            row[starts].searchsorted(np.arange(len(message) + 1)), per_list
        )

    return find_emotes
