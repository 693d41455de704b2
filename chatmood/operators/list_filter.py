"""Vectorized Bloom filter that finds candidate emotes in messages, broadcasting up to two bytes per entry."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from chatmood.operators.joins import broadcast_limit

# Four entries per 64-bit word of the Bloom filter give a 0.5% false positive rate.
_ENTRIES_PER_WORD = 4
_WORD_BYTES = 8


def list_filter(entries: DataFrame) -> Callable[[str, str], Column] | None:
    """Build a UDF of channel and message that returns one nested array of distinct candidate emotes, or ``[]``.

    ``entries`` has non-null ``channel, emote`` rows. The Bloom filter has no false negatives. Its size is
    capped at ``broadcast_limit``, beyond which the false positive rate rises.
    Returns ``None`` if broadcasting is disabled.
    """
    spark = entries.sparkSession
    max_words = broadcast_limit(spark) // _WORD_BYTES
    if max_words <= 0:
        return None
    n_words = min(max_words, entries.count() // _ENTRIES_PER_WORD + 1)

    def hash_values(encoded: pa.DictionaryArray, salt: int) -> np.ndarray:
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return pd.util.hash_array(distinct, hash_key=f"{salt:016}", categorize=False)[
            encoded.indices.to_numpy()
        ]

    def compute_masks(
        channels: pa.DictionaryArray, tokens: pa.DictionaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's filter word index and a mask of up to four bits, from disjoint bits of one hash."""
        hashes = hash_values(channels, 0) ^ hash_values(tokens, 1)
        bits = [np.uint64(1) << ((hashes >> shift) & 63) for shift in (0, 6, 12, 18)]
        return ((hashes >> 24) % n_words).astype(np.int32), np.bitwise_or.reduce(bits)

    def hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, mask = compute_masks(
                batch["channel"].dictionary_encode(), batch["emote"].dictionary_encode()
            )
            yield pa.record_batch({"word": word_idx, "mask": mask.view(np.int64)})

    entry_masks = entries.mapInArrow(hash_entries, "word int, mask bigint")
    word_masks = entry_masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy().view(np.uint64)
    bloom = spark.sparkContext.broadcast(words)

    @arrow_udf("array<array<string>>")
    def find_candidates(channel: pa.Array, message: pa.Array) -> pa.Array:
        token_lists = pc.split_pattern(message, " ")
        row = token_lists.value_parent_indices().to_numpy()
        tokens = token_lists.flatten().dictionary_encode()
        word_idx, mask = compute_masks(
            channel.fill_null("").dictionary_encode().take(row), tokens
        )
        is_hit = (bloom.value[word_idx] & mask) == mask
        n_distinct = max(len(tokens.dictionary), 1)
        row, token = np.divmod(
            np.unique(row[is_hit] * n_distinct + tokens.indices.to_numpy()[is_hit]),
            n_distinct,
        )

        starts = np.flatnonzero(np.diff(row, prepend=-1))
        per_row = pa.ListArray.from_arrays(
            np.append(starts, len(row)), tokens.dictionary.take(token).cast(pa.string())
        )
        return pa.ListArray.from_arrays(
            row[starts].searchsorted(np.arange(len(message) + 1)), per_row
        )

    return find_candidates
