"""BPE encoding and decoding using a tokenization automaton.

The merges in a ``tokenizer.json`` are compiled once and broadcast; the lookup tables scale with the
vocabulary, not the corpus. The ``tokenizers`` library handles only normalization and pre-tokenization,
so its Unicode rules apply exactly. Encoding runs in the scan stage and needs no shuffle.
"""

import json
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chatmood.llm.automaton import TokenAutomaton
from chatmood.llm.batches import (
    with_computed_columns,
    concatenate_lists,
    list_array,
    lengths_to_offsets,
    get_texts,
)
from chatmood.llm.tokens import (
    CONTEXT_OPTIONS,
    MAX_CACHE_BYTES,
    SLICE_BYTES,
    TextEncoder,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BpeCodec:
    """Encode and decode DataFrames, matching ``tokenizers`` without adding or skipping special tokens.

    Each input row, including duplicates, produces one output row; empty input produces empty output.
    Null texts and ID lists are treated as empty, and long texts are not truncated. Other columns pass
    through unless an output column has the same name.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: Path | str):
        path = Path(tokenizer_path)
        self._encoder = spark.sparkContext.broadcast(
            _compile_encoder(path, path.stat().st_mtime_ns)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its token ``ids``."""
        encoder = self._encoder

        def encode_batch(batch: pa.RecordBatch) -> dict:
            return {"ids": encoder.value.encode(get_texts(batch))}

        return with_computed_columns(
            docs, encode_batch, "ids array<int>", drop=["text"], size=SLICE_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, skipping null and unknown IDs."""
        encoder = self._encoder

        def decode_batch(batch: pa.RecordBatch) -> dict:
            return {"decoded": encoder.value.decode(batch["ids"])}

        return with_computed_columns(encoded, decode_batch, "decoded string", by="ids")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
        encoder = self._encoder

        def round_trip_batch(batch: pa.RecordBatch) -> dict:
            ids = encoder.value.encode(get_texts(batch))
            return {"ids": ids, "decoded": encoder.value.decode(ids)}

        return with_computed_columns(
            docs,
            round_trip_batch,
            "ids array<int>, decoded string",
            drop=["text"],
            size=SLICE_BYTES,
        )


class AutomatonEncoder(TextEncoder):
    """A byte-level BPE ``TextEncoder`` that tokenizes words with a ``TokenAutomaton``."""

    def __init__(self, path: Path | str, max_cache_bytes: int = MAX_CACHE_BYTES):
        super().__init__(path, max_cache_bytes)
        config = json.loads(self._definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in CONTEXT_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"{path} is not a plain BPE tokenizer: {unsupported or model['type']}."
            )

        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(
            token
            for token in vocabulary
            if len(token) == 1 and token + word_suffix in vocabulary
        )
        symbols = [*alphabet, *(char + word_suffix for char in alphabet if word_suffix)]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._automaton = TokenAutomaton(symbols, merges)
        self._alphabet = np.array([ord(char) for char in alphabet])
        self._word_end_shift = len(symbols) - len(alphabet)
        self._id_of_label = np.array(
            [vocabulary[label] for label in self._automaton.labels], np.int32
        )

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_label = {
            token_id: label
            for label, token_id in (vocabulary | self._special_ids).items()
        }
        self._label_of_id = pa.array(
            [id_to_label.get(token_id) for token_id in range(max(id_to_label) + 1)]
        )
        # Drop the vocabulary and merges: workers only need the library's text processing rules.
        self._definition = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Map IDs to tokens and join them with the tokenizer's decoder, or with spaces if it has none."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        labels = self._label_of_id.take(
            pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._label_of_id))
            )
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if labels.null_count:
            labels, offsets = (
                labels.drop_null(),
                lengths_to_offsets(labels.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        token_lists = list_array(labels, offsets)
        if decoder := self._tokenizer.decoder:
            return pa.array(
                [decoder.decode(tokens.as_py()) for tokens in token_lists], pa.string()
            )
        return pc.binary_join(token_lists, " ")

    @cached_property
    def _split(self):
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        return lambda text: [
            word for word, _ in pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words, special_ids, chunk_offsets = [], {}, [0]
        for chunk in chunks:
            for position, segment in enumerate(self._special.split(chunk)):
                if position % 2:
                    special_ids[len(words)] = self._special_ids[segment]
                    words.append(chr(self._alphabet[0]))
                else:
                    words += self._split(segment)
            chunk_offsets.append(len(words))
        # Each special token has a one-symbol placeholder, which encodes to a single ID that is overwritten here.
        ids, offsets = self._encode_words(words)
        ids[offsets[list(special_ids)]] = list(special_ids.values())
        return concatenate_lists(list_array(ids, offsets), np.array(chunk_offsets))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        if not np.isin(code_points, self._alphabet).all():
            raise ValueError(
                "The tokenizer's vocabulary lacks a character of the text; it is not byte-level."
            )
        symbols = np.searchsorted(self._alphabet, code_points)
        symbols[offsets[1:] - 1] += self._word_end_shift
        labels, label_offsets = self._automaton.paths(symbols, offsets)
        return self._id_of_label[labels], label_offsets


@lru_cache(maxsize=2)
def _compile_encoder(path: Path, mtime_ns: int) -> AutomatonEncoder:
    """Build the encoder for a tokenizer file. ``mtime_ns`` invalidates the cache when the file changes."""
    return AutomatonEncoder(path)
