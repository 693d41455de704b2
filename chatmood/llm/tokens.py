"""Text tokenization with a per-worker cache of token IDs for each distinct word.

Tokenizers that split on whitespace encode each word independently. Splitting texts into word chunks
and caching their IDs reproduces the tokenizer's exact output at a fraction of the cost.
"""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chatmood.llm.batches import (
    with_computed_columns,
    to_object_array,
    bytes_and_offsets,
    concatenate_lists,
    list_array,
    lengths_to_offsets,
    get_texts,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SLICE_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 24 * 2**20

# Options that make special token matching depend on the surrounding text.
CONTEXT_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_CHUNKS_PER_CALL = 128

# Split regex of lowercasing tokenizers with end-of-word markers. Like the byte-level regex, it never looks past a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 whitespace characters, and a lookup table of the byte pairs that can end a multibyte one.
_SPACES = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(2**16),
    [int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1],
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class ChunkCache:
    """Cache of token IDs by chunk. Evicts the least frequently used entries when it exceeds ``max_bytes``."""

    def __init__(
        self, encode_chunks: Callable[[list[str]], pa.ListArray], max_bytes: int
    ):
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def ids_of(self, chunks: pa.StringArray) -> pa.ListArray:
        """Return the token IDs of each chunk, encoding any cache misses.

        Cached chunks are probed against the input chunks. The reverse lookup would need a
        hash table several times the size of the cache.
        """
        encoded = chunks.dictionary_encode()
        positions = pc.index_in(self._chunks, encoded.dictionary)
        cache_idx = np.full(len(encoded.dictionary), -1, np.int32)
        cache_idx[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._chunks) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(to_object_array(misses).tolist())]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_idx] += np.bincount(encoded.indices, minlength=len(cache_idx))
        token_ids = self._ids.take(cache_idx).take(encoded.indices)
        while self._chunks.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._uses
        ):
            top_idx = np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
            self._chunks, self._ids, self._uses = (
                self._chunks.take(top_idx),
                self._ids.take(top_idx),
                self._uses[top_idx],
            )
        return token_ids


class TextEncoder:
    """Encoder that matches the ``tokenizers`` library without added special tokens, truncation or padding.

    Meant to be broadcast: it embeds the tokenizer definition, and each worker keeps one tokenizer and one cache.
    """

    def __init__(self, path: Path | str, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._remembered_bytes = max_cache_bytes
        config = json.loads(self._definition)
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._cuts = _word_boundaries(special_tokens) & _can_split_on_words(config)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token IDs of each text. Texts must be non-null."""
        data, offsets = bytes_and_offsets(texts)
        bounds = self._chunk_bounds(data, offsets)
        chunks = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return concatenate_lists(
            self._memory.ids_of(chunks), np.searchsorted(bounds, offsets)
        )

    def _chunk_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[1:-1] = self._cuts.ravel()[byte_pairs]
        is_boundary[2:-1] &= ~_IS_MULTIBYTE_SPACE_SUFFIX[byte_pairs[:-1]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    @cached_property
    def _memory(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks, self._remembered_bytes)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


def count_tokens(docs: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with ``n_tokens``. A null text has zero tokens."""
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> dict:
        return {"n_tokens": encoder.value.encode(get_texts(batch)).value_lengths()}

    return with_computed_columns(
        docs, compute, "n_tokens bigint", drop=["text"], size=SLICE_BYTES
    )


def _word_boundaries(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that have a word boundary between them.

    A boundary occurs where whitespace follows non-whitespace, or punctuation follows a letter or digit.
    The caller must exclude positions where the first byte ends a multibyte whitespace character.
    """
    non_space_bytes = [byte for byte in range(256) if bytes([byte]) not in _SPACES]
    alphanumeric = (string.ascii_letters + string.digits).encode()
    is_boundary = np.zeros((256, 256), bool)
    for before, after in (
        (non_space_bytes, b" \t\r\n"),
        (alphanumeric, string.punctuation.encode()),
    ):
        is_boundary[np.ix_(list(before), list(after))] = True
    for token in special_tokens:
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary


def _can_split_on_words(config: dict) -> bool:
    """Return whether splitting between words is known to preserve token IDs. If not, texts are encoded whole."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    drops_spaces = first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([collapse_spaces] if drops_spaces else []),
    ]

    def is_byte_level(step: dict) -> bool:
        return step.get("type") == "ByteLevel" and not step["add_prefix_space"]

    def is_context_independent(token: dict) -> bool:
        has_space = any(map(str.isspace, token["content"]))
        return not (has_space or any(token[option] for option in CONTEXT_OPTIONS))

    return (
        (drops_spaces or (is_byte_level(first) and first.get("use_regex", True)))
        and all(map(is_byte_level, rest))
        and all(
            step in safe_normalizers
            for step in normalizer.get("normalizers", [normalizer])
        )
        and all(map(is_context_independent, config["added_tokens"]))
    )
