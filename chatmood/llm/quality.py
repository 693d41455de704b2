"""Quality filtering using per-document statistics and boilerplate removal by cross-document line frequency.

Boilerplate such as menus, footers and notices appears as lines shared by many documents from one host.
The first scan counts distinct documents per host and line, shuffling only hashes. The second removes lines
above the thresholds and rejects documents with too little text left. No text is shuffled as long as the
per-host boilerplate lists can be broadcast; otherwise, large hosts are spread across many tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, sort_array, struct

from chatmood.llm.batches import with_computed_columns, to_object_array, get_texts
from chatmood.llm.columns import pack_rows, unpack_rows
from chatmood.llm.words import Fingerprints, hash_words
from chatmood.operators.joins import join_lookup
from chatmood.scratch import materialize, release_materialized

SYMBOLS = b"#*$%&|<>"

_WHITESPACE = b" \t\n\v\f\r"
_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_removed_lines bigint, n_clean_words bigint, clean_text string"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents and in more than
    ``line_share`` of them. A document fails the base checks if it has fewer than ``min_words`` words, or if more
    than ``repeat_percent`` of its words are in repeated n-grams of ``repeat_window`` words. It is also rejected if
    boilerplate removal leaves fewer than ``min_words`` words, or less than ``remaining_percent`` of the original count.
    """

    line_documents: int = 10
    line_share: float = 0.005
    min_words: int = 20
    repeat_window: int = 8
    repeat_percent: int = 30
    remaining_percent: int = 25


def find_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``host, line_hash, n_documents`` for lines above the thresholds, counted over all documents.

    Lines are compared after normalizing case and whitespace. Documents with the same set of lines
    count once, so a page that was fetched many times is not mistaken for boilerplate.
    Null hosts form their own group. All counts use partial aggregation before the shuffle.
    """

    def hash_lines(batch: pa.RecordBatch) -> dict:
        lines_per_doc = (text.split("\n") for text in to_object_array(get_texts(batch)))
        return {
            "line_hashes": [
                sorted(set(map(_line_hash, lines)) - {None}) for lines in lines_per_doc
            ]
        }

    texts = docs.select(_host_key(docs[host_col]), "text")
    distinct_docs = materialize(
        with_computed_columns(
            texts, hash_lines, "line_hashes array<bigint>", drop=["text"]
        ).distinct()
    )
    host_counts = distinct_docs.groupBy("host_key").agg(
        count("*").alias("host_documents")
    )
    host_counts = materialize(
        host_counts.where(col("host_documents") > thresholds.line_documents)
    )
    postings = distinct_docs.select(
        "host_key", explode("line_hashes").alias("line_hash")
    )
    line_counts = postings.groupBy("host_key", "line_hash").agg(
        count("*").alias("n_documents")
    )
    frequent_lines = materialize(
        line_counts.where(col("n_documents") > thresholds.line_documents)
    )
    exceeds_line_share = col("n_documents") > thresholds.line_share * col(
        "host_documents"
    )
    boilerplate = join_lookup(frequent_lines, host_counts, "host_key").where(
        exceeds_line_share
    )
    boilerplate = materialize(
        boilerplate.select("host_key.host", "line_hash", "n_documents")
    )
    release_materialized(distinct_docs, host_counts, frequent_lines)
    return boilerplate


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics and a ``kept`` flag to ``docs``, and replace ``text`` with ``clean_text``.

    The statistics describe the original text. They count words, code points in words, ``SYMBOLS``,
    non-blank lines that duplicate an earlier line, and words in repeated n-grams.

    A null or empty text has no words and fails; long texts are not truncated. Returns one row per input row,
    including duplicates, and none for empty input. Other columns pass through unless an output column has the same name.
    """
    boilerplate_col = "_" * max(map(len, docs.columns)) + "boilerplate"

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        texts = get_texts(batch)
        stats = _compute_text_stats(texts, thresholds.repeat_window)
        cleaned = [
            _remove_lines(*row)
            for row in zip(
                to_object_array(texts),
                to_object_array(batch[boilerplate_col]),
                strict=True,
            )
        ]
        clean_text, n_removed_lines, n_removed_words = zip(*cleaned, strict=True)
        n_words = stats["n_words"]
        n_clean_words = stats["n_words"] - n_removed_words
        base_failed = (n_words < thresholds.min_words) | (
            100 * stats["n_repeat_words"] > thresholds.repeat_percent * n_words
        )
        clean_too_short = (n_clean_words < thresholds.min_words) | (
            100 * n_clean_words < thresholds.remaining_percent * n_words
        )
        results = {
            "base_failed": base_failed,
            "kept": ~(base_failed | clean_too_short),
            "clean_text": clean_text,
        }
        return (
            stats
            | results
            | {"n_removed_lines": n_removed_lines, "n_clean_words": n_clean_words}
        )

    # Each host's list is bounded by its average lines per document / line_share, regardless of host size.
    boilerplate = find_boilerplate_lines(docs, host_col, thresholds)
    by_host = boilerplate.groupBy(_host_key(boilerplate["host"]))
    hashes_by_host = materialize(
        by_host.agg(sort_array(collect_list("line_hash")).alias(boilerplate_col))
    )
    release_materialized(boilerplate)
    keyed_docs = docs.select(_host_key(docs[host_col]), struct("*").alias("row"))
    joined = join_lookup(keyed_docs, hashes_by_host, "host_key", "left").select(
        "row.*", boilerplate_col
    )
    return with_computed_columns(
        joined, evaluate_batch, _QUALITY_SCHEMA, drop=["text", boilerplate_col]
    )


def drop_low_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass the quality rules, with boilerplate removed from ``text``. Preserves all columns."""
    passing_docs = evaluate_quality(
        pack_rows(docs, docs[host_col].alias("host")), "host", thresholds
    ).where("kept")
    return unpack_rows(passing_docs, "clean_text")


def _host_key(host: Column) -> Column:
    """Wrap the host in a struct to make a null-safe join key."""
    return struct(host.alias("host")).alias("host_key")


def _line_hash(line: str) -> int | None:
    """Return a signed 64-bit hash of the normalized line, or None if it is blank."""
    normalized = b" ".join(line.lower().encode().split())
    return xxhash.xxh3_64_intdigest(normalized) - 2**63 if normalized else None


def _remove_lines(text: str, line_hashes: np.ndarray | None) -> tuple[str, int, int]:
    """Remove lines whose hash is in the sorted ``line_hashes``; return the text and the removed line and word counts."""
    if line_hashes is None:
        return text, 0, 0
    kept_lines, removed_lines = [], []
    for line in text.split("\n"):
        line_hash = _line_hash(line)
        is_boilerplate = (
            line_hash is not None
            and line_hashes[line_hashes.searchsorted(line_hash, "right") - 1]
            == line_hash
        )
        (removed_lines if is_boilerplate else kept_lines).append(line)
    return (
        "\n".join(kept_lines),
        len(removed_lines),
        sum(len(line.encode().split()) for line in removed_lines),
    )


def _compute_text_stats(
    texts: pa.StringArray, ngram_size: int
) -> dict[str, np.ndarray]:
    def compute_counts(text: bytes) -> tuple[int, int, int]:
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_spaces, n_symbols = (
            len(text) - len(text.translate(None, chars))
            for chars in (_WHITESPACE, SYMBOLS)
        )
        return n_spaces, n_symbols, len(lines) - len(set(lines))

    words = hash_words(texts)
    n_spaces, n_symbols, n_dup_lines = np.array(
        [compute_counts(text) for text in to_object_array(texts.cast(pa.binary()))]
    ).T
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_ngram_words(words, ngram_size),
    }


def _count_repeated_ngram_words(words: Fingerprints, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = np.flatnonzero(words.remaining >= ngram_size)
    ngram_hashes = (words.windows(ngram_size).values + words.owners.astype(np.uint64))[
        starts
    ]
    sorted_hashes = np.sort(ngram_hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[to_object_array(pc.is_in(ngram_hashes, repeated_hashes))]
    covered = np.zeros(len(words.values), bool)
    for offset in range(ngram_size):
        covered[starts + offset] = True
    return words.where(covered).counts
