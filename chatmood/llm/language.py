"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own. N-grams are
one to three characters long and are taken from lowercased words padded with a space on each side.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from chatmood.llm.batches import (
    SLICE_SIZE,
    with_computed_columns,
    to_object_array,
    map_slices,
    get_texts,
)
from chatmood.operators.ranking import top_k_per_group

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 300
# Exceeds the number of ISO 639-3 codes. Caps the broadcast size and rejects columns that are not language labels.
MAX_LANGUAGES = 8192

# Each n-gram's code points are packed into one integer, with the first in the highest bits.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_CHUNK_CHARS = 2**18


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from a document profile to each language, scaled to [0, 1].

        Each n-gram adds its absolute rank difference, or the profile size if the language lacks it.
        """
        starts = self.ngrams.searchsorted(profile)
        ends = self.ngrams.searchsorted(profile, "right")
        doc_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        match_indices = (
            np.arange(len(doc_ranks)) + (ends - np.cumsum(ends - starts))[doc_ranks]
        )
        penalty = max(self.size, len(profile))
        match_scores = penalty - np.abs(self.ranks[match_indices] - doc_ranks)
        return 1 - np.bincount(
            self.language_numbers[match_indices], match_scores, len(self.languages)
        ) / (penalty * len(profile))


def train_language_profiles(
    labeled_docs: DataFrame, profile_size: int = LANGUAGE_NGRAMS
) -> LanguageProfiles:
    """Build profiles from the ``profile_size`` most frequent n-grams per ``lang``, using each ``text`` in full.

    Rows with a null language or no letters are ignored, and duplicate rows each count. Ties are broken
    by code point. Counts are pre-aggregated before the shuffle, so a dominant language causes no skew.
    """

    def count_batch_ngrams(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].unique()
        texts = get_texts(batch)
        joined_texts = (
            " ".join(to_object_array(texts.filter(pc.equal(batch["lang"], language))))
            for language in languages
        )
        ngrams, counts = zip(*map(_count_ngrams, joined_texts), strict=True)
        language_indices = np.repeat(np.arange(len(languages)), list(map(len, ngrams)))
        return {
            "lang": languages.take(language_indices),
            "ngram": np.concatenate(ngrams),
            "n": np.concatenate(counts),
        }

    training_docs = labeled_docs.select("lang", "text").where("lang IS NOT NULL")
    partial_counts = map_slices(
        training_docs,
        count_batch_ngrams,
        "lang string, ngram bigint, n bigint",
        size=2 * SLICE_SIZE,
    )
    total_counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(total_counts, "lang", [desc("n"), "ngram"], profile_size)
    entries = ranked.limit(MAX_LANGUAGES * profile_size + 1).toArrow().sort_by("ngram")
    languages = entries["lang"].unique().sort()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )
    columns = (
        entries["ngram"],
        pc.index_in(entries["lang"], languages),
        pc.subtract(entries["place"], 1),
    )
    return LanguageProfiles(
        languages.to_pylist(), profile_size, *(column.to_numpy() for column in columns)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, profile_size: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` of 1 minus the distance to that language.

    The result is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` has no
    languages. Ties go to the language that sorts first, and long texts are not truncated. Each input row
    produces one output row; empty input produces empty output. Other columns pass through unless an
    output column has the same name.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_language(text: str) -> tuple[str, float]:
        if not broadcast_profiles.value.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        distances = broadcast_profiles.value.distances(
            ngrams[np.lexsort((ngrams, -counts))[:profile_size]]
        )
        return (
            broadcast_profiles.value.languages[distances.argmin()],
            1 - distances.min(),
        )

    def predict_batch(batch: pa.RecordBatch) -> dict:
        languages, scores = zip(
            *map(predict_language, to_object_array(get_texts(batch))), strict=True
        )
        return {"lang_pred": languages, "score": scores}

    return with_computed_columns(docs, predict_batch, "lang_pred string, score double")


@cache
def _word_character_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to themselves and other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1)
    is_word_char = np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ),
        bool,
    )
    return np.where(is_word_char, code_points, _SPACE_CODE_POINT)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text and their counts. Long texts are processed in chunks."""
    padded = f" {text.lower()}  "
    ngrams, counts = _count_chunk_ngrams(padded[: _CHUNK_CHARS + 2])
    for start in range(_CHUNK_CHARS, len(padded) - 2, _CHUNK_CHARS):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(
            padded[start : start + _CHUNK_CHARS + 2]
        )
        ngrams, inverse_indices = np.unique(
            np.append(ngrams, chunk_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, chunk_counts)).astype(
            np.int64
        )
    return ngrams, counts


def _count_chunk_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters of the chunk."""
    code_points = _word_character_table()[
        np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    ]
    trigrams = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    trigrams.sort()
    ngrams, counts = map(np.concatenate, zip(*_prefix_counts(trigrams), strict=True))
    first = ngrams >> 2 * _CODE_POINT_BITS
    second = ngrams >> _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1
    third = ngrams & 2**_CODE_POINT_BITS - 1
    within_word = (second > _SPACE_CODE_POINT) | (first > _SPACE_CODE_POINT) & (
        third == 0
    )
    return ngrams[within_word], counts[within_word]


def _prefix_counts(
    sorted_trigrams: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield trigram, bigram and unigram counts. Sorted trigrams are grouped by prefix too, so one sort suffices."""
    ngrams = sorted_trigrams
    offsets = np.arange(len(sorted_trigrams) + 1)
    for shift in (0, _CODE_POINT_BITS, 2 * _CODE_POINT_BITS):
        ngrams = ngrams >> shift << shift
        is_boundary = np.ones(len(offsets), bool)
        np.not_equal(ngrams[1:], ngrams[:-1], out=is_boundary[1:-1])
        ngrams = ngrams[is_boundary[:-1]]
        offsets = offsets[is_boundary]
        yield ngrams, offsets[1:] - offsets[:-1]
