"""Vectorized 64-bit fingerprints of the words and word n-grams in a batch of texts.

A word is a run of characters other than ASCII whitespace. In a million-word text, the probability of a hash
collision between distinct n-grams is below 1e-7, so fingerprints can be used in place of the n-grams.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chatmood.llm.batches import to_object_array, lengths_to_offsets

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fingerprints:
    """A ragged array of fingerprints: the concatenated values of several texts and the count per text."""

    values: np.ndarray
    counts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start and end offsets of each text in ``values``."""
        return lengths_to_offsets(self.counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.values))

    def where(self, mask: np.ndarray) -> "Fingerprints":
        """Filter the values by a boolean ``mask``."""
        return Fingerprints(
            self.values[mask], np.diff(lengths_to_offsets(mask)[self.offsets])
        )

    def distinct(self) -> "Fingerprints":
        """Deduplicate each text's values and sort them in ascending order."""
        values, offsets = self.values.copy(), self.offsets
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[offsets[:-1][self.counts > 0]] = True
        return Fingerprints(values, self.counts).where(is_first)

    def windows(self, width: int) -> "Fingerprints":
        """Hash the sliding window of ``width`` values starting at each position, truncated at the end of its text."""
        remaining = self.remaining
        hashes = self.values.copy()
        for step in range(1, width):
            head = hashes[:-step]
            extended = (head ^ (head >> np.uint64(29))) * _ODD_MULTIPLIER + self.values[
                step:
            ]
            np.copyto(head, extended, where=remaining[:-step] > step)
        return Fingerprints(hashes, self.counts)


def hash_words(texts: pa.StringArray) -> Fingerprints:
    """Return the word fingerprints of each text, in order. Each distinct word in the batch is hashed once."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    vocabulary = to_object_array(encoded.dictionary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    fingerprints = Fingerprints(
        hashes[encoded.indices.to_numpy()], words.value_lengths().to_numpy()
    )
    return fingerprints.where(fingerprints.values != xxhash.xxh3_64_intdigest(b""))


def shingle_sets(texts: pa.StringArray, width: int) -> Fingerprints:
    """Return each text's distinct ``width``-word shingles, ASCII-lowercased. A shorter text yields one shingle."""
    words = hash_words(pc.ascii_lower(texts))
    is_complete = words.remaining >= np.repeat(
        np.minimum(words.counts, width), words.counts
    )
    return words.windows(width).where(is_complete).distinct()
