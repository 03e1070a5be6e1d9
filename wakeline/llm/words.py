"""Dictionary-encoded words and shingles for a chunk of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.arrays import sizes_to_offsets, changes, concat_ranges, splitmix64_mix
from wakeline.llm.tasks import to_utf8_bytes


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace. Text i is encoded as ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[self.bounds])


class Shingles:
    """Sliding windows of ``width`` words per text. A shorter text with any words is one shingle."""

    def __init__(self, words: Words, width: int):
        word_counts = words.counts
        self.width = width
        self.counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        self.owners = np.repeat(np.arange(len(word_counts)), self.counts)
        self._words = words
        # Pad each text with an out-of-vocabulary code so that no shingle spans two texts.
        padded_offsets = sizes_to_offsets(word_counts + width - 1)
        self._codes = np.full(padded_offsets[-1], len(words.vocabulary), np.int64)
        self._codes[concat_ranges(padded_offsets[:-1], word_counts)] = words.codes
        self._starts = concat_ranges(padded_offsets[:-1], self.counts)

    def first_words(self) -> np.ndarray:
        """Return the index of each shingle's first word in the flattened word array."""
        return concat_ranges(self._words.bounds[:-1], self.counts)

    def ids(self) -> np.ndarray:
        """Return compact, collision-free shingle ids, comparable only within this chunk."""
        ids = self._codes[self._starts]
        for offset in range(1, self.width):
            pairs = (
                ids * (len(self._words.vocabulary) + 1)
                + self._codes[self._starts + offset]
            )
            ids, _ = pd.factorize(pairs)
        return ids

    def hashes(self) -> np.ndarray:
        """Return 64-bit shingle hashes, comparable across chunks."""
        words = [*to_utf8_bytes(self._words.vocabulary), b""]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[
            self._codes
        ]
        hashes = np.zeros(len(self._starts), np.uint64)
        for offset in range(self.width):
            hashes = splitmix64_mix(hashes + word_hashes[self._starts + offset])
        return hashes

    def sets(self, values: np.ndarray) -> list[np.ndarray]:
        """Return each text's distinct shingle ids or hashes in ascending order."""
        sorted_per_text = map(
            np.sort, np.split(values, sizes_to_offsets(self.counts)[1:-1])
        )
        return [text_values[changes(text_values)] for text_values in sorted_per_text]
