"""Tokenize and shingle a batch of texts within a task, using flat arrays.

A word is a sequence of characters other than ASCII whitespace. A shingle is ``width`` consecutive words. A text
with fewer words yields a single shingle containing all of them, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchspark.llm.hashing import mix64

# The equivalent regex for Spark, where the whitespace class is ASCII-only.
WORD_PATTERN = r"\S+"


class RaggedArray(NamedTuple):
    """One variable-length row per text: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def run(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray.of_sizes(self.values[_concat_ranges(starts, sizes)], sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of integer ``weights``, which are aligned with the values."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.offsets]
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in their row."""
        is_repeat = np.zeros(len(self.values) + 1, dtype=bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for start, end in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:end].sort()
        is_first = ~sorted_rows.repeats()
        return RaggedArray.of_sizes(
            sorted_rows.values[is_first], sorted_rows.sums(is_first)
        )


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with words dictionary-encoded against a shared vocabulary."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. Null texts are treated as empty."""
        tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        is_word = pc.not_equal(tokens.flatten(), "")
        by_text = RaggedArray.of_sizes(
            is_word.to_numpy(zero_copy_only=False), tokens.value_lengths().to_numpy()
        )
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(
            RaggedArray.of_sizes(
                encoded.indices.to_numpy(), by_text.sums(by_text.values)
            ),
            encoded.dictionary,
        )

    def shingle_hashes(self, width: int) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes, which are consistent across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return self._shingles(
            hashes[self.codes.values], width, lambda prefix, word: mix64(prefix) + word
        )

    def shingle_codes(self, width: int) -> RaggedArray:
        """Return each text's distinct shingles as small sorted IDs: collision-free, but only valid in this batch."""

        def encode_pairs(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
            pairs = pa.array(prefix * (len(self.vocabulary) + 1) + word)
            return pairs.dictionary_encode().indices.to_numpy().astype(np.int64)

        return self._shingles(
            self.codes.values.astype(np.int64) + 1, width, encode_pairs
        )

    def _shingles(
        self,
        words: np.ndarray,
        width: int,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> RaggedArray:
        # Pad texts shorter than one shingle with 0, the sentinel for "no word".
        sizes = self.codes.sizes
        padded_sizes = np.where(sizes > 0, np.maximum(sizes, width), 0)
        starts = np.cumsum(padded_sizes) - padded_sizes
        padded = np.zeros(padded_sizes.sum(), words.dtype)
        padded[_concat_ranges(starts, sizes)] = words
        shingles = padded
        for offset in range(1, width):
            shingles = combine(shingles[:-1], padded[offset:])
        counts = np.maximum(padded_sizes - width + 1, 0)
        return RaggedArray.of_sizes(
            shingles[_concat_ranges(starts, counts)], counts
        ).distinct()


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices
