"""Word and character trigram frequencies of good and bad texts, stored in fixed-size tables by feature hashing.

Texts are assigned to folds by hash, and each is scored against out-of-fold counts. This prevents leakage: a training
text is scored the same way as an unseen one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from matchspark.llm.batches import limit_batch_bytes
from matchspark.llm.hashing import mix64
from matchspark.llm.words import RaggedArray, TokenizedTexts

LEXICAL_FEATURES = ("rare_words", "bad_words", "rare_spellings")

_FOLDS, _BUCKETS = 3, 2**17
_GOOD_WORDS, _BAD_WORDS, _GOOD_TRIGRAMS = range(len(LEXICAL_FEATURES))
_WEIGHTS_SHAPE = (len(LEXICAL_FEATURES), _FOLDS, _BUCKETS)

# Relative frequencies in good text at which a word and a character trigram get a rarity weight of 0.5.
_RARE_WORD, _RARE_TRIGRAM = 1e-4, 1e-5


def assign_fold(text: Column | str) -> Column:
    """Assign a text to a fold based on its hash."""
    return pmod(xxhash64(text), _FOLDS)


class _HashedWords(NamedTuple):
    """Hashed word and trigram features for a batch of texts. An *entry* is a distinct (text class, word) pair.

    Attributes:
        entries: The entry index of each token in the texts.
        classes: The class of each entry.
        words: The hash bucket of each entry's lowercased letters.
        trigrams: The hash buckets of each entry's character trigrams, one centred on each letter.
    """

    entries: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    trigrams: RaggedArray

    @classmethod
    def of(cls, tokens: TokenizedTexts, classes: np.ndarray) -> _HashedWords:
        letters = pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"\PL+", ""
        )
        code_points = np.frombuffer(
            f" {' '.join(letters.to_pylist())} ".encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        hashes = mix64(
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        )[code_points[1:-1] != ord(" ")]
        trigrams = RaggedArray.of_sizes(
            (hashes % _BUCKETS).astype(np.int64), pc.utf8_length(letters).to_numpy()
        )
        encoded = pa.array(
            classes[tokens.codes.owners] << 32 | tokens.codes.values
        ).dictionary_encode()
        entry_classes, word_codes = np.divmod(encoded.dictionary.to_numpy(), 2**32)
        word_buckets = trigrams.sums(trigrams.values) % _BUCKETS
        return cls(
            encoded.indices.to_numpy(),
            entry_classes,
            word_buckets[word_codes],
            trigrams.take(word_codes),
        )


class Lexicon(NamedTuple):
    """Weights for the ``LEXICAL_FEATURES``, indexed by feature, fold and hash bucket."""

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> Lexicon:
        """Fit the weights on rows with ``text``, ``fold`` and ``label`` (1 for good, 0 for bad)."""
        totals = (
            examples.mapInArrow(_count_buckets, "cell int, n double")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros(_WEIGHTS_SHAPE)
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        out_of_fold = counts.sum(axis=1, keepdims=True) - counts
        good_freq, bad_freq, trigram_freq = out_of_fold / np.maximum(
            out_of_fold.sum(axis=2, keepdims=True), 1
        )
        bad_weights = np.maximum(bad_freq - good_freq, 0) / (
            bad_freq + good_freq + _RARE_WORD
        )
        return cls(
            np.float32(
                [
                    _RARE_WORD / (good_freq + _RARE_WORD),
                    bad_weights,
                    _RARE_TRIGRAM / (trigram_freq + _RARE_TRIGRAM),
                ]
            )
        )

    def counts(self, tokens: TokenizedTexts, folds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each feature, the weighted count of distinct words in each text. Weights range from 0 to 1."""
        tokens = tokens._replace(codes=tokens.codes.distinct())
        hashed = _HashedWords.of(tokens, folds)
        text_indices = tokens.codes.owners
        trigrams = hashed.trigrams
        has_letters = hashed.trigrams.sizes > 0
        rarities = self.weights[
            _GOOD_TRIGRAMS, hashed.classes[trigrams.owners], trigrams.values
        ]
        mean_trigram_rarity = np.bincount(
            trigrams.owners, rarities, len(hashed.words)
        ) / np.maximum(trigrams.sizes, 1)
        for entry_weights in (
            *self.weights[:_GOOD_TRIGRAMS, hashed.classes, hashed.words],
            mean_trigram_rarity,
        ):
            yield np.bincount(
                text_indices, (entry_weights * has_letters)[hashed.entries], len(folds)
            )


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_WEIGHTS_SHAPE)
    for batch in limit_batch_bytes(batches):
        hashed = _HashedWords.of(
            TokenizedTexts.of(batch["text"]),
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy(),
        )
        folds, labels = np.divmod(hashed.classes, 2)
        entry_counts = np.bincount(hashed.entries)
        entry_indices = hashed.trigrams.owners
        np.add.at(
            counts,
            (np.where(labels, _GOOD_WORDS, _BAD_WORDS), folds, hashed.words),
            entry_counts,
        )
        np.add.at(
            counts[_GOOD_TRIGRAMS],
            (folds[entry_indices], hashed.trigrams.values),
            (entry_counts * labels)[entry_indices],
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        [nonzero_indices.astype(np.int32), counts.flat[nonzero_indices]],
        names=["cell", "n"],
    )
