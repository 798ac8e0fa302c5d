"""MinHash signatures, LSH banding parameters, and a sequential Bayesian test for pruning candidate pairs.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Two sets match on each signature
value with a probability of at least their Jaccard similarity. Values are compared in batches,
and a pair is pruned as soon as the posterior probability that it reaches the threshold is negligible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from matchspark.errors import InputError
from matchspark.llm.hashing import mix64
from matchspark.llm.words import RaggedArray


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle.
        min_percent: The minimum Jaccard similarity of the shingle sets, in percent.
        miss_probability: The maximum false negative probability for a pair exactly at the threshold, split
            evenly between LSH banding and the Bayesian test. It falls steeply for more similar pairs.
        band_values: The number of signature values per band. Higher values give fewer false positives but need more bands.
        batch_values: The number of signature values compared between checks of the posterior.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    band_values: int = 6
    batch_values: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise InputError(
                "The similarity and the miss probability must lie strictly between none and all."
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands for a similar pair to collide in at least one with the required probability."""
        collision_probability = (self.min_percent / 100) ** self.band_values
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_probability)
        )

    @property
    def signature_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values


def compute_signatures(shingles: RaggedArray, num_permutations: int) -> np.ndarray:
    """Compute a MinHash signature per shingle set, with one byte derived from the minimum hash under each permutation."""
    hashes = (mix64(shingles.values) >> np.uint64(32)).astype(np.uint32)
    multipliers = mix64(np.arange(num_permutations, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    is_nonempty = shingles.sizes > 0
    starts = shingles.offsets[:-1][is_nonempty]
    permuted = np.empty_like(hashes)
    min_hashes = np.zeros((num_permutations, len(is_nonempty)), np.uint64)
    for row, multiplier in zip(min_hashes, multipliers):
        row[is_nonempty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(mix64(min_hashes).astype(np.uint8).T)


class SequentialTest:
    """Prunes candidate pairs based on the running count of matching signature values."""

    def __init__(self, similarity: SimilarityConfig):
        signature_length = similarity.signature_values
        threshold = similarity.min_percent / 100
        batch_ends = [
            *range(similarity.batch_values, signature_length, similarity.batch_values),
            signature_length,
        ]
        # Each check prunes a pair at the threshold with probability at most min_posterior / (1 - threshold).
        min_posterior = (
            similarity.miss_probability / 2 * (1 - threshold) / len(batch_ends)
        )
        self.looks = [
            (end, _min_agreements(end, threshold, min_posterior)) for end in batch_ends
        ]

    def survivors(
        self,
        signature: np.ndarray,
        other_signatures: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` (row indices into ``other_signatures``) that may be similar to ``signature``."""
        start = 0
        agreements = np.zeros(len(candidates), np.int64)
        for end, min_agreements in self.looks:
            if not len(candidates):
                break
            agreements += (
                other_signatures[candidates, start:end] == signature[start:end]
            ).sum(axis=1)
            keep_mask = agreements >= min_agreements
            start = end
            candidates = candidates[keep_mask]
            agreements = agreements[keep_mask]
        return candidates


def _min_agreements(num_compared: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest agreements for which the posterior of reaching the threshold is at least ``min_posterior``.

    Under a uniform prior, m agreements give the posterior Beta(m + 1, num_compared - m + 1). Its mass above the
    threshold equals the probability of at most m successes in ``num_compared + 1`` trials with p = ``threshold``.
    """
    trials = num_compared + 1
    binomial_pmf = (
        math.exp(
            math.log(math.comb(trials, m))
            + m * math.log(threshold)
            + (trials - m) * math.log1p(-threshold)
        )
        for m in range(trials + 1)
    )
    return next(
        m
        for m, posterior in enumerate(accumulate(binomial_pmf))
        if posterior >= min_posterior
    )
