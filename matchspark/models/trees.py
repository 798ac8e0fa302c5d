"""Shallow decision trees over binned features, grown level by level from aggregated histograms."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Each feature has at most 255 value bins. The highest byte value is reserved for missing values.
VALUE_BINS = 255
MISSING_BIN = 255
TOTAL_BINS = 256

# Indices of the statistics that a histogram sums per bin.
GRADIENT, HESSIAN, ROWS = range(3)

_MIN_LEAF_HESSIAN = 1e-3


def to_bins(
    columns: Sequence[np.ndarray], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Bin values into one byte per feature and row. Upper edges are inclusive, and NaN maps to the missing bin."""
    binned = [
        np.where(np.isnan(values), MISSING_BIN, np.searchsorted(feature_edges, values))
        for values, feature_edges in zip(columns, edges)
    ]
    return np.array(binned, dtype=np.uint8)


class Split(NamedTuple):
    """A split that routes a row left if its feature's bin is at most ``last_left_bin``."""

    feature: int
    last_left_bin: int
    missing_left: bool
    gain: float

    def goes_right(self, bins: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that take the right branch."""
        if self.missing_left:
            # Adding one wraps the missing bin around to 0, below every value bin.
            return bins[self.feature] + np.uint8(1) > np.uint8(self.last_left_bin + 1)
        return bins[self.feature] > np.uint8(self.last_left_bin)


class Tree(NamedTuple):
    """A complete binary tree stored in level order. A node without a split routes all rows left."""

    splits: tuple[Split | None, ...] = ()
    leaf_values: tuple[float, ...] = (0.0,)

    @property
    def depth(self) -> int:
        """The number of split levels."""
        return len(self.splits).bit_length()

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        node = np.zeros(bins.shape[1], dtype=np.min_scalar_type(len(self.splits)))
        all_left = np.zeros(len(node), dtype=bool)
        path = []
        for level in range(self.depth):
            splits = self.splits[2**level - 1 : 2 ** (level + 1) - 1]
            masks = [
                all_left if split is None else split.goes_right(bins)
                for split in splits
            ]
            # Each earlier branch selects one mask from every pair, leaving the decision at the row's current node.
            for went_right in reversed(path):
                masks = [
                    left ^ (went_right & (left ^ right))
                    for left, right in zip(masks[::2], masks[1::2])
                ]
            path += masks
            node = node + node + path[-1].view(np.uint8)
        return node

    def smaller_leaves(self, parent_hists: np.ndarray) -> np.ndarray:
        """Return the index of the leaf with fewer rows in each sibling pair, based on the parent histograms."""
        all_bins = np.tile(
            np.arange(TOTAL_BINS, dtype=np.uint8), (parent_hists.shape[2], 1)
        )
        right_is_smaller = [
            split is None
            or 2 * counts[split.feature][split.goes_right(all_bins)].sum()
            < counts[0].sum()
            for split, counts in zip(
                self.splits[-len(parent_hists) :], parent_hists[:, ROWS]
            )
        ]
        return 2 * np.arange(len(parent_hists)) + right_is_smaller

    def deepened(
        self,
        histograms: np.ndarray,
        min_leaf_rows: int,
        learning_rate: float,
        max_step: float,
    ) -> Tree:
        """Return the tree grown by one level, given each leaf's histogram by statistic, feature and bin.

        Each new leaf value is one damped Newton step, clipped to ``max_step`` in magnitude.
        """
        splits, leaf_values = [], []
        for histogram in histograms:
            split, child_stats = _find_best_split(histogram, min_leaf_rows)
            splits.append(split)
            for stats in child_stats:
                step = (
                    -learning_rate
                    * stats[GRADIENT]
                    / max(stats[HESSIAN], _MIN_LEAF_HESSIAN)
                )
                leaf_values.append(float(min(max(step, -max_step), max_step)))
        return Tree((*self.splits, *splits), tuple(leaf_values))


def add_trees(
    scores: np.ndarray, stages: Sequence[Sequence[Tree]], bins: np.ndarray
) -> np.ndarray:
    """Return the raw scores, by output and row, after applying additional stages of one tree per output."""
    scores = scores.copy()
    for stage in stages:
        for output, tree in enumerate(stage):
            scores[output] += np.array(tree.leaf_values, dtype=scores.dtype).take(
                tree.leaves(bins), mode="clip"
            )
    return scores


def add_trees_to_variants(
    scores: np.ndarray,
    stages: Sequence[Sequence[Tree]],
    bins: np.ndarray,
    replacement_bins: np.ndarray,
) -> np.ndarray:
    """Apply :func:`add_trees` to the original rows, then with each feature in turn set to its replacement bin.

    A tree is only re-evaluated for the features it splits on.
    """
    variants = [bins.copy() for _ in replacement_bins]
    for feature, replacement_bin in enumerate(replacement_bins):
        variants[feature][feature] = replacement_bin
    scores = np.repeat(scores[None], 1 + len(variants), axis=0)
    for output, trees in enumerate(zip(*stages)):
        for tree in trees:
            values = np.array(tree.leaf_values, scores.dtype)
            used_features = {split.feature for split in tree.splits if split}
            original = values.take(tree.leaves(bins), mode="clip")
            scores[0, output] += original
            for feature, variant_scores in enumerate(scores[1:, output]):
                variant_scores += (
                    values.take(tree.leaves(variants[feature]), mode="clip")
                    if feature in used_features
                    else original
                )
    return scores


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[Split | None, tuple[np.ndarray, np.ndarray]]:
    """Return the highest-gain split, or None if no split reduces the loss, and the statistics of both children."""
    total = histogram[:, 0].sum(axis=1)
    cumulative = histogram[..., :MISSING_BIN].cumsum(axis=2)
    missing = histogram[..., MISSING_BIN:]
    left = np.stack(
        [cumulative, cumulative + missing] if missing.any() else [cumulative], axis=1
    )
    right = total[:, None, None, None] - left

    def leaf_gain(stats: np.ndarray) -> np.ndarray:
        is_valid = (stats[ROWS] >= min_leaf_rows) & (
            stats[HESSIAN] >= _MIN_LEAF_HESSIAN
        )
        return np.where(
            is_valid,
            stats[GRADIENT] ** 2 / np.maximum(stats[HESSIAN], _MIN_LEAF_HESSIAN),
            -np.inf,
        )

    child_gains = leaf_gain(left) + leaf_gain(right)
    best = np.unravel_index(child_gains.argmax(), child_gains.shape)
    if child_gains[best] <= leaf_gain(total):
        return None, (total, np.zeros_like(total))
    missing_left, feature, last_left_bin = map(int, best)
    child_stats = left[(slice(None), *best)], right[(slice(None), *best)]
    if not missing[ROWS, feature, 0]:
        # This node saw no missing values for the feature, so default them to the larger child.
        missing_left = child_stats[0][ROWS] >= child_stats[1][ROWS]
    return (
        Split(
            feature,
            last_left_bin,
            bool(missing_left),
            float(child_gains[best] - leaf_gain(total)),
        ),
        child_stats,
    )
