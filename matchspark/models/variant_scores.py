"""Compute raw scores for rows and their variants using lookup tables that each cover several trees.

The splits of a few trees divide the bins into a small grid, and all rows in a cell have the same score. Those
trees are therefore evaluated once per cell, regardless of the number of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from matchspark.models.trees import TOTAL_BINS, MISSING_BIN, Tree, add_trees_to_variants

# A lookup table of this size fits in a per-core CPU cache and is cheap to build.
_MAX_CELLS = 4096


class VariantScorer:
    """Equivalent of :func:`add_trees_to_variants` for many batches. Lookup tables are built lazily on first use."""

    def __init__(
        self,
        base_scores: Sequence[float],
        stages: Sequence[Sequence[Tree]],
        replacement_bins: np.ndarray,
    ):
        self._baseline = base_scores
        self._stages = stages
        self._stand_ins = replacement_bins
        self._grids: dict[bool, list[list[_TreeLookupTable]]] = {}

    def of(self, bins: np.ndarray) -> np.ndarray:
        """Return the raw scores by output, row and variant."""
        scores = np.empty((len(self._baseline), bins.shape[1], 1 + len(bins)))
        bin_indices = bins.astype(np.intp)
        scores.T[:] = self._baseline
        for output_scores, tables in zip(
            scores, self._grids_for(has_missing=bool((bins == MISSING_BIN).any()))
        ):
            for table in tables:
                output_scores += table.scores(bins, bin_indices)
        return scores

    def _grids_for(self, has_missing: bool) -> list[list[_TreeLookupTable]]:
        if has_missing not in self._grids:
            self._grids[has_missing] = [
                [
                    _TreeLookupTable(group, has_missing, self._stand_ins)
                    for group in _group_trees(trees, has_missing)
                ]
                for trees in zip(*self._stages)
            ]
        return self._grids[has_missing]


class _TreeLookupTable:
    """Precomputed scores for a group of one output's trees. Falls back to per-row traversal above ``_MAX_CELLS``."""

    def __init__(
        self, trees: Sequence[Tree], has_missing: bool, replacement_bins: np.ndarray
    ):
        self._trees = trees
        self._stand_ins = replacement_bins
        self._table: np.ndarray | None = None
        self._offsets: dict[int, np.ndarray] = {}
        if (num_cells := _count_cells(trees, has_missing)) <= _MAX_CELLS:
            cell_bins = np.zeros((len(replacement_bins), num_cells), np.uint8)
            stride = 1
            for feature, starts in _get_cell_starts(trees, has_missing).items():
                cell_bins[feature] = np.take(
                    starts, np.arange(num_cells) // stride % len(starts)
                )
                self._offsets[feature] = stride * (
                    np.searchsorted(starts, np.arange(TOTAL_BINS), "right") - 1
                )
                stride *= len(starts)
            self._table = np.ascontiguousarray(self._walked(cell_bins))

    def scores(self, bins: np.ndarray, bin_indices: np.ndarray) -> np.ndarray:
        """Return the trees' score contribution by row and variant. ``bin_indices`` is ``bins`` cast to ``intp``."""
        if self._table is None:
            return self._walked(bins)
        cell_indices = np.zeros(bins.shape[1], np.intp)
        for feature, offsets in self._offsets.items():
            cell_indices += offsets.take(bin_indices[feature], mode="clip")
        return self._table.take(cell_indices, axis=0, mode="clip")

    def _walked(self, bins: np.ndarray) -> np.ndarray:
        stages = [[tree] for tree in self._trees]
        return add_trees_to_variants(
            np.zeros((1, bins.shape[1])), stages, bins, self._stand_ins
        )[:, 0].T


def _group_trees(trees: Sequence[Tree], has_missing: bool) -> Iterator[list[Tree]]:
    """Yield groups that fit one lookup table, and oversized trees alone. Sorting by features keeps cell counts low."""
    group = []
    for tree in sorted(
        trees,
        key=lambda tree: sorted({split.feature for split in tree.splits if split}),
    ):
        if group and _count_cells([*group, tree], has_missing) > _MAX_CELLS:
            yield group
            group = []
        group.append(tree)
    yield group


def _count_cells(trees: Sequence[Tree], has_missing: bool) -> int:
    return math.prod(map(len, _get_cell_starts(trees, has_missing).values()))


def _get_cell_starts(trees: Sequence[Tree], has_missing: bool) -> dict[int, list[int]]:
    """Return the first bin of each interval between split thresholds, for every feature the trees use."""
    starts = defaultdict(lambda: {0, MISSING_BIN} if has_missing else {0})
    for split in (split for tree in trees for split in tree.splits if split):
        starts[split.feature].add(split.last_left_bin + 1)
    return {
        feature: sorted(feature_starts) for feature, feature_starts in starts.items()
    }
