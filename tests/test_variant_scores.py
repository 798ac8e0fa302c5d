"""Tests that lookup-table scores match full tree traversal. All trees and rows are synthetic."""

import numpy as np
import pytest

from matchspark.models.trees import MISSING_BIN, Split, Tree, add_trees_to_variants
from matchspark.models.variant_scores import VariantScorer

BASELINE = [0.5, -1.0]
REPLACEMENT_BINS = np.uint8([[0], [MISSING_BIN], [254], [100], [7]])


def random_stages(num_stages, depth):
    """Generate boosting stages of random trees that never split on the last feature."""
    rng = np.random.default_rng(depth)

    def make_split():
        last_left_bin = int(rng.choice([0, 254, *rng.integers(255, size=6)]))
        return Split(int(rng.integers(4)), last_left_bin, rng.random() < 0.5, 1.0)

    def make_tree():
        splits = tuple(
            make_split() if rng.random() < 0.8 else None for _ in range(2**depth - 1)
        )
        return Tree(splits, tuple(rng.normal(size=2**depth)))

    return [[make_tree() for _ in BASELINE] for _ in range(num_stages)]


def random_bins(num_rows, max_bin):
    return np.random.default_rng(num_rows).integers(
        max_bin, size=(5, num_rows), dtype=np.uint8, endpoint=True
    )


@pytest.mark.parametrize(("count", "depth"), [(0, 1), (30, 1), (30, 3), (3, 7)])
def test_lookup_table_scores_match_tree_traversal(count, depth):
    stages = random_stages(count, depth)
    scorer = VariantScorer(BASELINE, stages, REPLACEMENT_BINS)
    for bins in (
        random_bins(3000, 254),
        random_bins(3000, MISSING_BIN),
        random_bins(0, 254),
    ):
        baseline_scores = np.repeat(np.array(BASELINE)[:, None], bins.shape[1], axis=1)
        scores = scorer.of(bins)
        expected = add_trees_to_variants(
            baseline_scores, stages, bins, REPLACEMENT_BINS
        )
        np.testing.assert_allclose(
            scores, expected.transpose(1, 2, 0), rtol=0, atol=1e-12
        )
        assert np.array_equal(scores[..., 0], scores[..., -1])


def test_subsequent_batches_do_not_traverse_shallow_trees(monkeypatch):
    scorer = VariantScorer(BASELINE, random_stages(30, 3), REPLACEMENT_BINS)
    scorer.of(random_bins(10, 254))
    monkeypatch.delattr(Tree, "leaves")
    assert scorer.of(random_bins(5000, 254)).shape == (2, 5000, 6)
