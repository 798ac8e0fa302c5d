"""Tests for leaf assignment and for limiting histogram passes to the requested leaves. All data is synthetic."""

import numpy as np

from matchspark.models import binned_rows
from matchspark.models.losses import PoissonLoss
from matchspark.models.trees import MISSING_BIN, Split, Tree

BINS = np.random.default_rng(0).choice(
    np.uint8([0, 1, 2, 3, MISSING_BIN]), size=(3, 2000)
)
TREE = Tree(
    tuple(
        None if node == 4 else Split(node % 3, node // 3, node % 2 == 0, 1.0)
        for node in range(7)
    )
)


def find_leaf_index(row):
    node = 0
    while node < len(TREE.splits):
        split, node = TREE.splits[node], 2 * node + 1
        if split:
            value = int(row[split.feature])
            node += (
                not split.missing_left
                if value == MISSING_BIN
                else value > split.last_left_bin
            )
    return node - len(TREE.splits)


def test_leaf_assignment_matches_row_by_row_traversal():
    assert TREE.leaves(BINS).tolist() == [find_leaf_index(row) for row in BINS.T]


def test_only_rows_in_requested_leaf_are_rounded(monkeypatch):
    rng = np.random.default_rng(1)
    in_leaf = TREE.leaves(BINS) == 4
    block = binned_rows._Block(
        BINS, *np.float32([rng.poisson(2, (1, 2000)), rng.normal(size=(1, 2000))])
    )
    derivatives = (
        np.rint(
            np.float64(PoissonLoss().derivatives(block.scores, block.targets))[
                :, 0, in_leaf
            ]
            * 2**18
        )
        / 2**18
    )
    expected = [
        [np.bincount(feature_bins[in_leaf], weights, 256) for feature_bins in BINS]
        for weights in (*derivatives, None)
    ]
    rounded_sizes, rint = [], np.rint
    monkeypatch.setattr(
        np,
        "rint",
        lambda values, **kwargs: rounded_sizes.append(values.size)
        or rint(values, **kwargs),
    )
    [[histograms]] = binned_rows._block_histograms(
        block, PoissonLoss(), [TREE], np.array([[4]])
    )
    assert (
        np.array_equal(histograms, expected)
        and sum(rounded_sizes) == 2 * in_leaf.sum() > 0
    )


def test_only_rows_in_requested_leaves_are_scored(monkeypatch):
    rng = np.random.default_rng(2)
    loss = PoissonLoss()
    leaves = np.array([[0, 3], [4, 7]])
    block = binned_rows._Block(
        BINS, *np.float32([rng.poisson(2, (2, 2000)), rng.normal(size=(2, 2000))])
    )
    stages = [
        [TREE._replace(leaf_values=tuple(rng.normal(0, 0.1, 8))) for _ in range(2)]
    ] * 2
    scores = binned_rows._apply_stages(block, stages).scores
    derivatives = (
        np.rint(np.float64(loss.derivatives(scores, block.targets)) * 2**18) / 2**18
    )
    scored_shapes = []
    add_trees = binned_rows.add_trees
    monkeypatch.setattr(
        binned_rows,
        "add_trees",
        lambda array, *args: scored_shapes.append(array.shape)
        or add_trees(array, *args),
    )
    histograms = binned_rows._block_histograms(block, loss, [TREE] * 2, leaves, stages)
    assert scored_shapes == [(2, np.isin(TREE.leaves(BINS), leaves).sum())]
    for (output, position), leaf in np.ndenumerate(leaves):
        in_leaf = TREE.leaves(BINS) == leaf
        statistics = (*derivatives[:, output, in_leaf], None)
        expected = [
            [np.bincount(feature_bins[in_leaf], weights, 256) for feature_bins in BINS]
            for weights in statistics
        ]
        assert np.array_equal(histograms[output, position], expected)
