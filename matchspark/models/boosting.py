"""Histogram gradient boosting for three-way match outcomes and goal counts.

MLlib's boosted trees do not support multiclass targets, Poisson loss or missing feature values.
Here each iteration computes the current model's gradients and grows one tree per output from them,
level by level. A single pass over the rows builds one level of all the iteration's trees.

There is no row or feature sampling, so training is deterministic and needs no seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from matchspark.conventions import FEATURE_COLUMNS, OUTCOME_CLASSES, PROBABILITY_COLUMNS
from matchspark.errors import InputError
from matchspark.models.binned_rows import BinnedRows
from matchspark.models.boosted_model import BoostedModel
from matchspark.models.losses import ClassLoss, Loss, PoissonLoss
from matchspark.models.trees import VALUE_BINS, Tree
from matchspark.operators.quantiles import compute_exact_bin_edges
from matchspark.operators.training import (
    compute_balanced_weights,
    count_rows_by_class,
    cast_features,
    require_training_rows,
)

EXPECTED_GOALS = ("lambda_local", "lambda_away")

# Lower bound on class priors and target means, to avoid log(0).
_EPSILON = 1e-12


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of a boosted model. The defaults match the production classifier.

    Attributes:
        iterations: The number of trees per output.
        learning_rate: The shrinkage factor applied to each leaf's Newton step.
        depth: The number of split levels per tree.
        min_leaf_rows: The minimum number of rows per leaf.
        max_step: The maximum absolute leaf value, which prevents an extreme match score in the data from
            causing overflow. Typical steps are far smaller; set to infinity to disable clipping.
    """

    iterations: int = 100
    learning_rate: float = 0.03
    depth: int = 3
    min_leaf_rows: int = 70
    max_step: float = 3.0

    def __post_init__(self) -> None:
        if self.depth < 1 or self.max_step <= 0:
            raise InputError(
                f"The depth and the largest step must be positive, not {self.depth} and {self.max_step}."
            )


PRODUCTION_SETTINGS = BoostingSettings()


def fit_outcome_model(
    train_df: DataFrame,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    balanced: bool = False,
    features: Sequence[str] = FEATURE_COLUMNS,
    edges: Sequence[Sequence[float]] | None = None,
) -> BoostedModel:
    """Fit a three-class outcome model on ``result``. With ``balanced``, all classes have equal total weight.

    ``train_df`` is scanned three times, so it should be materialized. Each split learns a default direction for
    nulls. Multiple fits on the same rows can reuse the ``edges`` from :func:`compute_bin_edges`.
    """
    class_counts = count_rows_by_class(train_df)
    row_count = require_training_rows(sum(class_counts.values()))
    weights = compute_balanced_weights(class_counts) if balanced else {}
    loss = ClassLoss(tuple(weights.get(label, 1.0) for label in OUTCOME_CLASSES))
    priors = [
        weight * class_counts.get(label, 0) / row_count
        for label, weight in zip(OUTCOME_CLASSES, loss.class_weights)
    ]
    bin_edges = dict(zip(features, edges or compute_bin_edges(train_df, features)))
    return _fit_boosted_trees(
        train_df,
        row_count,
        bin_edges,
        ["result"],
        dict(zip(PROBABILITY_COLUMNS, priors)),
        loss,
        settings,
    )


def fit_goal_model(
    train_df: DataFrame,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> BoostedModel:
    """Fit home and away expected goals with Poisson loss. Both sets of trees are trained in the same scans."""
    target_cols = ["home_score", "away_score"]
    row_count, *means = train_df.agg(count("*"), *map(avg, target_cols)).first()
    require_training_rows(row_count)
    bin_edges = dict(zip(features, compute_bin_edges(train_df, features)))
    return _fit_boosted_trees(
        train_df,
        row_count,
        bin_edges,
        target_cols,
        dict(zip(EXPECTED_GOALS, means)),
        PoissonLoss(),
        settings,
    )


def compute_bin_edges(
    train_df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> list[list[float]]:
    """Return the candidate split thresholds for each feature."""
    edges_by_feature = compute_exact_bin_edges(train_df, features, VALUE_BINS)
    return [edges_by_feature[name] for name in features]


def _fit_boosted_trees(
    train_df: DataFrame,
    row_count: int,
    bin_edges: dict[str, Sequence[float]],
    target_cols: Sequence[str],
    output_means: dict[str, float],
    loss: Loss,
    settings: BoostingSettings,
) -> BoostedModel:
    features = list(bin_edges)
    edges = list(bin_edges.values())
    base_scores = [math.log(max(mean, _EPSILON)) for mean in output_means.values()]
    tree_params = settings.min_leaf_rows, settings.learning_rate, settings.max_step
    stages = []
    with BinnedRows(
        train_df.select(cast_features([*features, *target_cols])),
        row_count,
        edges,
        base_scores,
    ) as rows:
        for _ in range(settings.iterations):
            trees, histograms = [Tree()] * len(base_scores), None
            for _ in range(settings.depth):
                histograms = rows.histograms(loss, trees, parents=histograms)
                trees = [
                    tree.deepened(leaf_hists, *tree_params)
                    for tree, leaf_hists in zip(trees, histograms)
                ]
            stages.append(trees)
            rows.add_stage(trees)
    return BoostedModel(
        features,
        list(output_means),
        loss.response,
        edges,
        base_scores,
        stages,
        row_count,
    )
