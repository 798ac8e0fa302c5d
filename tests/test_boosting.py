"""Tests for boosted trees on synthetic data: model invariants and agreement with a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from matchspark.conventions import PROBABILITY_COLUMNS
from matchspark.errors import InputError
from matchspark.models import binned_rows
from matchspark.models.boosted_model import BoostedModel
from matchspark.models.boosting import (
    EXPECTED_GOALS,
    BoostingSettings,
    fit_goal_model,
    fit_outcome_model,
)
from matchspark.models.losses import PoissonLoss
from matchspark.models.trees import Split, Tree, to_bins

FEATURES = ["strength", "form", "noise"]
FAST_SETTINGS = BoostingSettings(
    iterations=14, learning_rate=0.3, depth=3, min_leaf_rows=40
)


def synthetic_matches(num_rows, seed):
    """Generate matches whose goals depend on strength and form, with more home goals where form is missing."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 3)).round(1), columns=FEATURES)
    is_missing = rng.random(num_rows) < 0.15
    advantage = 0.5 * pdf.strength + np.where(is_missing, 0.8, 0.3 * pdf.form)
    pdf["home_score"], pdf["away_score"] = rng.poisson(
        1.4 * np.exp(advantage)
    ), rng.poisson(np.exp(-advantage))
    pdf["result"] = np.sign(pdf.home_score - pdf.away_score) % 3
    return pdf.assign(form=pdf.form.mask(is_missing), home_mean=1.4 * np.exp(advantage))


@pytest.fixture(scope="module")
def train():
    return synthetic_matches(1500, seed=1)


@pytest.fixture(scope="module")
def model(spark, train):
    return fit_outcome_model(
        spark.createDataFrame(train), FAST_SETTINGS, balanced=True, features=FEATURES
    )


def brute_force_leaf_splits(values, leaves, gradient, hessian, min_leaf_rows):
    """Split each leaf by exhaustive search over all features, thresholds and missing-value directions."""
    children = []
    for leaf in leaves:
        candidates = [[leaf]]
        for column in values.T:
            for threshold in np.unique(column[~np.isnan(column)]):
                for left in (column <= threshold, ~(column > threshold)):
                    if min((leaf & left).sum(), (leaf & ~left).sum()) >= min_leaf_rows:
                        candidates.append([leaf & left, leaf & ~left])
        split_scores = [
            sum(gradient[mask].sum() ** 2 / hessian[mask].sum() for mask in masks)
            for masks in candidates
        ]
        children += candidates[np.argmax(split_scores)]
    return children


def reference_boosting(pdf, settings, scores, inverse_link, derivatives):
    """Run standard Newton boosting, growing each full tree from the derivatives after the previous iteration."""
    values = pdf[FEATURES].to_numpy()
    for _ in range(settings.iterations):
        gradients, hessians = derivatives(inverse_link(scores))
        for output, (gradient, hessian) in enumerate(zip(gradients.T, hessians.T)):
            leaves = [np.ones(len(pdf), bool)]
            for _ in range(settings.depth):
                leaves = brute_force_leaf_splits(
                    values, leaves, gradient, hessian, settings.min_leaf_rows
                )
            for leaf in leaves:
                scores[leaf, output] -= (
                    settings.learning_rate * gradient[leaf].sum() / hessian[leaf].sum()
                )
    return inverse_link(scores)


def reference_probabilities(pdf, settings):
    one_hot = np.eye(3)[pdf.result]
    weight = (len(pdf) / 3 / one_hot.sum(axis=0))[pdf.result.to_numpy(), None]

    def softmax(scores):
        return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)

    def derivatives(probs):
        return weight * (probs - one_hot), weight * probs * (1 - probs)

    return reference_boosting(
        pdf, settings, np.zeros(one_hot.shape), softmax, derivatives
    )


def test_softmax_fit_matches_reference(spark, train, model):
    scored = model.score(spark.createDataFrame(train)).toPandas()
    np.testing.assert_allclose(
        scored[list(PROBABILITY_COLUMNS)],
        reference_probabilities(train, FAST_SETTINGS),
        atol=1e-4,
    )


def test_fit_with_extreme_class_imbalance_matches_reference(spark, train):
    settings = BoostingSettings(
        iterations=3, learning_rate=0.3, depth=2, min_leaf_rows=100
    )
    pdf = pd.concat([train[train.result > 0], train[train.result == 0][:1]])
    df = spark.createDataFrame(pdf)
    fitted = fit_outcome_model(df, settings, balanced=True, features=FEATURES)
    scored = fitted.score(df).toPandas()[list(PROBABILITY_COLUMNS)]
    np.testing.assert_allclose(
        scored, reference_probabilities(pdf, settings), atol=1e-4
    )


def test_deep_poisson_fit_with_large_means_matches_reference(spark, train):
    settings = BoostingSettings(
        iterations=3, learning_rate=0.3, depth=6, min_leaf_rows=15, max_step=math.inf
    )
    # Scale and jitter the scores to avoid ties between candidate splits in small leaves.
    pdf = train.copy()
    pdf[["home_score", "away_score"]] *= 1000
    pdf[["home_score", "away_score"]] += np.random.default_rng(0).integers(
        1000, size=(len(pdf), 2)
    )
    goals = pdf[["home_score", "away_score"]].to_numpy()
    df = spark.createDataFrame(pdf)
    initial_scores = np.tile(np.log(goals.mean(axis=0)), (len(pdf), 1))
    expected = reference_boosting(
        pdf, settings, initial_scores, np.exp, lambda means: (means - goals, means)
    )
    deep_model = fit_goal_model(df, settings, FEATURES)
    assert all(any(tree.splits[31:]) for stage in deep_model.stages for tree in stage)
    np.testing.assert_allclose(
        deep_model.score(df).toPandas()[list(EXPECTED_GOALS)], expected, rtol=1e-4
    )


@pytest.mark.parametrize(("mean", "counting_sweeps"), [(3.9, 0), (5000, 2)])
def test_full_block_histograms_are_exact_with_one_pass_per_feature(
    monkeypatch, mean, counting_sweeps
):
    rng = np.random.default_rng(0)
    size = binned_rows._BLOCK_ROWS
    bins = np.uint8([rng.integers(256, size=size), np.zeros(size)])
    scores = np.float32([np.log(mean) + rng.normal(0, 0.01, size)])
    block = binned_rows._Block(bins, np.float32([rng.poisson(mean, size)]), scores)
    quantized = (
        np.rint(
            np.float64(PoissonLoss().derivatives(scores, block.targets))[:, 0] * 2**18
        )
        / 2**18
    )
    expected = [
        [np.bincount(feature_bins, weights, 256) for feature_bins in bins]
        for weights in (*quantized, None)
    ]
    bincount_calls, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: bincount_calls.append(1) or bincount(*args, **kwargs),
    )
    [[histograms]] = binned_rows._block_histograms(
        block, PoissonLoss(), [Tree()], np.zeros((1, 1), np.intp)
    )
    assert (
        np.array_equal(histograms, expected) and len(bincount_calls) == counting_sweeps
    )


def test_tree_supports_more_than_256_leaves():
    splits = tuple(
        Split(level, 0, False, 1.0) for level in range(9) for _ in range(2**level)
    )
    bins = (np.arange(512) >> np.arange(8, -1, -1)[:, None] & 1).astype(np.uint8)
    assert Tree(splits, (0.0,) * 512).leaves(bins).tolist() == list(range(512))


def test_trees_respect_depth_and_min_leaf_size(train, model):
    bins = to_bins(train[FEATURES].to_numpy().T, model.edges)
    assert [len(stage) for stage in model.stages] == [3] * FAST_SETTINGS.iterations
    for tree in (tree for stage in model.stages for tree in stage):
        assert tree.depth == FAST_SETTINGS.depth
        assert (
            np.unique(tree.leaves(bins), return_counts=True)[1].min()
            >= FAST_SETTINGS.min_leaf_rows
        )


def test_partitioning_and_cache_eviction_do_not_change_model(
    spark, train, model, monkeypatch
):
    monkeypatch.setattr(binned_rows, "_MAX_TASK_ROWS", 300)
    monkeypatch.setattr(binned_rows, "_BLOCK_ROWS", 128)
    monkeypatch.setattr(binned_rows, "_FAN_IN", 2)
    monkeypatch.setattr(binned_rows, "_STAGES_PER_REFRESH", 2)
    add_stage = binned_rows.BinnedRows.add_stage

    def clear_cache_and_add_stage(rows, stage):
        spark.catalog.clearCache()
        add_stage(rows, stage)

    monkeypatch.setattr(binned_rows.BinnedRows, "add_stage", clear_cache_and_add_stage)
    shuffled_df = spark.createDataFrame(
        train.sample(frac=1, random_state=0)
    ).repartition(3)
    refitted = fit_outcome_model(
        shuffled_df,
        replace(FAST_SETTINGS, iterations=4),
        balanced=True,
        features=FEATURES,
    )
    assert refitted == replace(model, stages=model.stages[:4])


def test_save_overwrites_existing_model_and_round_trips(spark, model, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(InputError, match="No model found"):
        BoostedModel.load(spark, path)
    BoostedModel(["other"], ["p"], "exp", [[]], [0.0], [], 0).save(spark, path)
    model.save(spark, path)
    assert BoostedModel.load(spark, path) == model


def test_feature_importance_ranks_signal_above_noise(spark, model):
    importance = (
        model.feature_use(spark).toPandas().set_index("feature").sort_values("position")
    )
    assert (
        importance.gain_share.sum() == pytest.approx(1)
        and importance.splits.is_monotonic_decreasing
    )
    assert (
        importance.gain_share["strength"]
        > importance.gain_share["form"]
        > importance.gain_share["noise"]
    )
    assert set(importance.n_train) == {1500} and list(importance.position) == [1, 2, 3]


def test_expected_goals_approximate_true_means_on_holdout_data(spark):
    goal_model = fit_goal_model(
        spark.createDataFrame(synthetic_matches(20_000, seed=2)),
        FAST_SETTINGS,
        FEATURES,
    )
    holdout = goal_model.score(
        spark.createDataFrame(synthetic_matches(2000, seed=3))
    ).toPandas()
    assert (holdout[list(EXPECTED_GOALS)] > 0).all(axis=None)
    assert np.abs(np.log(holdout.lambda_local / holdout.home_mean)).mean() < 0.1


def test_expected_goals_stay_finite_with_outlier_and_all_zero_target(spark, train):
    home_scores = train.home_score.mask(train.index == 0, 2**31 - 1)
    df = spark.createDataFrame(train.assign(home_score=home_scores, away_score=0))
    predictions = (
        fit_goal_model(df, FAST_SETTINGS, FEATURES)
        .score(df)
        .select(*EXPECTED_GOALS)
        .toPandas()
    )
    assert (np.isfinite(predictions) & (predictions > 0)).all(axis=None)


def test_nulls_unseen_in_training_follow_majority_branch(spark):
    df = spark.range(300).select(
        col("id").alias("x"), when(col("id") < 80, 2).otherwise(1).alias("result")
    )
    fitted = fit_outcome_model(df, BoostingSettings(3, 0.5, 1, 10), features=["x"])
    low, high, missing = (
        fitted.score(spark.createDataFrame([(0,), (299,), (None,)], "x int"))
        .drop("x")
        .collect()
    )
    assert (
        missing == high != low
        and math.isclose(sum(missing), 1)
        and missing.p_draw < 1e-6
    )


def test_predicts_class_priors_when_too_few_rows_to_split(spark, train):
    small_df = spark.createDataFrame(train[:50])
    scored = (
        fit_outcome_model(small_df, BoostingSettings(iterations=2), features=FEATURES)
        .score(small_df)
        .first()
    )
    assert [scored[name] for name in PROBABILITY_COLUMNS] == pytest.approx(
        np.bincount(train.result[:50]) / 50, abs=1e-4
    )


def test_empty_training_set_and_zero_depth_raise_input_error(spark, train):
    with pytest.raises(InputError, match="No training row"):
        fit_outcome_model(spark.createDataFrame(train).limit(0), features=FEATURES)
    with pytest.raises(InputError, match="depth"):
        BoostingSettings(depth=0)
