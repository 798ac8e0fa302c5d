"""Tests that randomized, approximate and iterative queries satisfy their invariants and error bounds."""

import numpy as np
import pytest

from matchspark.conventions import PROBABILITY_COLUMNS
from matchspark.plans import common_sql, evaluation, evaluation_sql, forecasts, reports
from tests.sql_check import run_sql


def rows_of(df, schema, key):
    assert ", ".join(map(" ".join, df.dtypes)) == schema
    rows = df.toPandas().set_index(key).sort_index()
    assert len(rows) and rows.index.is_unique
    return rows


def test_sample_outcomes(spark, small_dir):
    schema = "match_id bigint, model string, p_draw double, p_local double, p_away double, sampled int"
    rows, rerun_rows = (
        rows_of(
            forecasts.sample_outcomes(spark, small_dir), schema, ["match_id", "model"]
        )
        for _ in "12"
    )
    valid_predicate = (
        f"{common_sql.VALID_PROBABILITIES} AND p_draw + p_local + p_away > 0"
    )
    assert rows.equals(rerun_rows)
    assert len(rows) == len(
        run_sql(
            f"SELECT DISTINCT match_id, model FROM forecast_log WHERE {valid_predicate}",
            small_dir,
        )
    )
    probs = rows[list(PROBABILITY_COLUMNS)].to_numpy()
    sampled_one_hot = np.eye(3)[rows.sampled]
    assert np.allclose(probs.sum(axis=1), 1) and not sampled_one_hot[probs == 0].any()
    for bin_index in range(10):
        in_bin = np.floor(10 * probs) == bin_index
        tolerance = 5 * np.sqrt((probs * (1 - probs) * in_bin).sum(axis=0)) + 3
        assert (
            np.abs(((sampled_one_hot - probs) * in_bin).sum(axis=0)) <= tolerance
        ).all()


def test_roc_curves_approx(spark, small_dir):
    schema = "model string, outcome int, step int, fpr double, tpr double, auc double"
    curve_keys = ["model", "outcome"]
    rows = rows_of(
        evaluation.roc_curves_approx(spark, small_dir), schema, [*curve_keys, "step"]
    )
    exact_curves = (
        run_sql(evaluation_sql.ROC_CURVES, small_dir)
        .to_pandas()
        .sort_values(["fpr", "tpr"])
        .groupby(curve_keys)
    )
    assert len(rows) == 99 * exact_curves.ngroups
    for key, points in exact_curves:
        approx_curve = rows.loc[key]
        lower, upper = (
            np.interp(approx_curve.fpr + shift, points.fpr, points.tpr) + shift
            for shift in (-0.005, 0.005)
        )
        assert (
            approx_curve.tpr.between(lower, upper).all()
            and approx_curve.tpr.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            approx_curve.auc, np.trapezoid(points.tpr, points.fpr), atol=0.005
        )


def test_residual_density(spark, small_dir):
    schema = "model string, side string, point int, x double, bandwidth double, height double"
    curve_keys = ["model", "side"]
    rows = rows_of(
        evaluation.residual_density(spark, small_dir), schema, [*curve_keys, "point"]
    )
    samples = (
        run_sql(evaluation_sql.GOAL_RESIDUALS, small_dir)
        .to_pandas()
        .groupby(curve_keys)
        .residual
    )
    assert len(rows) == 200 * samples.ngroups
    for key, residuals in samples:
        grid = np.linspace(residuals.min(), residuals.max(), 200)
        bandwidth = residuals.std() * len(residuals) ** -0.2
        kernels = np.exp(
            -0.5 * ((grid[:, None] - residuals.to_numpy()) / bandwidth) ** 2
        ) / np.sqrt(2 * np.pi)
        heights = np.ptp(grid) / 15 * kernels.sum(axis=1) / bandwidth
        np.testing.assert_allclose(rows.loc[key].x, grid, atol=1e-9)
        np.testing.assert_allclose(
            rows.loc[key].height, heights, atol=0.005 * heights.max()
        )


def test_fitted_elo_ratings_converge_and_leave_one_work_table(
    spark, small_dir, count_work_tables
):
    schema = (
        "team string, n_matches bigint, earned double, expected double, rating double"
    )
    rows = rows_of(reports.fitted_elo_ratings(spark, small_dir), schema, "team")
    assert count_work_tables() == 1
    eligible_matches_sql = f"(FROM ({common_sql.MODERN_RESULTS}) WHERE {common_sql.IS_PLAYED} AND home_team <> away_team)"
    appearances = run_sql(
        common_sql.appearances_sql(eligible_matches_sql), small_dir
    ).to_pandas()
    expected_scores = 1 / (
        1
        + 10
        ** (
            (appearances.opponent.map(rows.rating) - appearances.team.map(rows.rating))
            / 400
        )
    )
    expected = expected_scores.groupby(appearances.team).sum() + 1 / (
        1 + 10 ** ((1500 - rows.rating) / 400)
    )
    earned = (
        appearances.points.map({0: 0, 1: 0.5, 3: 1}).groupby(appearances.team).sum()
        + 0.5
    )
    assert rows.n_matches.to_dict() == appearances.team.value_counts().to_dict()
    assert list(rows.earned) == list(earned) and list(rows.expected) == pytest.approx(
        list(expected)
    )
    assert ((earned - expected).abs() <= 0.001 * (rows.n_matches + 1)).all()
