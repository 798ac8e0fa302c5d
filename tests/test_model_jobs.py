"""Tests for the model jobs: row selection, holdout performance and written outputs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from matchspark.conventions import FEATURE_COLUMNS, PROBABILITY_COLUMNS
from matchspark.errors import InputError
from matchspark.jobs import forecasting, goal_models, training
from matchspark.models.boosting import BoostingSettings
from matchspark.operators.pairings import get_latest_snapshots
from matchspark.plans import folder
from matchspark.sources.schemas import PAIRINGS
from matchspark.streaming.feeds import Feed
from matchspark.streaming.forecasts import answer_pairing_requests
from tests.reports import read_report

# Reduces the loss about as much as the production settings, in a tenth of the iterations.
FAST_SETTINGS = BoostingSettings(iterations=10, learning_rate=0.3)

CHANCES = list(PROBABILITY_COLUMNS)


@pytest.fixture(scope="module")
def features(features_path):
    return pd.read_parquet(features_path).set_index("match_id").sort_index()


@pytest.fixture(scope="module")
def usable(features):
    return features.dropna(subset=["home_score", "away_score", *FEATURE_COLUMNS])


@pytest.fixture(scope="module")
def production(spark, features_path, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("production") / "model")
    return path, index_by_match(
        training.train_production_model(spark, features_path, path)
    )


def index_by_match(df):
    return df.toPandas().set_index("match_id").sort_index()


def between(rows, start=date.min, end=date.max):
    return rows[(rows.date >= start) & (rows.date < end)]


def log_losses(scored):
    return -np.log(scored[CHANCES].to_numpy()[np.arange(len(scored)), scored.result])


def assert_valid_forecasts(scored, expected_rows):
    assert list(scored.index) == list(expected_rows.index)
    np.testing.assert_allclose(scored[CHANCES].sum(axis=1, skipna=False), 1)
    if "predicted" in scored:
        assert np.array_equal(
            scored.predicted, scored[CHANCES].to_numpy().argmax(axis=1)
        )


def test_production_model_uses_balanced_class_weights(production, usable):
    _, scored = production
    assert_valid_forecasts(scored, between(usable, end=date(2026, 6, 1)))
    np.testing.assert_allclose(
        scored.groupby("result").class_weight.sum(), len(scored) / 3
    )
    assert np.average(log_losses(scored), weights=scored.class_weight) < 0.98


def test_training_raises_on_missing_feature_or_empty_training_set(
    spark, features_path, tmp_path
):
    spark.read.parquet(features_path).drop("diff_elo").write.parquet(
        str(tmp_path / "partial")
    )
    with pytest.raises(InputError, match="lacks required columns: diff_elo"):
        training.train_production_model(
            spark, str(tmp_path / "partial"), str(tmp_path / "model")
        )
    with pytest.raises(InputError, match="No training row"):
        training.train_production_model(
            spark, features_path, str(tmp_path / "model"), date(1980, 1, 1)
        )


def test_holdout_reports_match_returned_predictions(
    spark, features_path, usable, tmp_path
):
    scored = index_by_match(
        training.evaluate_holdout(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
    )
    assert_valid_forecasts(scored, between(usable, date(2024, 1, 1)))
    [summary] = read_report(tmp_path / "accuracy").itertuples()
    assert summary.accuracy == pytest.approx((scored.predicted == scored.result).mean())
    assert (
        summary.log_loss
        == pytest.approx(scored.loss.mean())
        == log_losses(scored).mean()
        < 1
    )
    assert list(read_report(tmp_path / "confusion_matrix").n) == list(
        np.bincount(3 * scored.result + scored.predicted)
    )
    supports = [*np.bincount(scored.result), len(scored), len(scored)]
    assert list(read_report(tmp_path / "class_report").support) == supports
    pairwise_diffs = np.subtract.outer(
        *(
            scored.p_local[mask].to_numpy()
            for mask in (scored.result == 1, scored.result != 1)
        )
    )
    auc_by_outcome = read_report(tmp_path / "roc_auc").set_index("outcome").auc
    assert auc_by_outcome[1] == pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2)
    assert (
        len(read_report(tmp_path / "roc_points")) == scored[CHANCES].nunique().sum() + 3
    )


def test_draw_rule_predicts_draws_within_margin(spark, features_path, usable, tmp_path):
    scored = index_by_match(
        training.evaluate_draw_rule(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
    )
    assert_valid_forecasts(scored, between(usable, date(2023, 6, 1), date(2026, 5, 1)))
    class_priors = between(usable, end=date(2023, 6, 1)).result.value_counts(
        normalize=True
    )
    assert (
        log_losses(scored).mean() < 0.92 * -np.log(class_priors[scored.result]).mean()
    )
    assert (scored.predicted_by_rule == 0).equals(
        (scored.p_local - scored.p_away).abs() < 0.15
    )
    matrix = read_report(tmp_path / "confusion_matrix").query(
        "rule == 'predicted_by_rule'"
    )
    assert list(matrix.predicted_name) == [
        "Home Win",
        "Draw",
        "Away Win",
    ] * 3 and matrix.n.sum() == len(scored)


def exact_logistic_probabilities(train, test):
    """Fit a reference multinomial logistic regression and return its test set probabilities.

    Uses Newton's method to minimize the summed log loss plus an L2 penalty of half the squared coefficients.
    """
    x, x_test = (
        np.c_[rows[list(FEATURE_COLUMNS)], np.ones(len(rows))] for rows in (train, test)
    )
    penalty, weights = np.tile([1.0] * len(FEATURE_COLUMNS) + [1e-9], 3), np.zeros(
        3 * x.shape[1]
    )

    def predict_proba(design_matrix):
        exp_logits = np.exp(design_matrix @ weights.reshape(3, -1).T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(15):
        p = predict_proba(x)
        gradient = ((p - np.eye(3)[train.result]).T @ x).ravel() + penalty * weights
        hessian = np.block(
            [
                [(x.T * (p[:, a] * ((a == b) - p[:, b]))) @ x for b in range(3)]
                for a in range(3)
            ]
        )
        weights -= np.linalg.solve(hessian + np.diag(penalty), gradient)
    return predict_proba(x_test)


def test_all_models_beat_majority_baseline_on_same_split(
    spark, features_path, usable, tmp_path
):
    leaderboard = (
        training.compare_models(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
        .toPandas()
        .set_index("model")
    )
    train = between(usable, end=date(2023, 6, 1))
    test = between(usable, date(2023, 6, 1), date(2026, 5, 1))
    assert set(leaderboard.index) == {
        "random_forest",
        "logistic",
        "boosted_50",
        "boosted_70",
    }
    assert set(zip(leaderboard.n_train, leaderboard.n_test)) == {
        (len(train), len(test))
    }
    assert leaderboard.sort_values("position").accuracy.is_monotonic_decreasing
    assert (leaderboard.accuracy > leaderboard.majority_accuracy + 0.05).all()
    predictions = (
        pd.read_parquet(tmp_path / "predictions").set_index("match_id").sort_index()
    )
    for name, scored in predictions.groupby("model"):
        assert_valid_forecasts(scored, test)
        assert leaderboard.correct[name] == (scored.predicted == scored.result).sum()
    logistic_probs = predictions[predictions.model == "logistic"][CHANCES]
    np.testing.assert_allclose(
        logistic_probs, exact_logistic_probabilities(train, test), atol=1e-3
    )
    assert (
        len(
            read_report(tmp_path / "class_report").query(
                "model == 'boosted_50' and rule == 'margin_12'"
            )
        )
        == 5
    )


def test_backtest_trains_only_on_earlier_years(spark, features_path, usable, tmp_path):
    scored = index_by_match(
        training.backtest_by_year(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
    )
    assert_valid_forecasts(scored, between(usable, date(2024, 1, 1)))
    expected_train_sizes = {
        (year, len(between(usable, end=date(year, 1, 1))))
        for year in (2024, 2025, 2026)
    }
    assert (
        set(zip(scored.year, scored.n_train)) == expected_train_sizes
        and log_losses(scored).mean() < 1.02
    )
    assert list(read_report(tmp_path / "accuracy").n) == list(
        scored.groupby("year").size()
    )


def test_feature_tables_are_compared_on_common_matches(
    spark, features_path, usable, tmp_path
):
    zeroed = usable[usable.index % 4 > 0].assign(
        **dict.fromkeys([*FEATURE_COLUMNS, "home_score", "away_score"], 0)
    )
    zeroed.reset_index().to_parquet(tmp_path / "blind.parquet")
    paths = {"full": features_path, "blind": str(tmp_path / "blind.parquet")}
    comparison_df = training.compare_feature_tables(
        spark, paths, str(tmp_path), settings=FAST_SETTINGS
    )
    summary = comparison_df.toPandas().set_index("variant")
    n_test = len(between(zeroed, date(2024, 1, 1)))
    assert set(zip(summary.n_train, summary.n_test)) == {(len(zeroed) - n_test, n_test)}
    assert summary.log_loss["full"] < 1 and summary.log_loss["blind"] == pytest.approx(
        np.log(3), abs=1e-3
    )
    assert len(pd.read_parquet(tmp_path / "predictions")) == 2 * n_test


def poisson_deviance(goals, means):
    return (2 * (goals * np.log(np.maximum(goals, 1) / means) - goals + means)).mean()


def test_expected_goals_beat_training_mean_baseline(
    spark, features_path, features, usable, tmp_path
):
    scored = index_by_match(
        goal_models.evaluate_expected_goals(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
    )
    played = features.dropna(subset=["home_score", "away_score"])
    assert list(scored.index) == list(
        between(played, date(2024, 1, 1), date(2026, 5, 1)).index
    )
    errors = read_report(tmp_path / "goal_errors").set_index(["side", "metric"]).value
    for side, goals_col in (("local", "home_score"), ("away", "away_score")):
        model_deviance = poisson_deviance(scored[goals_col], scored[f"lambda_{side}"])
        assert model_deviance < 0.9 * poisson_deviance(
            scored[goals_col], between(usable, end=date(2024, 1, 1))[goals_col].mean()
        )
        assert errors[side, "poisson_deviance"] == pytest.approx(model_deviance)
        assert errors[side, "mae"] == pytest.approx(
            scored[f"residual_{side}"].abs().mean()
        )
    assert read_report(tmp_path / "residual_histogram").n.sum() == 2 * len(scored)
    assert len(read_report(tmp_path / "residual_density")) == 400


def test_outcomes_are_derived_from_expected_goals(spark, features_path, tmp_path):
    scored = index_by_match(
        goal_models.evaluate_goal_outcomes(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
    )
    assert np.array_equal(
        scored.rounded_goals,
        np.sign(scored.lambda_local.round() - scored.lambda_away.round()) % 3,
    )
    expected = scored[CHANCES].sum()
    assert (
        np.abs(np.bincount(scored.sampled) - expected) < 4 * np.sqrt(expected)
    ).all() and log_losses(scored).mean() < 1
    accuracy = read_report(tmp_path / "accuracy").set_index("rule").accuracy
    assert accuracy["sampled"] == pytest.approx(
        (scored.sampled == scored.result).mean()
    )


def test_upcoming_fixtures_are_scored_even_with_missing_features(
    spark, features_path, features, tmp_path
):
    scored = index_by_match(
        forecasting.score_upcoming(
            spark, features_path, str(tmp_path), settings=FAST_SETTINGS
        )
    )
    upcoming = between(features, date(2026, 6, 1))
    assert_valid_forecasts(scored, upcoming)
    assert (
        scored.complete.equals(upcoming[list(FEATURE_COLUMNS)].notna().all(axis=1))
        and not scored.complete.all()
    )
    assert (scored.p_local - scored.p_away).corr(upcoming.diff_elo) > 0.7


def test_pairing_forecasts_in_batch_and_streaming(
    spark, production, features_path, medium_dir, tmp_path
):
    (model_path, _), requests_path, aliases_path = (
        production,
        f"{medium_dir}/pairings.parquet",
        folder.aliases_path(medium_dir),
    )
    batch_df = forecasting.answer_pairings(
        spark, model_path, features_path, requests_path, str(tmp_path), aliases_path
    )
    predictions = batch_df.toPandas()
    known = predictions[predictions.known]
    assert (
        len(predictions) == len(pd.read_parquet(requests_path))
        and predictions[~predictions.known].p_a.isna().all()
    )
    np.testing.assert_allclose(known.p_a, (known.ab_local + known.ba_away) / 2)
    np.testing.assert_allclose(known.p_draw + known.p_a + known.p_b, 1)
    reversed_pairs = known.merge(
        known, left_on=["team_a", "team_b"], right_on=["team_b", "team_a"]
    )
    assert len(reversed_pairs) > 0 and reversed_pairs.p_a_x.equals(reversed_pairs.p_b_y)
    elo = (
        get_latest_snapshots(spark.read.parquet(features_path))
        .toPandas()
        .set_index("team")
        .elo
    )
    assert (known.p_a - known.p_b).corr(
        known.team_a.map(elo) - known.team_b.map(elo)
    ) > 0.7
    assert sorted(read_report(tmp_path / "unknown").pair_id) == sorted(
        predictions.pair_id[~predictions.known]
    )
    assert read_report(tmp_path / "outcomes").expected_count.sum() == pytest.approx(
        10_000 * len(known)
    )

    feed = Feed.replaying(spark, requests_path, PAIRINGS)
    for _ in range(2):
        job = answer_pairing_requests(
            spark, feed, model_path, features_path, str(tmp_path / "live"), aliases_path
        )
        streamed_df = job.finish()
    assert sorted(streamed_df.collect()) == sorted(
        batch_df.select(streamed_df.columns).collect()
    )


def test_predict_pairing_requires_model_feature_table_and_known_teams(
    spark, production, features_path, features, tmp_path
):
    (model_path, _), team = production, features.home_team.dropna().iloc[0]
    with pytest.raises(InputError, match="No model found"):
        forecasting.predict_pairing(spark, str(tmp_path), features_path, team, team)
    with pytest.raises(InputError, match="match_features not found"):
        forecasting.predict_pairing(
            spark, model_path, str(tmp_path / "absent"), team, team
        )
    with pytest.raises(InputError, match="Nowhere has no match"):
        forecasting.predict_pairing(spark, model_path, features_path, team, "Nowhere")


def test_group_forecasts_are_consistent_with_written_fixtures(
    spark, features_path, medium_dir, tmp_path
):
    groups_path = f"{medium_dir}/team_groups.parquet"
    aliases_path = folder.aliases_path(medium_dir)
    forecast_df = forecasting.forecast_groups(
        spark,
        features_path,
        groups_path,
        str(tmp_path),
        aliases_path,
        settings=FAST_SETTINGS,
    )
    team_forecasts = forecast_df.toPandas()
    fixtures = pd.read_parquet(tmp_path / "fixtures")
    totals = team_forecasts.groupby("group_name").sum(numeric_only=True)
    np.testing.assert_allclose(totals.qualify_pct, 200)
    np.testing.assert_allclose(
        totals.expected_points, (3 - fixtures.p_draw).groupby(fixtures.group_name).sum()
    )
    assert totals.fixtures.sum() == 2 * len(fixtures)
    assert (fixtures.p_local - fixtures.p_away).corr(fixtures.diff_elo) > 0.7
    report = read_report(tmp_path / "chances")
    assert list(zip(report.group_name, -report.qualify_pct)) == sorted(
        zip(report.group_name, -report.qualify_pct)
    )
    teams_without_fixtures = team_forecasts.team[team_forecasts.fixtures == 0]
    assert sorted(read_report(tmp_path / "members_without_fixtures").team) == sorted(
        teams_without_fixtures
    )
