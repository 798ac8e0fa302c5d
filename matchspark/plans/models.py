"""Queries that build features from the raw tables, then train, evaluate and apply models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchspark.conventions import COMPARISON_CUTOFF, MODEL_COLUMNS, TOURNAMENT_START
from matchspark.jobs import forecasting, goal_models, training
from matchspark.jobs.features import UpdateSources
from matchspark.jobs.inputs import read_features
from matchspark.models.boosted_model import BoostedModel
from matchspark.models.boosting import fit_outcome_model
from matchspark.models.candidates import SMALL_LEAVES
from matchspark.operators.features import LEAK_FREE_SPEC, LONG_FORM_SPEC, STANDARD_SPEC
from matchspark.operators.matches import TEAM_COLUMNS
from matchspark.operators.pairings import NEUTRAL_PROBABILITIES, PAIRING_TEAMS
from matchspark.operators.training import temporal_split, filter_usable_rows
from matchspark.plans.folder import (
    aliases_path,
    init_feature_store,
    build_production_model,
    stored_features,
)
from matchspark.session import run_concurrently
from matchspark.sources.schemas import (
    PAIRINGS,
    RANKING_LINES,
    RESULT_UPDATES,
    TEAM_GROUPS,
)
from matchspark.sources.tables import table_path
from matchspark.sources.workspace import new_scratch_path


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the production model, and return each training match with its class weight and forecast."""
    return training.train_production_model(
        spark, stored_features(spark, data_dir), new_scratch_path(spark, "model")
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and loss per complete match since 2024, from a production-like model trained on earlier data."""
    return training.evaluate_holdout(
        spark, stored_features(spark, data_dir), new_scratch_path(spark, "holdout")
    )


def draw_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unweighted model's holdout predictions by most likely class and by the draw rule."""
    return training.evaluate_draw_rule(
        spark, stored_features(spark, data_dir), new_scratch_path(spark, "draw-rule")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate classifiers by holdout accuracy on the 30-match features."""
    return training.compare_models(
        spark,
        stored_features(spark, data_dir, LONG_FORM_SPEC),
        new_scratch_path(spark, "comparison"),
    )


def random_forest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest candidate, then score the holdout matches."""
    return _train_and_score_candidate(spark, data_dir, "random_forest")


def logistic_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic regression candidate, then score the holdout matches."""
    return _train_and_score_candidate(spark, data_dir, "logistic")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by split count in the boosted candidate."""
    train, _ = _load_comparison_split(spark, data_dir)
    return fit_outcome_model(train, SMALL_LEAVES).feature_use(spark)


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's usage in the saved production model and how much forecasts degrade without it."""
    return training.inspect_saved_model(
        spark, *build_production_model(spark, data_dir, MODEL_COLUMNS)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year since 2024 on leak-free features, using a model trained on earlier years."""
    return training.backtest_by_year(
        spark,
        stored_features(spark, data_dir, LEAK_FREE_SPEC),
        new_scratch_path(spark, "backtest"),
    )


def feature_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout accuracy and log loss across the 3-match, 30-match and leak-free feature tables."""
    specs = {
        "form_3": STANDARD_SPEC,
        "form_30": LONG_FORM_SPEC,
        "leak_free": LEAK_FREE_SPEC,
    }
    paths = run_concurrently(
        *(partial(stored_features, spark, data_dir, spec) for spec in specs.values())
    )
    return training.compare_feature_tables(
        spark, dict(zip(specs, paths)), new_scratch_path(spark, "variants")
    )


def goal_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and away expected goals and residuals for each holdout match."""
    return goal_models.evaluate_expected_goals(
        spark, stored_features(spark, data_dir), new_scratch_path(spark, "goals")
    )


def goal_model_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes implied by the goal model for each holdout match."""
    features_path = stored_features(spark, data_dir)
    return goal_models.evaluate_goal_outcomes(
        spark, features_path, new_scratch_path(spark, "goal-outcomes")
    )


def score_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fixture from June 2026 onward, including those with missing features."""
    features_path = stored_features(
        spark, data_dir, columns=MODEL_COLUMNS + TEAM_COLUMNS
    )
    return forecasting.score_upcoming(
        spark, features_path, new_scratch_path(spark, "upcoming")
    )


def forecast_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each requested pairing at a neutral venue with the production model."""
    return _forecast_pairings(spark, data_dir, *build_production_model(spark, data_dir))


def retrain_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature store, retrain the production model and forecast each requested pairing."""
    update_sources = UpdateSources(
        table_path(data_dir, RESULT_UPDATES), table_path(data_dir, RANKING_LINES)
    )
    store_path = init_feature_store(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    pairings_path = table_path(data_dir, PAIRINGS)
    return forecasting.update_and_retrain(
        spark,
        store_path,
        update_sources,
        model_path,
        pairings_path,
        new_scratch_path(spark, "answers"),
    )


def unweighted_pairing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an unweighted model on all played matches, then forecast each requested pairing."""
    model_path = new_scratch_path(spark, "unweighted-model")
    features_path = stored_features(spark, data_dir, columns=["*"])
    training.train_unweighted_model(spark, features_path, model_path)
    n_train = (
        lit(BoostedModel.load(spark, model_path).training_rows)
        .cast("long")
        .alias("n_train")
    )
    forecasts = _forecast_pairings(spark, data_dir, model_path, features_path)
    return forecasts.select(
        "pair_id", *PAIRING_TEAMS, "known", n_train, *NEUTRAL_PROBABILITIES
    )


def group_qualification_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's probability of a top-two group finish from the boosted candidate's forecasts."""
    features_path = stored_features(
        spark, data_dir, LONG_FORM_SPEC, MODEL_COLUMNS + TEAM_COLUMNS
    )
    groups_path = table_path(data_dir, TEAM_GROUPS)
    team_aliases_path = aliases_path(data_dir)
    return forecasting.forecast_groups(
        spark,
        features_path,
        groups_path,
        new_scratch_path(spark, "groups"),
        team_aliases_path,
    )


def _forecast_pairings(
    spark: SparkSession, data_dir: str, model_path: str, features_path: str
) -> DataFrame:
    pairings_path = table_path(data_dir, PAIRINGS)
    report_dir = new_scratch_path(spark, "pairings")
    return forecasting.answer_pairings(
        spark,
        model_path,
        features_path,
        pairings_path,
        report_dir,
        aliases_path(data_dir),
    )


def _load_comparison_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    features = read_features(spark, stored_features(spark, data_dir, LONG_FORM_SPEC))
    return temporal_split(
        filter_usable_rows(features), COMPARISON_CUTOFF, TOURNAMENT_START
    )


def _train_and_score_candidate(
    spark: SparkSession, data_dir: str, candidate: str
) -> DataFrame:
    features_path = stored_features(spark, data_dir, LONG_FORM_SPEC)
    model_path = new_scratch_path(spark, candidate)
    return training.train_candidate(
        spark, features_path, model_path, candidate, COMPARISON_CUTOFF, TOURNAMENT_START
    )
