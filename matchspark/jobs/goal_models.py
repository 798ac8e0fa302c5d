"""Jobs that fit the expected-goals model and evaluate its goal predictions and the outcomes derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchspark.conventions import HOLDOUT_CUTOFF, PROBABILITY_COLUMNS, TOURNAMENT_START
from matchspark.evaluation import classification, goals
from matchspark.functions.outcomes import has_valid_scores
from matchspark.functions.probabilities import rounded_goals_outcome, sampled_outcome
from matchspark.jobs.inputs import read_features
from matchspark.jobs.training import build_classification_reports
from matchspark.models.boosting import (
    EXPECTED_GOALS,
    PRODUCTION_SETTINGS,
    BoostingSettings,
    fit_goal_model,
)
from matchspark.operators.forecasts import with_poisson_probabilities
from matchspark.operators.training import has_all_features, temporal_split
from matchspark.sources.csv_files import write_reports
from matchspark.sources.tables import write_table


def evaluate_expected_goals(
    spark: SparkSession,
    features_path: str,
    report_dir: str,
    cutoff: date = HOLDOUT_CUTOFF,
    end: date = TOURNAMENT_START,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Report error metrics for home and away expected goals, and return the residuals for each test match."""
    residuals = {
        "residual_local": col("home_score") - col("lambda_local"),
        "residual_away": col("away_score") - col("lambda_away"),
    }
    scored = _score_holdout_matches(spark, features_path, cutoff, end, settings)
    predictions = write_table(
        scored.select(
            "match_id", "home_score", "away_score", *EXPECTED_GOALS
        ).withColumns(residuals),
        f"{report_dir}/predictions",
    )
    write_reports(
        report_dir,
        goal_errors=goals.goal_errors(predictions, []),
        residual_histogram=goals.compute_residual_histogram(predictions, []),
        residual_density=goals.compute_residual_density(predictions, []).orderBy(
            "side", "point"
        ),
    )
    return predictions


def evaluate_goal_outcomes(
    spark: SparkSession,
    features_path: str,
    report_dir: str,
    cutoff: date = HOLDOUT_CUTOFF,
    end: date = TOURNAMENT_START,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Evaluate outcomes derived from expected goals by rounding and by seeded sampling from Poisson probabilities."""
    scored = with_poisson_probabilities(
        _score_holdout_matches(spark, features_path, cutoff, end, settings)
    )
    outcomes = scored.select(
        "match_id",
        "result",
        *EXPECTED_GOALS,
        rounded_goals_outcome().alias("rounded_goals"),
        *PROBABILITY_COLUMNS,
        sampled_outcome(["match_id"]).alias("sampled"),
    )
    predictions = write_table(outcomes, f"{report_dir}/predictions")
    predictions_by_rule = classification.by_rule(
        predictions, [], ["rounded_goals", "sampled"]
    )
    write_reports(
        report_dir,
        **build_classification_reports(
            predictions_by_rule, ["rule"], classification.SCOREBOARD_ORDER
        ),
    )
    return predictions


def _score_holdout_matches(
    spark: SparkSession,
    features_path: str,
    cutoff: date,
    end: date,
    settings: BoostingSettings,
) -> DataFrame:
    """Fit on pre-cutoff matches with complete features, then score the holdout set, including rows with missing features."""
    train, test = temporal_split(
        read_features(spark, features_path).filter(has_valid_scores()), cutoff, end
    )
    return fit_goal_model(train.filter(has_all_features()), settings).score(test)
