"""Queries that evaluate external forecasters against played matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, year

from matchspark.conventions import DRAW
from matchspark.evaluation import calibration, classification, goals, roc
from matchspark.functions.outcomes import has_valid_scores, tournament_weight
from matchspark.functions.probabilities import (
    has_valid_expected_goals,
    most_likely_outcome,
)
from matchspark.functions.text import remove_whitespace
from matchspark.operators.forecasts import (
    DECISION_RULES,
    FORECAST_KEY,
    deduplicate_forecasts,
    get_settled_forecasts,
    with_decisions,
    with_results,
)
from matchspark.plans import folder
from matchspark.sources.schemas import FORECAST_LOG
from matchspark.sources.tables import load
from matchspark.sources.workspace import materialize

_BY_MODEL = ["model"]


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters by accuracy and report their log loss."""
    return classification.ranked_by_accuracy(
        classification.forecast_scores(
            _load_settled_forecasts(spark, data_dir), _BY_MODEL
        )
    )


def forecast_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, log loss and predicted vs. actual draw rate by forecaster, year and tournament weight."""
    weight = tournament_weight(remove_whitespace("tournament"))
    return classification.forecast_scores(
        _load_settled_forecasts(spark, data_dir),
        ["model", year("date").alias("year"), weight.alias("tournament_weight")],
        avg("p_draw").alias("mean_p_draw"),
        avg((col("result") == DRAW).cast("double")).alias("draw_share"),
    ).drop("correct")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per forecaster, predicting the most likely outcome."""
    predictions = _load_settled_forecasts(spark, data_dir).withColumn(
        "predicted", most_likely_outcome()
    )
    return classification.class_report(
        classification.confusion(predictions, _BY_MODEL), _BY_MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual vs. predicted outcomes for each forecaster and decision rule."""
    predictions = with_decisions(
        deduplicate_forecasts(load(spark, data_dir, FORECAST_LOG))
    )
    settled_predictions = with_results(
        predictions, folder.load_results(spark, data_dir)
    )
    predictions_by_rule = classification.by_rule(
        settled_predictions, _BY_MODEL, DECISION_RULES
    )
    return classification.confusion(predictions_by_rule, ["model", "rule"])


def draw_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each forecaster under the draw rule at each margin from 0 to 0.30."""
    return classification.draw_margin_sweep(
        _load_settled_forecasts(spark, data_dir), _BY_MODEL
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each forecaster and outcome."""
    return roc.roc_points(
        roc.compute_roc_steps(_load_settled_forecasts(spark, data_dir), _BY_MODEL),
        _BY_MODEL,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each forecaster and outcome."""
    return roc.compute_roc_auc(
        roc.compute_roc_steps(_load_settled_forecasts(spark, data_dir), _BY_MODEL),
        _BY_MODEL,
    )


def roc_curves_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 99-point ROC curves and their AUCs for plotting."""
    return roc.compute_approx_roc(_load_settled_forecasts(spark, data_dir), _BY_MODEL)


def goal_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Poisson deviance, MAE, MSE and RMSE of expected goals per forecaster and side."""
    return goals.goal_errors(_load_goal_forecasts(spark, data_dir), _BY_MODEL)


def goal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals (actual minus expected goals) per forecast and side, for finding outliers."""
    return goals.compute_side_residuals(
        _load_goal_forecasts(spark, data_dir), FORECAST_KEY
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goal residuals (actual minus expected) in 15 equal-width bins per forecaster and side."""
    return goals.compute_residual_histogram(
        materialize(_load_goal_forecasts(spark, data_dir)), _BY_MODEL
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of goal residuals per forecaster and side, to overlay on the histogram."""
    return goals.compute_residual_density(
        materialize(_load_goal_forecasts(spark, data_dir)), _BY_MODEL
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome's observed frequency per forecaster, in 10 equal-width probability bins."""
    return calibration.compute_calibration_curve(
        _load_settled_forecasts(spark, data_dir), _BY_MODEL
    )


def _load_settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_settled_forecasts(
        load(spark, data_dir, FORECAST_LOG), folder.load_results(spark, data_dir)
    )


def _load_goal_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = deduplicate_forecasts(
        load(spark, data_dir, FORECAST_LOG).filter(has_valid_expected_goals())
    )
    settled_forecasts = with_results(
        forecasts, folder.load_results(spark, data_dir).filter(has_valid_scores())
    )
    return settled_forecasts.select(
        *FORECAST_KEY, "home_score", "away_score", "lambda_local", "lambda_away"
    )
