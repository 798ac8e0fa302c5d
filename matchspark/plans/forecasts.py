"""Queries over forecasts published by external forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import PROBABILITY_COLUMNS, TOURNAMENT_START
from matchspark.functions.probabilities import has_valid_expected_goals, sampled_outcome
from matchspark.operators.forecasts import (
    FORECAST_KEY,
    deduplicate_forecasts,
    normalize_forecasts,
    build_outcome_sheet,
    with_decisions,
    with_poisson_probabilities,
)
from matchspark.operators.matches import TEAM_COLUMNS, resolve_match_teams
from matchspark.plans import folder
from matchspark.sources.schemas import FORECAST_LOG
from matchspark.sources.tables import load


def forecast_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's predicted outcome by most likely class, two draw margins and rounded expected goals."""
    decisions = with_decisions(
        deduplicate_forecasts(load(spark, data_dir, FORECAST_LOG))
    )
    probability_rule_cols = ["likeliest", "margin_15", "margin_12"]
    goal_rule_cols = ["goals_local", "goals_away", "rounded_goals"]
    return decisions.select(*FORECAST_KEY, *probability_rule_cols, *goal_rule_cols)


def poisson_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Poisson outcome probabilities from each forecast's expected goals."""
    forecasts = deduplicate_forecasts(
        load(spark, data_dir, FORECAST_LOG).filter(has_valid_expected_goals())
    )
    return with_poisson_probabilities(forecasts).select(
        *FORECAST_KEY, *PROBABILITY_COLUMNS
    )


def sample_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample one outcome per forecast, weighted by its probabilities."""
    forecasts = normalize_forecasts(load(spark, data_dir, FORECAST_LOG))
    return forecasts.withColumn("sampled", sampled_outcome(FORECAST_KEY))


def fixture_forecast_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each tournament match forecast into three labelled outcome percentages."""
    matches = resolve_match_teams(
        folder.load_results(spark, data_dir),
        folder.aliases(spark, data_dir),
        TOURNAMENT_START,
    )
    fixtures = matches.select("match_id", *TEAM_COLUMNS).dropna()
    forecasts = normalize_forecasts(load(spark, data_dir, FORECAST_LOG))
    return build_outcome_sheet(forecasts.join(fixtures, "match_id"), FORECAST_KEY)
