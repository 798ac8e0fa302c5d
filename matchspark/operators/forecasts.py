"""Forecast post-processing: apply decision rules, convert expected goals and publish percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, rint, when

from matchspark.conventions import PROBABILITY_COLUMNS
from matchspark.functions.outcomes import is_played, match_outcome, outcome_caption
from matchspark.functions.poisson import poisson_probabilities
from matchspark.functions.probabilities import (
    DRAW_MARGIN,
    NARROW_DRAW_MARGIN,
    draw_margin_outcome,
    has_valid_expected_goals,
    has_valid_probabilities,
    most_likely_outcome,
    probability_sum,
    rounded_goals_outcome,
)

FORECAST_KEY = ("match_id", "model")

DECISION_RULES = ("likeliest", "margin_15", "margin_12", "rounded_goals")

# Published forecasts report each outcome's expected count over this many simulations of the match.
NUM_SIMULATIONS = 10_000


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one forecast per match and model."""
    return forecast_log.dropDuplicates(list(FORECAST_KEY))


def normalize_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Deduplicate the forecasts with valid probabilities and normalize those probabilities to sum to 1."""
    valid_forecasts = deduplicate_forecasts(
        forecast_log.filter(has_valid_probabilities() & (probability_sum() > 0))
    )
    return valid_forecasts.select(
        *FORECAST_KEY,
        *((col(name) / probability_sum()).alias(name) for name in PROBABILITY_COLUMNS),
    )


def with_results(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner join forecasts to played matches, adding the match columns and the actual outcome as ``result``."""
    return forecasts.join(
        matches.filter(is_played()).withColumn("result", match_outcome()), "match_id"
    )


def get_settled_forecasts(forecast_log: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the deduplicated forecasts that have valid probabilities and a result to evaluate against."""
    return with_results(
        deduplicate_forecasts(forecast_log.filter(has_valid_probabilities())), matches
    )


def with_decisions(forecasts: DataFrame) -> DataFrame:
    """Add the predicted outcome under each of :data:`DECISION_RULES`, or null where the rule's inputs are invalid."""
    probability_based_cols = {
        "likeliest": most_likely_outcome(),
        "margin_15": draw_margin_outcome(DRAW_MARGIN),
        "margin_12": draw_margin_outcome(NARROW_DRAW_MARGIN),
    }
    goal_based_cols = {
        "goals_local": rint("lambda_local"),
        "goals_away": rint("lambda_away"),
        "rounded_goals": rounded_goals_outcome(),
    }
    return forecasts.withColumns(
        {
            name: when(has_valid_probabilities(), value)
            for name, value in probability_based_cols.items()
        }
        | {
            name: when(has_valid_expected_goals(), value)
            for name, value in goal_based_cols.items()
        }
    )


def with_poisson_probabilities(forecasts: DataFrame) -> DataFrame:
    """Set the three outcome probabilities to those implied by the expected goals under a Poisson model."""
    implied_df = forecasts.withColumn(
        "_implied", poisson_probabilities("lambda_local", "lambda_away")
    )
    return implied_df.withColumns(
        {name: col("_implied")[name] for name in PROBABILITY_COLUMNS}
    ).drop("_implied")


def build_outcome_sheet(
    forecasts: DataFrame,
    key_cols: Sequence[str],
    probability_cols: Sequence[str] = PROBABILITY_COLUMNS,
    team_cols: Sequence[str] = ("home_team", "away_team"),
    num_simulations: int = NUM_SIMULATIONS,
) -> DataFrame:
    """Explode each forecast into three labelled rows, one per outcome. Its probabilities must sum to 1.

    ``expected_count`` is the exact expected value that simulating the match ``num_simulations`` times would estimate.
    """
    probability = col("_chance")
    return forecasts.select(
        *key_cols,
        *team_cols,
        posexplode(array(*probability_cols)).alias("outcome", "_chance"),
    ).select(
        *key_cols,
        "outcome",
        outcome_caption(col("outcome"), *map(col, team_cols)).alias("label"),
        (100 * probability).alias("pct"),
        (num_simulations * probability).alias("expected_count"),
    )
