"""Opponent-adjusted team strength, fitted from match results alone.

Both fits first aggregate matches by team and opponent. Each iteration then joins the current team
estimates to those aggregates and groups by team, so no step collects the teams or gathers all of one
team's matches. Estimates are materialized between iterations and broadcast while they are small.
Otherwise, skewed keys (teams with very many opponents) are split across several tasks.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, when

from matchspark.errors import InputError
from matchspark.functions.outcomes import has_valid_scores, is_played
from matchspark.operators.matches import to_appearances
from matchspark.operators.skew import SkewedTable
from matchspark.sources.workspace import LoopState, cached

STRENGTH_ITERATIONS = 10
_STRENGTH_SCHEMA = "team string, n_matches long, attack double, defence double"

# Elo scale: an average team is rated 1500, and a 400-point lead corresponds to 10:1 odds.
ELO_BASE = 1500.0
ELO_PER_LOG_ODDS = 400 / math.log(10)

_MAX_MOMENTUM = 0.97
_MOMENTUM_DELAY = 11

# Floating-point error could prevent convergence at a tighter tolerance.
_MIN_TOLERANCE = 1e-12


def adjusted_strength(
    matches: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Fit each team's ``attack`` and ``defence`` as multiples of the mean; a lower defence is better.

    Attack is goals scored relative to what the same opponents would concede to an average team, and
    defence is the converse. The two are updated alternately. A prior of one average match per team
    shrinks teams with few matches towards 1.
    """
    with cached(_aggregate_by_opponent(matches.filter(has_valid_scores()))) as matchups:
        mean_goals = matchups.agg(F.sum("scored") / F.sum("n_matches")).first()[0]
        if not mean_goals:
            return matches.sparkSession.createDataFrame([], _STRENGTH_SCHEMA)
        with_opponent_defence = matchups.withColumn("opposing", lit(1.0))
        attack_state = LoopState()
        defence_state = LoopState()
        skewed_matchups = SkewedTable(matchups)
        for _ in range(iterations):
            attack = attack_state.advance(
                _compute_adjusted_rates(
                    with_opponent_defence, "scored", mean_goals, "attack"
                )
            )
            with_opponent_attack = skewed_matchups.join(
                opponent=_to_opponent_values(attack, "attack")
            )
            defence = defence_state.advance(
                _compute_adjusted_rates(
                    with_opponent_attack, "conceded", mean_goals, "defence"
                )
            )
            with_opponent_defence = skewed_matchups.join(
                opponent=_to_opponent_values(defence, "defence")
            )
    return attack.join(defence, ["team", "n_matches"])


def fitted_elo(matches: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Fit Elo-scale ratings so that each team's expected points equal its actual points.

    This is the Bradley-Terry model. A prior of one draw against an average team anchors the scale
    and keeps the ratings of unbeaten teams finite. Each iteration adjusts a rating by the log-odds
    residual between the team's actual and expected points. Momentum ramps up gradually, so it only
    accelerates schedules that converge slowly.

    Args:
        tolerance: Maximum absolute residual per match for any team. The fit iterates until this is met.
    """
    if not tolerance >= _MIN_TOLERANCE:
        raise InputError(
            f"The tolerance must be at least {_MIN_TOLERANCE}, not {tolerance}."
        )
    state = LoopState()
    earned = col("earned")
    expected = col("expected")
    log_strength = col("level")
    max_points = col("n_matches") + 1
    with cached(_aggregate_by_opponent(matches.filter(is_played()))) as matchups:
        total_aggs = [
            F.sum("n_matches").alias("n_matches"),
            (F.sum("earned") + 0.5).alias("earned"),
        ]
        team_totals = matchups.groupBy("team").agg(*total_aggs)
        initial_estimates = state.advance(
            team_totals.select("team", _log_odds(earned, max_points).alias("level"))
        )
        estimates, skewed_matchups = initial_estimates.withColumn(
            "move", lit(0.0)
        ), SkewedTable(matchups)
        for iteration in count():
            expected_vs_opponents = F.sum(
                col("n_matches") * _sigmoid(log_strength - col("opposing"))
            )
            ratings = state.advance(
                skewed_matchups.join(
                    opponent=_to_opponent_values(estimates, "level"), team=estimates
                )
                .groupBy("team", "level", "move")
                .agg(
                    *total_aggs,
                    (expected_vs_opponents + _sigmoid(log_strength)).alias("expected"),
                )
            )
            if ratings.filter(
                F.abs(earned - expected) > tolerance * max_points
            ).isEmpty():
                rating = ELO_BASE + ELO_PER_LOG_ODDS * log_strength
                return ratings.select(
                    "team", "n_matches", "earned", "expected", rating.alias("rating")
                )
            momentum = min(_MAX_MOMENTUM, iteration / (iteration + _MOMENTUM_DELAY))
            residual = _log_odds(earned, max_points) - _log_odds(expected, max_points)
            step = residual + momentum * col("move")
            estimates = ratings.select(
                "team", (log_strength + step).alias("level"), step.alias("move")
            )


def _aggregate_by_opponent(matches: DataFrame) -> DataFrame:
    """Aggregate matches by team and opponent; ``earned`` counts 1 per win and 0.5 per draw."""
    scored = col("goals_for")
    conceded = col("goals_against")
    return (
        to_appearances(matches.filter(col("home_team") != col("away_team")))
        .groupBy("team", "opponent")
        .agg(
            F.count("*").alias("n_matches"),
            F.sum(scored).alias("scored"),
            F.sum(conceded).alias("conceded"),
            F.sum(
                when(scored > conceded, 1.0)
                .when(scored == conceded, 0.5)
                .otherwise(0.0)
            ).alias("earned"),
        )
    )


def _to_opponent_values(teams: DataFrame, value_col: str) -> DataFrame:
    return teams.select("team", value_col).toDF("opponent", "opposing")


def _compute_adjusted_rates(
    matchups: DataFrame, goals_col: str, mean_goals: float, output_col: str
) -> DataFrame:
    rate = (F.sum(goals_col) / mean_goals + 1) / (
        F.sum(col("n_matches") * col("opposing")) + 1
    )
    return matchups.groupBy("team").agg(
        F.sum("n_matches").alias("n_matches"), rate.alias(output_col)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_odds(points: Column, max_points: Column) -> Column:
    epsilon = lit(1e-12)
    return log(greatest(points, epsilon) / greatest(max_points - points, epsilon))
