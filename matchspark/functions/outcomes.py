"""Column expressions for match outcomes, league points and tournament weights."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from matchspark.conventions import (
    AWAY_WIN,
    DRAW,
    DRAW_POINTS,
    HOME_WIN,
    LOSS_POINTS,
    WIN_POINTS,
)


class WeightRule(NamedTuple):
    """Assigns ``weight`` to tournaments whose name contains ``text`` but not ``unless``."""

    weight: float
    text: str
    unless: str | None = None


# Tournament importance weights, matched by case-sensitive substring on the name with whitespace removed.
TOURNAMENT_WEIGHTS = (
    WeightRule(4.0, "FIFAWorldCup", unless="FIFAWorldCupqualification"),
    WeightRule(3.0, "CopaAmérica"),
    WeightRule(3.0, "UEFAEuro", unless="qualification"),
    WeightRule(2.0, "FIFAWorldCupqualification"),
    WeightRule(2.0, "nationsleague"),
    WeightRule(2.0, "confederations"),
    WeightRule(1.0, "Friendly"),
)
DEFAULT_TOURNAMENT_WEIGHT = 1.5


def tournament_weight(
    name: Column,
    rules: Sequence[WeightRule] = TOURNAMENT_WEIGHTS,
    default: float = DEFAULT_TOURNAMENT_WEIGHT,
) -> Column:
    """Return the weight of the first rule that matches the cleaned tournament name, or ``default``."""

    def matches_rule(rule: WeightRule) -> Column:
        contains_text = name.contains(rule.text)
        return (
            contains_text
            if rule.unless is None
            else contains_text & ~name.contains(rule.unless)
        )

    return coalesce(
        *(when(matches_rule(rule), rule.weight) for rule in rules), lit(default)
    )


def is_played() -> Column:
    """Return whether both scores are non-null."""
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def has_valid_scores() -> Column:
    """Return whether both scores are non-null and non-negative."""
    return (col("home_score") >= 0) & (col("away_score") >= 0)


def outcome_from_scores(home_goals: Column, away_goals: Column) -> Column:
    """Return the outcome class of a scoreline. If either score is null, the match counts as a draw."""
    return (
        when(home_goals > away_goals, HOME_WIN)
        .when(home_goals < away_goals, AWAY_WIN)
        .otherwise(DRAW)
    )


def match_outcome() -> Column:
    """Return the outcome class from the ``home_score`` and ``away_score`` columns."""
    return outcome_from_scores(col("home_score"), col("away_score"))


def match_points(goals_for: Column, goals_against: Column) -> Column:
    """Return a side's league points. As in :func:`outcome_from_scores`, a null score counts as a draw."""
    return (
        when(goals_for > goals_against, WIN_POINTS)
        .when(goals_for < goals_against, LOSS_POINTS)
        .otherwise(DRAW_POINTS)
    )


def total_goals() -> Column:
    """Return the total goals scored by both sides."""
    return col("home_score").cast("long") + col("away_score")


def goal_margin() -> Column:
    """Return the absolute goal difference."""
    return F.abs(col("home_score").cast("long") - col("away_score"))


def select_by_outcome(
    outcome: Column, draw: Column, home_win: Column, away_win: Column
) -> Column:
    """Select one of three values by outcome class."""
    return (
        when(outcome == DRAW, draw)
        .when(outcome == HOME_WIN, home_win)
        .when(outcome == AWAY_WIN, away_win)
    )


def outcome_name(outcome: Column) -> Column:
    """Return the display name of an outcome class, for axis labels in reports."""
    return select_by_outcome(outcome, lit("Draw"), lit("Home Win"), lit("Away Win"))


def outcome_caption(outcome: Column, home_team: Column, away_team: Column) -> Column:
    """Format an outcome as ``Draw`` or ``<team> Wins``."""
    wins_suffix = lit(" Wins")
    return select_by_outcome(
        outcome,
        lit("Draw"),
        concat(home_team, wins_suffix),
        concat(away_team, wins_suffix),
    )
