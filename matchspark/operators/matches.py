"""Cleaning, filtering and reshaping of matches.

A match row is wide: two teams and two scores. Most metrics are per team, so they are computed on
*appearances* (one row per match and side) and then joined back to both sides of the match.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StringType

from matchspark.conventions import AWAY, ERA_START, HOME
from matchspark.functions.outcomes import (
    is_played,
    match_outcome,
    match_points,
    tournament_weight,
)
from matchspark.functions.text import column_named, remove_whitespace
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.periods import PERIOD, DateRanges
from matchspark.operators.skew import HotKeys

TEAM_COLUMNS = ("home_team", "away_team")

# Chronological sort keys for matches and appearances. The match ID breaks ties within a day.
MATCH_ORDER = ("date", "match_id")
APPEARANCE_ORDER = (*MATCH_ORDER, "side")


def filter_by_period(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return rows dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    if start is not None:
        df = df.filter(col("date") >= start)
    if end is not None:
        df = df.filter(col("date") < end)
    return df


def filter_by_tournament(matches: DataFrame, name: str) -> DataFrame:
    """Return matches with exactly this tournament name, ignoring whitespace. Qualifiers are not included."""
    return matches.filter(
        remove_whitespace("tournament") == remove_whitespace(lit(name))
    )


def filter_by_team(matches: DataFrame, team: str) -> DataFrame:
    """Return matches in which ``team`` is the home or away team."""
    return matches.filter((col("home_team") == team) | (col("away_team") == team))


def resolve_match_teams(
    matches: DataFrame, aliases: TeamAliases, start: date = ERA_START
) -> DataFrame:
    """Return matches on or after ``start``, with team aliases resolved to canonical names."""
    return aliases.resolve(filter_by_period(matches, start), *TEAM_COLUMNS)


def clean_text(df: DataFrame) -> DataFrame:
    """Remove all whitespace from every string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: remove_whitespace(column_named(name)) for name in string_columns}
    )


def label_matches(matches: DataFrame, played_only: bool = False) -> DataFrame:
    """Clean the string columns and add ``result`` and ``tournament_weight``.

    A match with a missing score is labelled a draw, or gets a null ``result`` if ``played_only`` is set.
    """
    return with_labels(clean_text(matches), played_only)


def with_labels(cleaned_matches: DataFrame, played_only: bool = False) -> DataFrame:
    """Add the :func:`label_matches` columns to matches whose strings are already cleaned."""
    result = when(is_played(), match_outcome()) if played_only else match_outcome()
    return cleaned_matches.withColumns(
        {"result": result, "tournament_weight": tournament_weight(col("tournament"))}
    )


def select_by_side(home_col: str, away_col: str) -> Column:
    """Return ``home_col`` for home appearances and ``away_col`` for away appearances."""
    return when(col("side") == HOME, col(home_col)).otherwise(col(away_col))


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per ``side`` with a non-null ``team``, in a single scan."""
    sides = matches.withColumn("side", explode(lit([HOME, AWAY])))
    return sides.withColumn("team", select_by_side(*TEAM_COLUMNS)).filter(
        col("team").isNotNull()
    )


def to_appearances(matches: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return one row per match and side, with opponent, goals for and against, points and the ``keep`` columns."""
    goals_for = select_by_side("home_score", "away_score")
    goals_against = select_by_side("away_score", "home_score")
    return explode_sides(matches).select(
        *keep,
        "match_id",
        "side",
        "date",
        "team",
        select_by_side("away_team", "home_team").alias("opponent"),
        goals_for.alias("goals_for"),
        goals_against.alias("goals_against"),
        match_points(goals_for, goals_against).alias("points"),
    )


def get_team_days(matches: DataFrame) -> DataFrame:
    """Return distinct ``team`` and ``date`` pairs. Rows per team are bounded by the number of calendar days."""
    return explode_sides(matches).select("team", "date").distinct()


def join_daily_metrics(matches: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Join metrics that are unique per ``team`` and ``date`` as ``<name>_local`` and ``<name>_away``.

    ``daily_metrics`` has more rows than ``matches``, although Spark estimates fewer, so it is never
    broadcast. Each table is shuffled once for both joins, by date range, which spreads a hot team across
    all tasks. Days too large for one task are partitioned by team, and hot team-date keys are salted.
    """
    if matches.isStreaming:
        return _join_sides(matches, daily_metrics, HotKeys())
    periods = DateRanges.of(matches)
    if not periods.busy_days:
        return _join_sides(
            periods.deal(matches), periods.deal(daily_metrics), HotKeys(), PERIOD
        )
    is_skewed = periods.is_busy()
    unskewed_df = _join_sides(
        periods.deal(matches.filter(~is_skewed)),
        periods.deal(daily_metrics.filter(~is_skewed)),
        HotKeys(),
        PERIOD,
    )
    hot_keys = HotKeys.of(
        matches.filter(is_skewed), *([team_col, "date"] for team_col in TEAM_COLUMNS)
    )
    return unskewed_df.unionByName(
        _join_sides(
            matches.filter(is_skewed), daily_metrics.filter(is_skewed), hot_keys
        )
    )


def _join_sides(
    matches: DataFrame,
    daily_metrics: DataFrame,
    hot_keys: HotKeys,
    *partition_cols: str,
) -> DataFrame:
    metric_cols = daily_metrics.drop("team", "date", *partition_cols).columns
    join_keys = ["_team", "_date"]
    daily_metrics = daily_metrics.select(
        "team", "date", *partition_cols, *metric_cols
    ).hint("merge")
    for team_col, suffix in zip(TEAM_COLUMNS, ("local", "away")):
        side_metrics = daily_metrics.toDF(
            *join_keys, *partition_cols, *(f"{name}_{suffix}" for name in metric_cols)
        )
        keyed_matches = matches.withColumns(
            {"_team": col(team_col), "_date": col("date")}
        )
        matches = hot_keys.join(
            keyed_matches,
            side_metrics,
            [*join_keys, *partition_cols],
            "left",
            spread_by=["match_id"],
        ).drop(*join_keys)
    return matches.drop(*partition_cols)


def with_differences(df: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Add ``diff_<metric>`` as home minus away. The difference is null if either value is null."""
    return df.withColumns(
        {f"diff_{name}": col(f"{name}_local") - col(f"{name}_away") for name in metrics}
    )
