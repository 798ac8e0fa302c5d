"""Descriptive reports on teams and tournaments, and the datasets for their charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    rint,
    row_number,
    when,
    year,
)

from matchspark.conventions import AWAY, ERA_START, HOME
from matchspark.functions.numbers import sum_or_zero
from matchspark.functions.outcomes import goal_margin, is_played, total_goals
from matchspark.operators.form import with_form
from matchspark.operators.matches import (
    to_appearances,
    filter_by_period,
    label_matches,
    filter_by_tournament,
)
from matchspark.sources.workspace import materialize

WORLD_CUP = "FIFA World Cup"

# A team is established once it has more than this many matches.
MIN_ESTABLISHED_MATCHES = 300
TOP_TEAMS = 15

# Averages over one, two or three matches are always multiples of 1/6.
_FORM_STEPS = 6


def compute_goal_totals(matches: DataFrame) -> DataFrame:
    """Return each team's home, away and overall totals of matches, goals scored and goals conceded."""
    side_aggs = []
    for prefix, side in (("home", HOME), ("away", AWAY)):
        is_side = col("side") == side
        side_aggs += [
            count_if(is_side).alias(f"{prefix}_matches"),
            sum_or_zero(when(is_side, col("goals_for"))).alias(f"{prefix}_goals_for"),
            sum_or_zero(when(is_side, col("goals_against"))).alias(
                f"{prefix}_goals_against"
            ),
        ]
    overall_aggs = [
        sum_or_zero(name).alias(name) for name in ("goals_for", "goals_against")
    ]
    return (
        to_appearances(matches)
        .groupBy("team")
        .agg(*side_aggs, count("*").alias("total_matches"), *overall_aggs)
    )


def compute_scoring_rates(
    matches: DataFrame, min_matches: int = MIN_ESTABLISHED_MATCHES
) -> DataFrame:
    """Return goals per match for teams with more than ``min_matches``, with the mean of those teams as a baseline."""
    established_teams = compute_goal_totals(matches).filter(
        col("total_matches") > min_matches
    )
    rates = materialize(
        established_teams.select(
            "team",
            "total_matches",
            "goals_for",
            "goals_against",
            (col("goals_for") / col("total_matches")).alias("goals_per_match"),
            (col("goals_against") / col("total_matches")).alias(
                "goals_against_per_match"
            ),
        )
    )
    baselines = rates.agg(
        avg("goals_per_match").alias("baseline_for"),
        avg("goals_against_per_match").alias("baseline_against"),
        F.max("goals_per_match").alias("best_rate"),
    ).first()
    return rates.withColumns(
        {name: lit(value).cast("double") for name, value in baselines.asDict().items()}
    )


def rank_attacks_and_defences(rates: DataFrame, top_n: int = TOP_TEAMS) -> DataFrame:
    """Return the teams from :func:`compute_scoring_rates` that score the most and concede the least per match."""

    def get_top_teams(
        category: str, rate_col: str, baseline_col: str, sort_order: Column
    ) -> DataFrame:
        teams = rates.select(
            "team",
            "total_matches",
            col(rate_col).alias("rate"),
            col(baseline_col).alias("baseline"),
        )
        position = row_number().over(Window.orderBy(sort_order, "team"))
        top_teams = teams.orderBy(sort_order, "team").limit(top_n)
        return top_teams.select(
            lit(category).alias("category"), position.alias("position"), "*"
        )

    attacks = get_top_teams("attack", "goals_per_match", "baseline_for", desc("rate"))
    return attacks.unionByName(
        get_top_teams(
            "defence", "goals_against_per_match", "baseline_against", asc("rate")
        )
    )


def summarize_editions(matches: DataFrame, tournament: str = WORLD_CUP) -> DataFrame:
    """Return the mean goals and winning margin per played match for each modern-era year of a tournament."""
    return (
        filter_by_tournament(filter_by_period(matches, ERA_START), tournament)
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("n_matches"),
            count_if(is_played()).alias("played"),
            avg(total_goals()).alias("avg_total_goals"),
            avg(goal_margin()).alias("avg_margin"),
        )
    )


def build_form_scatter(matches: DataFrame) -> DataFrame:
    """Return the two form differences and the outcome for each modern-era match with non-null form."""
    axis_cols = ["diff_avg_points", "diff_avg_goals_for"]
    modern_matches = filter_by_period(with_form(label_matches(matches)), ERA_START)
    return modern_matches.select("match_id", *axis_cols, "result").dropna(
        subset=axis_cols
    )


def build_form_grid(matches: DataFrame) -> DataFrame:
    """Count :func:`build_form_scatter` points per grid cell and outcome, so any number of matches can be plotted."""
    return (
        build_form_scatter(matches)
        .groupBy(
            rint(col("diff_avg_points") * _FORM_STEPS)
            .cast("long")
            .alias("points_sixths"),
            rint(col("diff_avg_goals_for") * _FORM_STEPS)
            .cast("long")
            .alias("goals_sixths"),
            "result",
        )
        .agg(count("*").alias("n_matches"))
    )


def compute_outcome_shares(
    labelled_df: DataFrame, group_cols: Sequence[str], label_col: str = "result"
) -> DataFrame:
    """Return the count and percentage of each observed outcome per group."""
    counts = labelled_df.groupBy(*group_cols, label_col).agg(
        count("*").alias("n_matches")
    )
    return counts.withColumn(
        "pct",
        100
        * col("n_matches")
        / F.sum("n_matches").over(Window.partitionBy(*group_cols)),
    )
