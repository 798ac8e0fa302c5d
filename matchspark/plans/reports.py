"""Descriptive reports on teams, tournaments and pairings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import ERA_START
from matchspark.functions.outcomes import is_played
from matchspark.jobs.reports import write_scoring_report
from matchspark.operators import reports
from matchspark.operators.matches import filter_by_period, label_matches
from matchspark.operators.pairings import PAIRING_TEAMS, compute_head_to_head
from matchspark.operators.strength import adjusted_strength, fitted_elo
from matchspark.plans import folder
from matchspark.sources.schemas import PAIRINGS
from matchspark.sources.tables import load
from matchspark.sources.workspace import new_scratch_path


def team_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each established team's goals scored and conceded per match with the mean across those teams."""
    report_dir = new_scratch_path(spark, "scoring-report")
    return write_scoring_report(
        spark,
        folder.get_results_path(data_dir),
        report_dir,
        folder.aliases_path(data_dir),
    )


def team_goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's home, away and overall matches and goals since 1993."""
    return reports.compute_goal_totals(folder.load_modern_results(spark, data_dir))


def top_attack_and_defence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 established teams that score the most per match and the 15 that concede the least."""
    return reports.rank_attacks_and_defences(
        reports.compute_scoring_rates(folder.load_modern_results(spark, data_dir))
    )


def world_cup_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean goals and mean winning margin for each World Cup since 1993."""
    return reports.summarize_editions(folder.load_results(spark, data_dir))


def form_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for matches since 1993: differences in recent points and goals, and the outcome."""
    return reports.build_form_scatter(folder.load_results(spark, data_dir))


def form_outcome_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by outcome and by difference in recent points and goals."""
    return reports.build_form_grid(folder.load_results(spark, data_dir))


def outcome_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of home wins, draws and away wins per tournament and venue type since 1993."""
    played_matches = filter_by_period(
        folder.load_results(spark, data_dir), ERA_START
    ).filter(is_played())
    return reports.compute_outcome_shares(
        label_matches(played_matches), ["tournament", "neutral"]
    )


def pairing_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record since 1993 for each requested pairing."""
    pairings = folder.aliases(spark, data_dir).resolve(
        load(spark, data_dir, PAIRINGS), *PAIRING_TEAMS
    )
    return compute_head_to_head(pairings, folder.load_modern_results(spark, data_dir))


def adjusted_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attack and defence ratings, adjusted for opponent strength."""
    return adjusted_strength(folder.load_modern_results(spark, data_dir))


def fitted_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an Elo-scale rating for each team from match results only."""
    return fitted_elo(folder.load_modern_results(spark, data_dir))
