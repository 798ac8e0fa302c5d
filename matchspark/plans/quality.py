"""Data quality checks for the input tables, team names and feature lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.jobs.ingest import check_inputs
from matchspark.jobs.reports import write_drift_report
from matchspark.operators.name_matching import suggest_aliases
from matchspark.operators.pairings import find_unknown_teams
from matchspark.operators.quality import (
    compute_coverage_by_year,
    compute_lookahead_by_year,
    find_unmatched_names,
)
from matchspark.plans import folder
from matchspark.sources.schemas import PAIRINGS
from matchspark.sources.tables import load
from matchspark.sources.workspace import new_scratch_path


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each quality check in the results, rankings and Elo history."""
    inputs = folder.get_results_path(data_dir), folder.get_rating_inputs(data_dir)
    return check_inputs(spark, *inputs, new_scratch_path(spark, "input-quality"))


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams missing from the rankings or the Elo history after alias resolution."""
    return find_unmatched_names(
        folder.load_results(spark, data_dir), folder.load_ratings(spark, data_dir)
    )


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases that map unmatched teams to their names in the ranking and Elo tables."""
    inputs = folder.get_rating_inputs(data_dir)
    tables = (
        folder.load_results(spark, data_dir),
        inputs.read_rankings(spark),
        inputs.read_elo(spark),
    )
    return suggest_aliases(*tables, folder.aliases(spark, data_dir))


def unknown_pairing_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams in the requested pairings that are null or have no matches since 1993."""
    pairings = load(spark, data_dir, PAIRINGS)
    return find_unknown_teams(
        pairings,
        folder.load_modern_results(spark, data_dir),
        folder.aliases(spark, data_dir),
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches per year excluded from training due to missing scores, form, rankings or Elo."""
    return compute_coverage_by_year(folder.features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift from its training distribution, per year since 2024."""
    return write_drift_report(
        spark, folder.stored_features(spark, data_dir), new_scratch_path(spark, "drift")
    )


def rating_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source and year, the lookups whose nearest rating is dated on or after the match date."""
    return compute_lookahead_by_year(
        folder.load_results(spark, data_dir), folder.load_ratings(spark, data_dir)
    )
