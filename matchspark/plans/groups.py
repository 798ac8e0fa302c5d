"""Group stage queries: fixtures, standings and qualification probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import TOURNAMENT_START
from matchspark.operators.forecasts import normalize_forecasts
from matchspark.operators.groups import GroupDraw
from matchspark.operators.matches import resolve_match_teams
from matchspark.operators.qualification import (
    compute_chances_by_forecaster,
    compute_live_chances,
)
from matchspark.plans import folder
from matchspark.sources.schemas import FORECAST_LOG, TEAM_GROUPS
from matchspark.sources.tables import load
from matchspark.sources.workspace import write_scratch_table


def group_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's numbered fixtures, keeping the latest match per pair of teams since May 2026."""
    _, fixtures = _load_groups_and_fixtures(spark, data_dir)
    return fixtures


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's standings from the results so far."""
    groups, fixtures = _load_groups_and_fixtures(spark, data_dir)
    return groups.standings(fixtures)


def qualification_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's top-two probability per forecaster that covers all of its group's fixtures."""
    probabilities = compute_chances_by_forecaster(
        *_load_qualification_inputs(spark, data_dir)
    )
    return probabilities.select(
        "model", "group_name", "team", "expected_points", "qualify_pct"
    )


def live_qualification_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's top-two probability from the results so far and the consensus forecast."""
    probabilities = compute_live_chances(*_load_qualification_inputs(spark, data_dir))
    return probabilities.select(
        "group_name", "team", "points", "expected_points", "qualify_pct"
    )


def _load_groups_and_fixtures(
    spark: SparkSession, data_dir: str
) -> tuple[GroupDraw, DataFrame]:
    aliases = folder.aliases(spark, data_dir)
    groups = GroupDraw.from_draw(load(spark, data_dir, TEAM_GROUPS), aliases)
    return groups, groups.fixtures(
        resolve_match_teams(
            folder.load_results(spark, data_dir), aliases, TOURNAMENT_START
        )
    )


def _load_qualification_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    groups, fixtures = _load_groups_and_fixtures(spark, data_dir)
    fixtures = write_scratch_table(fixtures)
    forecast_log = load(spark, data_dir, FORECAST_LOG).join(
        fixtures, "match_id", "left_semi"
    )
    return groups.standings(fixtures), fixtures, normalize_forecasts(forecast_log)
