"""Queries for the feature table and its intermediate steps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import ERA_START
from matchspark.jobs.feature_store import FeatureStore
from matchspark.jobs.features import (
    UpdateSources,
    apply_ranking_files,
    build_feature_table,
    refresh_feature_table,
    update_feature_store,
)
from matchspark.operators import matches
from matchspark.operators.aliases import RANKING_STAGE, TeamAliases, build_team_name_map
from matchspark.operators.features import (
    LEAK_FREE_SPEC,
    LONG_FORM_SPEC,
    STANDARD_SPEC,
    FeatureSpec,
)
from matchspark.operators.form import legacy_form, build_match_log, with_form
from matchspark.operators.ordered import with_position
from matchspark.operators.ratings import (
    clean_elo,
    clean_rankings,
    with_elo,
    with_ranking,
)
from matchspark.plans import folder
from matchspark.sources.schemas import (
    ELO_RATINGS,
    RANKING_LINES,
    RESULT_UPDATES,
    TEAM_RANKINGS,
)
from matchspark.sources.tables import load, table_path
from matchspark.sources.workspace import new_scratch_path

_FIXTURE_COLUMNS = ("match_id", "date", *matches.TEAM_COLUMNS)


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: matches since 1993 with label, three-match form and nearest ranking and Elo values."""
    return _write_features(spark, data_dir, STANDARD_SPEC)


def match_features_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with a 30-match form window, used to compare candidate models."""
    return _write_features(spark, data_dir, LONG_FORM_SPEC)


def match_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time feature table using only data available before each match day."""
    return _write_features(spark, data_dir, LEAK_FREE_SPEC, output_format="parquet")


def match_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with legacy cross-team form, for models trained on legacy feature files."""
    return _write_features(
        spark, data_dir, FeatureSpec(legacy_form=True), output_format="parquet"
    )


def refresh_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply result updates to the stored feature table and return it with each row's change status."""
    inputs = (
        folder.get_results_path(data_dir),
        folder.get_rating_inputs(data_dir),
        table_path(data_dir, RESULT_UPDATES),
    )
    return refresh_feature_table(
        spark, *inputs, new_scratch_path(spark, "refreshed-features")
    )


def apply_ranking_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match sides whose nearest ranking now comes from a new release, with old and new values."""
    inputs = (
        folder.get_results_path(data_dir),
        folder.get_rating_inputs(data_dir),
        table_path(data_dir, RANKING_LINES),
    )
    return apply_ranking_files(
        spark, *inputs, new_scratch_path(spark, "reranked-features")
    )


def maintain_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new ranking files and result updates to a store in separate runs and return its feature table."""
    store = folder.init_feature_store(spark, data_dir)
    update_feature_store(
        spark,
        store,
        UpdateSources(ranking_files_path=table_path(data_dir, RANKING_LINES)),
    )
    return update_feature_store(
        spark, store, UpdateSources(updates_path=table_path(data_dir, RESULT_UPDATES))
    )


def apply_alias_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply aliases to a store created without them and return its features with each row's change status."""
    ratings = folder.get_rating_inputs(data_dir).read(spark)
    unaliased_ratings = replace(ratings, aliases=TeamAliases({}))
    store = FeatureStore.create(
        new_scratch_path(spark, "store"),
        folder.load_results(spark, data_dir),
        unaliased_ratings,
    )
    store.update(aliases=ratings.aliases)
    return store.features_with_state()


def label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each match's text columns and add its outcome label and tournament weight."""
    return matches.label_matches(folder.load_results(spark, data_dir))


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw team name to its join keys for the ranking and Elo lookups."""
    return build_team_name_map(
        folder.load_results(spark, data_dir), folder.aliases(spark, data_dir)
    )


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match a zero-based position in chronological order."""
    return with_position(
        folder.load_results(spark, data_dir).select("match_id", "date"),
        matches.MATCH_ORDER,
    )


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each team's matches chronologically and add the team's previous result to each row."""
    return build_match_log(matches.clean_text(folder.load_results(spark, data_dir)))


def match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' rolling means over their previous three matches, and the home-away differences."""
    score_columns = ("home_score", "away_score")
    cleaned = matches.clean_text(
        folder.load_results(spark, data_dir).select(*_FIXTURE_COLUMNS, *score_columns)
    )
    return with_form(cleaned).drop(*score_columns)


def global_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the form values of legacy feature files, whose rolling mean is not partitioned by team."""
    return legacy_form(matches.clean_text(folder.load_results(spark, data_dir))).drop(
        "date"
    )


def match_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match since 1993 to the rankings nearest in time, with ranking aliases applied to team names."""
    fixtures = _load_modern_fixtures(spark, data_dir)
    aliases = folder.aliases(spark, data_dir)
    daily_rankings = with_ranking(
        matches.get_team_days(fixtures),
        clean_rankings(load(spark, data_dir, TEAM_RANKINGS)),
        aliases,
    )
    ranked_matches = matches.with_differences(
        matches.join_daily_metrics(fixtures, daily_rankings), ["ranking", "fifa_points"]
    )
    for team_col in matches.TEAM_COLUMNS:
        ranked_matches = aliases.apply(
            ranked_matches, RANKING_STAGE, team_col, team_col
        )
    return ranked_matches


def match_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match since 1993 to the Elo ratings nearest in time, with all aliases applied to team names."""
    fixtures = _load_modern_fixtures(spark, data_dir)
    aliases = folder.aliases(spark, data_dir)
    daily_elo = with_elo(
        matches.get_team_days(fixtures),
        clean_elo(load(spark, data_dir, ELO_RATINGS)),
        aliases,
    )
    rated_matches = matches.with_differences(
        matches.join_daily_metrics(fixtures, daily_elo), ["elo"]
    )
    return aliases.finalize(rated_matches, *matches.TEAM_COLUMNS)


def _write_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec, output_format: str = "csv"
) -> DataFrame:
    output_path = f"{new_scratch_path(spark, 'features')}/table"
    inputs = folder.get_results_path(data_dir), folder.get_rating_inputs(data_dir)
    return build_feature_table(spark, *inputs, output_path, spec, output_format)


def _load_modern_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.clean_text(
        matches.filter_by_period(
            folder.load_results(spark, data_dir), ERA_START
        ).select(*_FIXTURE_COLUMNS)
    )
