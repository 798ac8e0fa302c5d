"""Helpers that locate, load and prepare query inputs from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import MODEL_COLUMNS
from matchspark.jobs.features import create_feature_store
from matchspark.jobs.inputs import RatingInputs, read_aliases, read_results
from matchspark.jobs.training import save_production_model
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.features import STANDARD_SPEC, FeatureSpec, build_features
from matchspark.operators.matches import resolve_match_teams
from matchspark.operators.ratings import RatingHistory
from matchspark.sources.schemas import (
    ELO_RATINGS,
    MATCH_RESULTS,
    TEAM_ALIASES,
    TEAM_RANKINGS,
)
from matchspark.sources.tables import table_path, write_table
from matchspark.sources.workspace import new_scratch_path


def get_results_path(data_dir: str) -> str:
    """Return the path of the match results table."""
    return table_path(data_dir, MATCH_RESULTS)


def aliases_path(data_dir: str) -> str:
    """Return the path of the team alias table."""
    return table_path(data_dir, TEAM_ALIASES)


def get_rating_inputs(data_dir: str) -> RatingInputs:
    """Return the paths of the ranking, Elo and alias tables."""
    rankings_path = table_path(data_dir, TEAM_RANKINGS)
    elo_path = table_path(data_dir, ELO_RATINGS)
    return RatingInputs([rankings_path], elo_path, aliases_path(data_dir))


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw match results."""
    return read_results(spark, get_results_path(data_dir))


def aliases(spark: SparkSession, data_dir: str) -> TeamAliases:
    """Load the two team name mappings from the alias table."""
    return read_aliases(spark, aliases_path(data_dir))


def load_modern_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matches since 1993 with canonical team names."""
    return resolve_match_teams(load_results(spark, data_dir), aliases(spark, data_dir))


def load_ratings(spark: SparkSession, data_dir: str) -> RatingHistory:
    """Load the ranking and Elo history for rating lookups."""
    return get_rating_inputs(data_dir).read(spark)


def features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = STANDARD_SPEC
) -> DataFrame:
    """Build the feature table lazily, so Spark can prune unused columns."""
    return build_features(
        load_results(spark, data_dir), load_ratings(spark, data_dir), spec
    )


def stored_features(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = STANDARD_SPEC,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> str:
    """Write the selected feature columns to a scratch table and return its path."""
    path = new_scratch_path(spark, "features")
    write_table(features(spark, data_dir, spec).select(*columns), path)
    return path


def init_feature_store(spark: SparkSession, data_dir: str) -> str:
    """Create a feature store from the initial results and ratings, before any updates, and return its path."""
    path = new_scratch_path(spark, "feature-store")
    create_feature_store(
        spark, get_results_path(data_dir), get_rating_inputs(data_dir), path
    )
    return path


def build_production_model(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> tuple[str, str]:
    """Write the features (all columns by default), train the production model and return (model_path, features_path)."""
    model_path = new_scratch_path(spark, "model")
    features_path = stored_features(spark, data_dir, columns=columns)
    save_production_model(spark, features_path, model_path)
    return model_path, features_path
