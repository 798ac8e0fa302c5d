"""Model inputs: the training matrix, imputed features, bin edges and pairing features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from matchspark.conventions import FEATURE_COLUMNS, HOLDOUT_CUTOFF, TRAINING_CUTOFF
from matchspark.functions.outcomes import is_played
from matchspark.jobs.inputs import read_features
from matchspark.models.trees import VALUE_BINS
from matchspark.operators.matches import filter_by_period
from matchspark.operators.pairings import (
    PAIRING_TEAMS,
    get_latest_snapshots,
    build_matchup_features,
    get_pairing_team_matches,
)
from matchspark.operators.quantiles import compute_approximate_bin_edges
from matchspark.operators.training import (
    compute_balanced_weights,
    count_rows_by_class,
    class_weight,
    cast_features,
    fill_with_medians,
    filter_usable_rows,
)
from matchspark.plans import folder
from matchspark.sources.schemas import PAIRINGS
from matchspark.sources.tables import load
from matchspark.sources.workspace import create_lookup_table


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played matches with all ten features, split into train and test at 2024, with training class weights."""
    usable_df = filter_usable_rows(_load_stored_features(spark, data_dir))
    is_train = col("date") < HOLDOUT_CUTOFF
    weight = class_weight(
        compute_balanced_weights(count_rows_by_class(usable_df.filter(is_train)))
    )
    split = when(is_train, "train").otherwise("test")
    train_weight = when(is_train, weight).alias("class_weight")
    return usable_df.select(
        "match_id",
        "date",
        split.alias("split"),
        "result",
        train_weight,
        *cast_features(),
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's features, imputing nulls with the medians of matches played before 2024."""
    features_df = _load_stored_features(spark, data_dir)
    return fill_with_medians(
        features_df.select("match_id", *FEATURE_COLUMNS),
        filter_by_period(features_df, end=HOLDOUT_CUTOFF).filter(is_played()),
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantile edges that split each training feature into 255 bins."""
    train_df = filter_by_period(
        filter_usable_rows(_load_stored_features(spark, data_dir)), end=TRAINING_CUTOFF
    )
    return compute_approximate_bin_edges(train_df, FEATURE_COLUMNS, VALUE_BINS)


def team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's ratings and form as of its latest match in the feature table."""
    return get_latest_snapshots(folder.features(spark, data_dir))


def pairing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features for each requested pairing of known teams, once with each team at home."""
    return build_matchup_features(
        _load_pairings(spark, data_dir),
        create_lookup_table(team_snapshots(spark, data_dir)),
    )


def requested_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches since 1993 for each team in a requested pairing, with that team's ratings and form."""
    return get_pairing_team_matches(
        _load_pairings(spark, data_dir), folder.features(spark, data_dir)
    )


def _load_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.aliases(spark, data_dir).resolve(
        load(spark, data_dir, PAIRINGS), *PAIRING_TEAMS
    )


def _load_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_features(spark, folder.stored_features(spark, data_dir))
