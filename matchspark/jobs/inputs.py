"""Readers for the inputs shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import MODEL_COLUMNS
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.ranking_releases import history_to_rankings
from matchspark.operators.ratings import RatingHistory, clean_elo, clean_rankings
from matchspark.sources.schemas import (
    ELO_RATINGS,
    MATCH_FEATURES,
    MATCH_RESULTS,
    TEAM_ALIASES,
    TEAM_RANKINGS,
)
from matchspark.sources.table_set import TableSet
from matchspark.sources.tables import is_csv_path, read_and_union, read_table
from matchspark.sources.workspace import materialize

# Names of the feature store tables that hold the cleaned ratings.
RANKINGS, ELO = "ranking_history", "elo_history"


def read_aliases(
    spark: SparkSession, path: str | None, fallback_path: str | None = None
) -> TeamAliases:
    """Read aliases from ``path`` if given, else from ``fallback_path`` if it is a store, else use the built-in ones."""
    if not path and fallback_path and TableSet(spark, fallback_path).exists():
        path = fallback_path
    return (
        TeamAliases.from_table(read_table(spark, path, TEAM_ALIASES))
        if path
        else TeamAliases()
    )


def read_features(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read a feature table's model columns and ``extra_columns``, materializing CSV or store input for repeated reads."""
    columns = (*MODEL_COLUMNS, *extra_columns)
    features = read_table(spark, path, MATCH_FEATURES.requiring(*columns)).select(
        *columns
    )
    return (
        materialize(features)
        if is_csv_path(spark, path) or TableSet(spark, path).exists()
        else features
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw match results."""
    return read_table(spark, path, MATCH_RESULTS)


@dataclass(frozen=True)
class RatingInputs:
    """Paths to the ranking files (oldest first), the Elo history and the aliases, in Parquet or CSV format.

    For lookups, a feature store path can replace all ranking files, the Elo history, or both.
    """

    ranking_paths: Sequence[str]
    elo_path: str
    aliases_path: str | None = None

    def read_rankings(self, spark: SparkSession) -> DataFrame:
        """Read the raw ranking files and union them by column name."""
        return read_and_union(spark, self.ranking_paths, TEAM_RANKINGS)

    def read_elo(self, spark: SparkSession) -> DataFrame:
        """Read the raw Elo history."""
        return read_table(spark, self.elo_path, ELO_RATINGS)

    def read_aliases(self, spark: SparkSession) -> TeamAliases:
        """Read aliases from ``aliases_path``, falling back to the store at ``elo_path`` and then to the built-in ones."""
        return read_aliases(
            spark,
            self.aliases_path
            or (self.elo_path if _holds(spark, self.elo_path, ELO) else None),
        )

    def read(self, spark: SparkSession) -> RatingHistory:
        """Read the rankings, Elo history and aliases, cleaned and ready for lookups."""
        if len(self.ranking_paths) == 1 and _holds(
            spark, self.ranking_paths[0], RANKINGS
        ):
            rankings = history_to_rankings(
                TableSet(spark, self.ranking_paths[0]).current().read(RANKINGS)
            )
        else:
            rankings = clean_rankings(self.read_rankings(spark))
        if _holds(spark, self.elo_path, ELO):
            elo = TableSet(spark, self.elo_path).current().read(ELO)
        else:
            elo = clean_elo(self.read_elo(spark))
        return RatingHistory(rankings, elo, self.read_aliases(spark))

    def name_a_store(self, spark: SparkSession) -> bool:
        """Return whether any rating path points to a feature store rather than raw files."""
        return any(
            _holds(spark, path, ELO) for path in (*self.ranking_paths, self.elo_path)
        )


def _holds(spark: SparkSession, path: str, table_name: str) -> bool:
    return table_name in TableSet(spark, path).current().tables
