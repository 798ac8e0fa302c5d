"""Queries that ingest, merge and export the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.jobs import ingest
from matchspark.sources.schemas import (
    ELO_RATINGS,
    MATCH_RESULTS,
    RANKING_LINES,
    RESULT_LINES,
    RESULT_UPDATES,
    TEAM_RANKINGS,
)
from matchspark.sources.tables import table_path
from matchspark.sources.workspace import new_scratch_path


def ingest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw result lines into typed matches, tagging invalid lines with a rejection reason."""
    return ingest.ingest_results(
        spark, table_path(data_dir, RESULT_LINES), new_scratch_path(spark, "results")
    )


def stack_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ranking lines using each file's own header, tagging invalid lines with a rejection reason."""
    return ingest.ingest_rankings(
        spark, table_path(data_dir, RANKING_LINES), new_scratch_path(spark, "rankings")
    )


def ingest_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Elo history, parse its dates and record each date's source format."""
    return ingest.ingest_elo(
        spark, table_path(data_dir, ELO_RATINGS), new_scratch_path(spark, "elo")
    )


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches to CSV with a header row and read them back."""
    return ingest.export_results(
        spark, table_path(data_dir, MATCH_RESULTS), new_scratch_path(spark, "export")
    )


def merge_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping ranking files to one row per team and release, flagging revised values."""
    return ingest.merge_rankings(
        spark,
        [table_path(data_dir, TEAM_RANKINGS)],
        new_scratch_path(spark, "ranking-history"),
    )


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late scores, corrections and new matches into the results, and delete withdrawn matches."""
    results_path = table_path(data_dir, MATCH_RESULTS)
    updates_path = table_path(data_dir, RESULT_UPDATES)
    return ingest.merge_result_updates(
        spark, results_path, updates_path, new_scratch_path(spark, "matches")
    )
