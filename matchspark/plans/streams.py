"""Final output tables of the streaming jobs after replaying a full input table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.plans import folder
from matchspark.sources import schemas
from matchspark.sources.tables import table_path
from matchspark.sources.workspace import new_scratch_path
from matchspark.streaming.feeds import Feed
from matchspark.streaming.forecasts import answer_pairing_requests, monitor_forecasters
from matchspark.streaming.ratings import rate_matches, track_latest_elo
from matchspark.streaming.results import track_result_updates, track_team_form
from matchspark.streaming.standings import track_group_standings


def stream_result_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return the current version of each updated match."""
    feed = _create_replay_feed(spark, data_dir, schemas.RESULT_UPDATES)
    return track_result_updates(
        spark, feed, new_scratch_path(spark, "live-updates")
    ).finish()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed and return each team's form over its last three played matches."""
    feed = _create_replay_feed(spark, data_dir, schemas.MATCH_RESULTS)
    return track_team_form(spark, feed, new_scratch_path(spark, "live-form")).finish()


def stream_group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed of scores, corrections and withdrawals and return the group standings."""
    feed = _create_replay_feed(spark, data_dir, schemas.RESULT_UPDATES)
    output_dir = new_scratch_path(spark, "live-standings")
    results_path = folder.get_results_path(data_dir)
    groups_path = table_path(data_dir, schemas.TEAM_GROUPS)
    return track_group_standings(
        spark,
        feed,
        results_path,
        groups_path,
        output_dir,
        folder.aliases_path(data_dir),
    ).finish()


def stream_latest_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the Elo feed and return each team's latest rating."""
    feed = _create_replay_feed(spark, data_dir, schemas.ELO_RATINGS)
    return track_latest_elo(spark, feed, new_scratch_path(spark, "live-elo")).finish()


def stream_match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed and return matches since 1993, enriched on arrival with ranking and Elo values."""
    feed = _create_replay_feed(spark, data_dir, schemas.MATCH_RESULTS)
    return rate_matches(
        spark,
        feed,
        folder.get_rating_inputs(data_dir),
        new_scratch_path(spark, "rated-matches"),
    ).finish()


def stream_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the forecast feed and return each model's monthly accuracy and log loss."""
    feed = _create_replay_feed(spark, data_dir, schemas.FORECAST_LOG)
    return monitor_forecasters(
        spark,
        feed,
        folder.get_results_path(data_dir),
        new_scratch_path(spark, "live-metrics"),
    ).finish()


def stream_pairing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pairings feed and return the production model's forecast for each request."""
    model_path, features_path = folder.build_production_model(spark, data_dir)
    feed = _create_replay_feed(spark, data_dir, schemas.PAIRINGS)
    output_dir = new_scratch_path(spark, "answers")
    job = answer_pairing_requests(
        spark,
        feed,
        model_path,
        features_path,
        output_dir,
        folder.aliases_path(data_dir),
    )
    return job.finish()


def _create_replay_feed(
    spark: SparkSession, data_dir: str, schema: schemas.TableSchema
) -> Feed:
    return Feed.replaying(spark, table_path(data_dir, schema), schema)
