"""Streaming jobs that track the latest Elo ratings and enrich incoming matches with ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from matchspark.conventions import ERA_START
from matchspark.jobs.inputs import RatingInputs
from matchspark.operators.matches import (
    TEAM_COLUMNS,
    join_daily_metrics,
    clean_text,
    filter_by_period,
    get_team_days,
    with_differences,
)
from matchspark.operators.ratings import COMPARED_RATINGS, RatingHistory, clean_elo
from matchspark.sources.keyed_table import KeyedTable
from matchspark.sources.lasting_copy import load_or_build_cache
from matchspark.sources.schemas import DERIVED_FEATURES, ELO_RATINGS, MATCH_RESULTS
from matchspark.sources.table_set import NewTable
from matchspark.sources.workspace import write_scratch_table
from matchspark.streaming.feeds import Feed, RunningJob


def track_latest_elo(spark: SparkSession, feed: Feed, output_dir: str) -> RunningJob:
    """Maintain the latest Elo record per team. Rows without a team or a parseable date go to ``quarantine``."""
    elo_df = clean_elo(feed.read(spark, ELO_RATINGS))
    is_valid = col("team").isNotNull() & col("elo_date").isNotNull()
    latest_df = (
        elo_df.filter(is_valid)
        .groupBy("team")
        .agg(F.max(struct("elo_date", "rating_id", "rating", "change")).alias("newest"))
        .select(
            "team",
            "newest.rating_id",
            "newest.elo_date",
            "newest.rating",
            "newest.change",
        )
    )
    table = KeyedTable(spark, f"{output_dir}/table", ["team"])
    quarantine_query = feed.append_to(
        elo_df.filter(~is_valid), f"{output_dir}/quarantine"
    )
    return RunningJob(
        (feed.upsert_into(latest_df, table, output_dir), quarantine_query), table.read
    )


def rate_matches(
    spark: SparkSession, feed: Feed, ratings: RatingInputs, output_dir: str
) -> RunningJob:
    """Append each match since ``ERA_START``, enriched with the nearest ranking and Elo values from a static history.

    The history is cached in ``history`` and rebuilt only if the source files have changed. It is indexed by team, so a
    batch reads little beyond its own teams. The source may be a feature store, whose updates take effect on restart.
    """

    def build_history_tables() -> dict[str, NewTable]:
        reduced = ratings.read(spark).reduced()
        return {
            "rankings": NewTable(reduced.rankings, index="team"),
            "elo": NewTable(reduced.elo, index="team"),
        }

    cache = load_or_build_cache(
        spark,
        f"{output_dir}/history",
        [*ratings.ranking_paths, ratings.elo_path],
        build_history_tables,
    )
    aliases = ratings.read_aliases(spark)

    def enrich_batch(matches_df: DataFrame) -> DataFrame:
        fixtures_df = clean_text(
            filter_by_period(matches_df, ERA_START).select(
                "match_id", "date", *TEAM_COLUMNS
            )
        )
        team_days_df = write_scratch_table(get_team_days(fixtures_df))
        teams_df = aliases.lookup_names(team_days_df)
        history = RatingHistory(
            cache.rows_of("rankings", teams_df), cache.rows_of("elo", teams_df), aliases
        )
        joined_df = join_daily_metrics(fixtures_df, history.look_up(team_days_df))
        enriched_df = aliases.finalize(
            with_differences(joined_df, COMPARED_RATINGS), *TEAM_COLUMNS
        )
        feature_cols = [
            name for name in DERIVED_FEATURES if name in enriched_df.columns
        ]
        return enriched_df.select(*fixtures_df.columns, *feature_cols)

    return feed.append_answers(
        feed.read(spark, MATCH_RESULTS), enrich_batch, output_dir
    )
