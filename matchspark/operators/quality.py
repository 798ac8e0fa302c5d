"""Data quality checks for the raw inputs and the feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    lit,
    when,
    year,
)

from matchspark.conventions import ERA_START
from matchspark.functions.numbers import sum_or_zero
from matchspark.operators.aliases import ELO_STAGE, RANKING_STAGE
from matchspark.operators.matches import clean_text, filter_by_period, explode_sides
from matchspark.operators.ratings import RatingHistory, clean_elo, clean_rankings
from matchspark.sources.tables import union_all

# Feature columns that must be non-null in a training row, grouped by input.
REQUIRED_TRAINING_INPUTS = {
    "score": ("home_score", "away_score"),
    "form": ("diff_avg_goals_for", "diff_avg_goals_against", "diff_avg_points"),
    "ranking": ("diff_ranking", "diff_fifa_points", "ranking_local", "ranking_away"),
    "elo": ("diff_elo", "change_local", "change_away"),
}


def count_input_defects(
    matches: DataFrame, rankings: DataFrame, elo: DataFrame
) -> DataFrame:
    """Return the failed and total row counts for each raw table and check."""
    home_score = col("home_score")
    away_score = col("away_score")
    match_defects = _count_defects(
        "match_results",
        clean_text(matches),
        key=("date", "home_team", "away_team"),
        checks={
            "null_team": _any_null("home_team", "away_team"),
            "same_team": col("home_team") == col("away_team"),
            "unplayed": home_score.isNull() & away_score.isNull(),
            "one_score": home_score.isNull() != away_score.isNull(),
            "negative_score": (home_score < 0) | (away_score < 0),
        },
    )
    ranking_defects = _count_defects(
        "team_rankings",
        clean_rankings(rankings),
        key=("team", "rank_date"),
        checks={
            "null_team": _any_null("team"),
            "missing_value": _any_null("total_points", "rank"),
        },
    )
    elo_defects = _count_defects(
        "elo_ratings",
        clean_elo(elo),
        key=("team", "elo_date"),
        checks={
            "null_team": _any_null("team"),
            "missing_value": _any_null("rating", "change"),
            "bad_date": _any_null("elo_date"),
        },
    )
    elo_duplicates = _count_defects(
        "elo_ratings", elo, key=("rating_id",), checks={}, repeats="repeated_row"
    )
    return union_all([match_defects, ranking_defects, elo_defects, elo_duplicates])


def lookup_names(matches: DataFrame, ratings: RatingHistory) -> DataFrame:
    """Return each ``source``'s lookup names for modern-era matches, with appearance counts and date ranges."""
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    raw_name_stats = (
        explode_sides(filter_by_period(matches, ERA_START))
        .groupBy("team")
        .agg(
            count("*").alias("appearances"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    name_by_source = create_map(
        lit(RANKING_STAGE), "ranking_name", lit(ELO_STAGE), "final_name"
    )
    return (
        ratings.aliases.with_lookup_names(clean_text(raw_name_stats), "team")
        .select(
            explode(name_by_source).alias("source", "team"),
            "appearances",
            "first_date",
            "last_date",
        )
        .groupBy("source", "team")
        .agg(F.sum("appearances").alias("appearances"), *date_range_aggs)
    )


def get_rated_names(ratings: RatingHistory) -> DataFrame:
    """Return each ``team`` available for lookup in each ``source``, with its number of ``entries``."""
    ranking_df = ratings.rankings.groupBy("team").agg(count("*").alias("entries"))
    elo_df = ratings.elo.groupBy("team").agg(count("elo_date").alias("entries"))
    counts = ranking_df.withColumn("source", lit(RANKING_STAGE)).unionByName(
        elo_df.withColumn("source", lit(ELO_STAGE))
    )
    return counts.filter(col("entries") > 0)


def find_unmatched_names(matches: DataFrame, ratings: RatingHistory) -> DataFrame:
    """Return the rows of :func:`lookup_names` that have no match in their source."""
    return lookup_names(matches, ratings).join(
        get_rated_names(ratings), ["source", "team"], "left_anti"
    )


def compute_coverage_by_year(features: DataFrame) -> DataFrame:
    """Count, per year, the matches missing each required training input and those with complete inputs."""
    null_checks = {
        f"missing_{name}": _any_null(*columns)
        for name, columns in REQUIRED_TRAINING_INPUTS.items()
    }
    return (
        features.groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("n_matches"),
            *(
                count_if(is_missing).alias(name)
                for name, is_missing in null_checks.items()
            ),
            count_if(~reduce(or_, null_checks.values())).alias("usable"),
        )
        .withColumn("usable_share", col("usable") / col("n_matches"))
    )


def compute_lookahead_by_year(matches: DataFrame, ratings: RatingHistory) -> DataFrame:
    """Summarize the offset between each match date and its nearest rating date, per source and year."""
    modern_matches = clean_text(filter_by_period(matches, ERA_START))
    team_dates = (
        explode_sides(modern_matches)
        .groupBy("team", "date")
        .agg(count("*").alias("sides"))
    )
    date_by_source = create_map(
        lit(RANKING_STAGE), "rank_date", lit(ELO_STAGE), "elo_date"
    )
    lookups = ratings.look_up(team_dates).select(
        "date", "sides", explode(date_by_source).alias("source", "chosen")
    )
    gap_days = datediff("chosen", "date")
    side_count = col("sides")
    conditions = {
        "unmatched": gap_days.isNull(),
        "earlier": gap_days < 0,
        "same_day": gap_days == 0,
        "later": gap_days > 0,
    }
    return lookups.groupBy("source", year("date").alias("year")).agg(
        F.sum(side_count).alias("lookups"),
        *(
            sum_or_zero(when(condition, side_count)).alias(name)
            for name, condition in conditions.items()
        ),
        (
            F.sum(F.abs(gap_days) * side_count)
            / F.sum(when(gap_days.isNotNull(), side_count))
        ).alias("mean_gap_days"),
        F.max(F.abs(gap_days)).alias("max_gap_days"),
    )


def _any_null(*columns: str) -> Column:
    return reduce(or_, (col(name).isNull() for name in columns))


def _count_defects(
    source: str,
    df: DataFrame,
    key: Sequence[str],
    checks: Mapping[str, Column],
    repeats: str = "repeated_key",
) -> DataFrame:
    """Count row-level check failures and duplicate rows in a single scan.

    A duplicate is any row after the first with the same key. Keys containing nulls are not counted as duplicates.
    """
    key_counts = df.groupBy(*key).agg(
        count("*").alias("rows"),
        *(count_if(failed).alias(name) for name, failed in checks.items()),
    )
    totals = key_counts.agg(
        sum_or_zero("rows").alias("total"),
        sum_or_zero(when(~_any_null(*key), col("rows") - 1)).alias(repeats),
        *(sum_or_zero(name).alias(name) for name in checks),
    )
    check_counts = totals.unpivot("total", [*checks, repeats], "check_name", "failed")
    return check_counts.select(
        lit(source).alias("source"), "check_name", "failed", "total"
    )
