"""Tests for the reduced rating history persisted in the feature store."""

from itertools import groupby

from matchspark.operators.aliases import TeamAliases
from matchspark.operators.ratings import RatingHistory


def test_reduced_ratings_keep_first_and_last_per_day_clustered_by_team(
    spark, many_partitions
):
    source_df = spark.range(600).selectExpr(
        "string(id % 5)", "date_add('2020-01-01', int(id / 15))", "id", "id", "id"
    )
    rankings_df = source_df.toDF(
        "team", "rank_date", "ranking_id", "total_points", "rank"
    )
    elo_df = source_df.toDF("team", "elo_date", "rating_id", "rating", "change")
    reduced_rows = (
        RatingHistory(rankings_df, elo_df, TeamAliases()).reduced().elo.collect()
    )
    assert sorted(row.rating_id for row in reduced_rows) == [
        i for i in range(600) if i % 15 // 5 != 1
    ]
    dates_by_team = [
        [row.elo_date for row in team_rows]
        for _, team_rows in groupby(reduced_rows, lambda row: row.team)
    ]
    assert len(dates_by_team) == 5 and all(
        dates == sorted(dates) for dates in dates_by_team
    )
