"""A small synthetic league and helpers for testing incremental updates."""

import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from matchspark.operators.aliases import TeamAliases
from matchspark.operators.ratings import RatingHistory


def make_league(spark: SparkSession) -> tuple[DataFrame, RatingHistory]:
    """Build one match per day between teams T0 to T4, and a rating history for teams T0 to T5."""
    days = spark.range(60, numPartitions=2)
    date_expr = "date_add('2020-01-01', int(id))"
    team_expr = "concat('T', id % 6) AS team"
    matches = days.selectExpr(
        "id AS match_id",
        f"{date_expr} AS date",
        "concat('T', id % 5) AS home_team",
        "concat('T', (id + 2) % 5) AS away_team",
        "int(id % 4) AS home_score",
        "int(id % 3) AS away_score",
        "'Cup' AS tournament",
    )
    rankings = days.selectExpr(
        "id ranking_id",
        f"{date_expr} rank_date",
        team_expr,
        "id / 2 total_points",
        "int(id) rank",
    )
    elo = days.selectExpr(
        "id AS rating_id",
        f"{date_expr} AS elo_date",
        team_expr,
        "id / 4 AS rating",
        "id / 8 AS change",
    )
    return matches, RatingHistory(rankings, elo, TeamAliases({}))


def make_score_update(matches: DataFrame, match_id: int) -> DataFrame:
    """Build an update record that changes the home score of one match."""
    metadata = {
        "update_id": lit(1).cast("long"),
        "changed_at": timestamp_seconds(lit(0)),
        "withdrawn": lit(False),
    }
    return matches.filter(col("match_id") == match_id).withColumns(
        {"home_score": lit(9), **metadata}
    )


def record_lookups(monkeypatch: pytest.MonkeyPatch) -> list[Row]:
    """Spy on `RatingHistory.look_up` and return a list that accumulates the requested (team, date) rows."""
    lookups = []
    original_look_up = RatingHistory.look_up

    def spy_look_up(ratings, days, *args):
        lookups.extend(days.select("team", "date").collect())
        return original_look_up(ratings, days, *args)

    monkeypatch.setattr(RatingHistory, "look_up", spy_look_up)
    return lookups
