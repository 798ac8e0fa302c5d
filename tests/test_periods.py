"""Tests that feature rows are shuffled once, into date order, and only skewed teams need an extra shuffle."""

from collections import Counter

import pytest

from matchspark.operators import periods, skew
from matchspark.operators.asof import (
    Direction,
    AsOfTable,
    asof_join,
    compact_skewed_history,
)
from matchspark.operators.form import get_bounded_appearances
from matchspark.operators.matches import MATCH_ORDER, join_daily_metrics, get_team_days
from matchspark.operators.ordered import ensure_sorted
from matchspark.sources.workspace import materialize
from tests.scans import shuffled_columns
from tests.test_physical_plans import executed_plan

SCATTERED_DATE_EXPR = "date_add('1969-12-01', int(id * 37 % 101))"


def fixtures(spark, date_expr=SCATTERED_DATE_EXPR, home_team_expr="string(id % 7)"):
    side_exprs = (
        f"{home_team_expr} AS home_team",
        "string(id % 11) AS away_team",
        "1 AS home_score",
        "0 AS away_score",
    )
    return spark.range(600).selectExpr(
        "id AS match_id", f"{date_expr} AS date", *side_exprs
    )


def attach_team_day_tags(matches):
    return join_daily_metrics(
        matches,
        get_team_days(matches).selectExpr("*", "concat(team, '@', date) AS tag"),
    )


def test_joined_matches_are_sorted_by_date_without_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(periods, "_MIN_PERIOD_ROWS", 10)
    joined_df = attach_team_day_tags(fixtures(spark))
    assert executed_plan(joined_df).count("- Exchange ") == 3
    sorted_df = ensure_sorted(materialize(joined_df), MATCH_ORDER)
    assert sorted_df.rdd.getNumPartitions() == 4 and not shuffled_columns(sorted_df)
    assert sorted_df.collect() == joined_df.orderBy(*MATCH_ORDER).collect()


def test_skewed_and_null_dates_preserve_rows_and_order(spark, monkeypatch):
    monkeypatch.setattr(periods, "_MIN_PERIOD_ROWS", 10)
    monkeypatch.setattr(skew, "PART_ROWS", 100)
    date_expr = f"CASE id % 4 WHEN 0 THEN DATE '1970-01-05' WHEN 1 THEN NULL ELSE {SCATTERED_DATE_EXPR} END"
    matches = fixtures(spark, date_expr)
    rows = ensure_sorted(
        materialize(attach_team_day_tags(matches)), MATCH_ORDER
    ).collect()
    assert [row.match_id for row in rows] == [
        row.match_id for row in matches.orderBy(*MATCH_ORDER).collect()
    ]
    for row in rows:
        tags = tuple(
            row.date and f"{team}@{row.date}" for team in (row.home_team, row.away_team)
        )
        assert (row.tag_local, row.tag_away) == tags


def test_only_skewed_teams_are_compacted_per_day(spark, monkeypatch):
    monkeypatch.setattr(skew, "PART_ROWS", 100)
    matches = fixtures(
        spark, "date_add('2020-01-01', int(id % 2))", "if(id < 550, 'hot', 'calm')"
    )
    appearance_counts = Counter(
        row.team for row in get_bounded_appearances(matches, 3, False).collect()
    )
    compacted_df = compact_skewed_history(
        AsOfTable(matches, ["home_team"], "date", "match_id")
    )
    assert (appearance_counts["hot"], appearance_counts["calm"]) == (6, 50)
    assert Counter(row.home_team for row in compacted_df.collect()) == {
        "hot": 4,
        "calm": 50,
    }


@pytest.mark.parametrize("part_rows", [2, 100])
def test_asof_join_ignores_values_from_rows_with_null_tiebreaker(
    spark, monkeypatch, part_rows
):
    monkeypatch.setattr(skew, "PART_ROWS", part_rows)
    history_df = spark.createDataFrame(
        [(10, None, 1), (10, 5, 2), (10, 6, 3), (20, None, 4)],
        "day int, id int, value int",
    )
    history = AsOfTable(
        history_df.selectExpr(
            "'a' AS k", "date_from_unix_date(day) AS at", "id", "value"
        ),
        ["k"],
        "at",
        "id",
    )
    days_df = spark.createDataFrame([(9,), (11,), (19,), (21,)], "day int")
    left_df = days_df.selectExpr("day", "'a' AS k", "date_from_unix_date(day) AS date")
    joined_df = asof_join(left_df, history, on="date", direction=Direction.NEAREST)
    expected = [(9, 10, 2), (11, 10, 3), (19, 20, None), (21, 20, None)]
    assert (
        sorted(joined_df.selectExpr("day", "unix_date(at)", "value").collect())
        == expected
    )
