"""Tests that long-window form is exact and its cost is independent of window length. All data is synthetic."""

import re

import pytest

from matchspark.operators.form import LONG_FORM_LENGTH, compute_daily_form
from tests.test_physical_plans import executed_plan


@pytest.mark.parametrize("played_only", [False, True])
def test_long_form_uses_running_totals(spark, played_only):
    goals = [
        None if day % 7 == 0 or 40 < day < 80 else 2**31 - 1 if day < 3 else day % 5
        for day in range(120)
    ]
    matches = spark.createDataFrame(
        list(enumerate(goals)), "match_id long, home_score int"
    ).selectExpr(
        "*",
        "date_from_unix_date(int(match_id)) AS date",
        "'a' AS home_team",
        "'b' AS away_team",
        "1 AS away_score",
    )

    def compute_trailing_mean(day):
        prior_scores = [
            score for score in goals[:day] if score is not None or not played_only
        ]
        non_null_scores = [
            score for score in prior_scores[-LONG_FORM_LENGTH:] if score is not None
        ]
        return sum(non_null_scores) / len(non_null_scores) if non_null_scores else None

    form_df = compute_daily_form(matches, LONG_FORM_LENGTH, played_only)
    assert [
        row.avg_goals_for for row in sorted(form_df.collect()) if row.team == "a"
    ] == [*map(compute_trailing_mean, range(120))]
    assert not re.search(rf"Frame, -{LONG_FORM_LENGTH}, -1", executed_plan(form_df))
