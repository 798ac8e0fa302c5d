"""Tests for feature table invariants and rolling form on a worked example."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from matchspark.errors import InputError
from matchspark.operators.features import LEAK_FREE_SPEC, FeatureSpec, build_features
from matchspark.operators.form import compute_daily_form, legacy_form
from matchspark.operators.matches import (
    filter_by_period,
    filter_by_team,
    filter_by_tournament,
)
from matchspark.operators.ratings import RatingHistory
from matchspark.plans import folder
from matchspark.sources.schemas import DERIVED_FEATURES, MATCH_RESULTS
from matchspark.sources.tables import create_literal_table


@pytest.fixture
def alternating(spark):
    """Return matches in which A and B alternate as the home team and the away team is null."""
    games = enumerate(
        [("A", 1), ("B", 10), ("A", 2), ("B", 20), ("A", 3), ("B", 30)], start=1
    )
    rows = [
        (n, date(2020, 1, n), team, None, goals, 0, f"{team} Cup", None, None)
        for n, (team, goals) in games
    ]
    return create_literal_table(spark, rows, MATCH_RESULTS)


def collect_avg_goals_for(form_df):
    return [row.avg_goals_for for row in form_df.orderBy("date").collect()]


def test_form_is_computed_per_team(alternating):
    assert collect_avg_goals_for(compute_daily_form(alternating)) == [
        None,
        None,
        1,
        10,
        1.5,
        15,
    ]
    assert collect_avg_goals_for(compute_daily_form(alternating, length=1)) == [
        None,
        None,
        1,
        10,
        2,
        20,
    ]


def test_legacy_form_mixes_teams(alternating):
    assert collect_avg_goals_for(legacy_form(alternating)) == [
        None,
        None,
        1,
        5.5,
        13 / 3,
        32 / 3,
    ]


def test_match_filters(alternating):
    def collect_ids(matches):
        return sorted(row.match_id for row in matches.collect())

    swapped_df = alternating.withColumns(
        {"home_team": col("away_team"), "away_team": col("home_team")}
    )
    assert (
        collect_ids(filter_by_team(alternating, "A"))
        == collect_ids(filter_by_team(swapped_df, "A"))
        == [1, 3, 5]
    )
    assert (
        collect_ids(filter_by_tournament(alternating, "BCup")) == [2, 4, 6]
        and collect_ids(filter_by_tournament(alternating, "Cup")) == []
    )
    assert collect_ids(
        filter_by_period(alternating, date(2020, 1, 2), date(2020, 1, 4))
    ) == [2, 3]


def test_leak_free_features_ignore_data_on_or_after_match_date(spark, awkward_dir):
    matches = folder.load_results(spark, awkward_dir)
    ratings = folder.load_ratings(spark, awkward_dir)
    match_date = date(2024, 1, 3)
    masked_scores = {
        name: when(col("date") < match_date, col(name))
        for name in ("home_score", "away_score")
    }
    prior_ratings = RatingHistory(
        ratings.rankings.filter(col("rank_date") < match_date),
        ratings.elo.filter(col("elo_date") < match_date),
        ratings.aliases,
    )

    def collect_match_date_rows(features_df):
        df = (
            features_df.filter(col("date") == match_date)
            .select("match_id", *DERIVED_FEATURES)
            .drop("result")
        )
        return sorted(df.collect())

    full_history_rows = collect_match_date_rows(
        build_features(matches, ratings, LEAK_FREE_SPEC)
    )
    assert len(full_history_rows) > 5
    assert (
        collect_match_date_rows(
            build_features(
                matches.withColumns(masked_scores), prior_ratings, LEAK_FREE_SPEC
            )
        )
        == full_history_rows
    )


def test_invalid_settings_raise_input_error(alternating):
    with pytest.raises(InputError, match="cannot be leak-free"):
        FeatureSpec(leak_free=True, legacy_form=True)
    with pytest.raises(InputError, match="at least 1"):
        compute_daily_form(alternating, length=0)
