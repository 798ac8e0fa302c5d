"""Validate fitted ratings by recomputing earned and expected scores match by match."""

from collections import Counter

import pytest

from matchspark.operators.strength import adjusted_strength, fitted_elo
from matchspark.plans import folder

MATCH_SCHEMA = "match_id long, date date, home_team string, away_team string, home_score int, away_score int"


def assert_ratings_fit_results(matches_df):
    ratings = {row.team: row for row in fitted_elo(matches_df).collect()}
    match_counts = Counter()
    earned = Counter()
    expected = Counter()
    for row in (
        matches_df.dropna(subset=["home_score", "away_score"])
        .filter("home_team <> away_team")
        .collect()
    ):
        home_outcome = (row.home_score > row.away_score) + (
            row.home_score == row.away_score
        ) / 2
        home, away = row.home_team, row.away_team
        for team, opponent, outcome in (
            (home, away, home_outcome),
            (away, home, 1 - home_outcome),
        ):
            match_counts[team] += 1
            earned[team] += outcome
            expected[team] += 1 / (
                1 + 10 ** ((ratings[opponent].rating - ratings[team].rating) / 400)
            )
    assert set(ratings) == set(match_counts)
    for name, team in ratings.items():
        assert (team.n_matches, team.earned) == (match_counts[name], earned[name] + 0.5)
        assert team.expected == pytest.approx(
            expected[name] + 1 / (1 + 10 ** ((1500 - team.rating) / 400))
        )
        assert abs(team.earned - team.expected) <= 0.001 * (team.n_matches + 1)


def test_ratings_fit_edge_case_data(spark, awkward_dir):
    assert_ratings_fit_results(folder.load_modern_results(spark, awkward_dir))


def test_ratings_fit_realistic_schedule(spark, small_dir):
    assert_ratings_fit_results(folder.load_modern_results(spark, small_dir))


def test_ratings_converge_for_isolated_pairs_and_unbeaten_teams(spark):
    isolated_matches = [("a", "b", 1, 0)] * 35 + [("a", "b", 0, 1)] * 15
    one_sided_matches = [("x", "y", 1, 0), ("y", "z", 1, 0)] * 40
    assert_ratings_fit_results(
        spark.createDataFrame(
            [(0, None, *match) for match in isolated_matches + one_sided_matches],
            MATCH_SCHEMA,
        )
    )


def test_adjusted_strength_is_empty_when_no_goals_are_scored(spark):
    assert adjusted_strength(
        spark.createDataFrame([(1, None, "a", "b", 0, 0)], MATCH_SCHEMA)
    ).isEmpty()
