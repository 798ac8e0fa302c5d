"""Check exact qualification probabilities against brute-force enumeration of all outcomes."""

from itertools import combinations, product

import numpy as np
import pytest

from matchspark.operators.qualification import compute_qualification_chances
from matchspark.plans.groups import group_standings
from matchspark.plans.groups_sql import GROUP_STANDINGS
from tests.sql_check import assert_matches_sql

STANDINGS_SCHEMA = "group_name string, team string, points int, tie_order int"
FIXTURE_SCHEMA = "group_name string, home_team string, away_team string, p_draw double, p_local double, p_away double"


def chances(spark, groups, places=2):
    """Return each group's qualification percentages, sorted by tie order.

    `groups` maps a group name to its current points and its (home, away, probabilities) fixtures.
    """
    standings = [
        (name, f"t{i}", team_points, i + 1)
        for name, (points, _) in groups.items()
        for i, team_points in enumerate(points)
    ]
    fixtures = [
        (name, f"t{h}", f"t{a}", *p)
        for name, (_, group_fixtures) in groups.items()
        for h, a, p in group_fixtures
    ]
    input_dfs = spark.createDataFrame(
        standings, STANDINGS_SCHEMA
    ), spark.createDataFrame(fixtures, FIXTURE_SCHEMA)
    result_df = compute_qualification_chances(*input_dfs, places=places)
    return (
        result_df.toPandas()
        .sort_values("tie_order")
        .groupby("group_name")
        .qualify_pct.agg(list)
        .to_dict()
    )


def enumerate_outcomes(points, fixtures):
    scenarios = np.array(list(product(range(3), repeat=len(fixtures))), dtype=int)
    final_points = np.tile(points, (len(scenarios), 1))
    weights = np.ones(len(scenarios))
    for outcomes, (home, away, probabilities) in zip(scenarios.T, fixtures):
        final_points[:, home] += np.take([1, 3, 0], outcomes)
        final_points[:, away] += np.take([1, 0, 3], outcomes)
        weights *= np.take(probabilities, outcomes)
    return final_points, weights


def chances_by_enumeration(points, fixtures, places):
    final_points, weights = enumerate_outcomes(points, fixtures)
    return (
        100
        * weights
        @ (np.argsort(np.argsort(-final_points, kind="stable"), kind="stable") < places)
    )


@pytest.mark.parametrize(("places", "listed_teams"), [(2, 0), (3, 0), (3, 8)])
@pytest.mark.usefixtures("many_partitions")
def test_chances_match_enumeration_for_varied_groups(
    spark, monkeypatch, places, listed_teams
):
    monkeypatch.setattr("matchspark.operators.small_groups.MAX_TEAMS", listed_teams)
    rng = np.random.default_rng(places)

    def make_fixtures(pairs):
        return [
            (*rng.permutation(pair), rng.dirichlet([1, 2, 2]).tolist())
            for pair in pairs
        ]

    groups = {
        "lone": ([0], []),
        "finished": ([4, 9, 4, 0], []),
        "four": ([0] * 4, make_fixtures(combinations(range(4), 2))),
        "five": ([0, 1, 0, 0, 2], make_fixtures(combinations(range(5), 2))),
        "all drawn": (
            [0] * 4,
            [(*pair, [1.0, 0.0, 0.0]) for pair in combinations(range(4), 2)],
        ),
        "six under way": (
            [3, 0, 1, 1, 0, 3],
            make_fixtures(list(combinations(range(6), 2))[3:]),
        ),
        "large, nearly over": (
            rng.integers(20, 24, 40).tolist(),
            make_fixtures([(30, 31), (5, 39), (5, 31)]),
        ),
    }
    actual = chances(spark, groups, places)
    for name, (points, fixtures) in groups.items():
        np.testing.assert_allclose(
            actual[name],
            chances_by_enumeration(points, fixtures, places),
            atol=1e-9,
            err_msg=name,
        )


@pytest.mark.usefixtures("many_partitions")
def test_standings_match_sql_when_groups_exceed_task_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("matchspark.operators.groups._MAX_MEMBERS_PER_TASK", 2)
    assert_matches_sql(
        group_standings(spark, awkward_dir), GROUP_STANDINGS, awkward_dir
    )


def chances_by_convolution(points, components, places):
    """Return qualification percentages for fixtures split into components that share no team.

    Enumerate each component's outcomes, then convolve the distributions of the number of teams ranked ahead.
    """
    component_outcomes = []
    for fixtures in components:
        teams = sorted({team for fixture in fixtures for team in fixture[:2]})
        final_points, scenario_weights = enumerate_outcomes(points, fixtures)
        component_outcomes.append(
            (teams, 1000 * final_points[:, teams] - np.array(teams), scenario_weights)
        )
    percentages = np.zeros(len(points))
    for teams, rank_keys, weights in component_outcomes:
        for (scenario, team_index), rank_key in np.ndenumerate(rank_keys):
            teams_ahead_pmf = np.eye(len(teams))[(rank_keys[scenario] > rank_key).sum()]
            for _, other_keys, other_weights in (
                other for other in component_outcomes if other[0] != teams
            ):
                teams_ahead_pmf = np.convolve(
                    teams_ahead_pmf,
                    np.bincount((other_keys > rank_key).sum(axis=1), other_weights),
                )
            percentages[teams[team_index]] += (
                100 * weights[scenario] * teams_ahead_pmf[:places].sum()
            )
    return percentages


def test_handles_groups_with_many_remaining_fixtures_alongside_small_groups(spark):
    rng = np.random.default_rng(0)

    def make_round_robin(teams):
        return [
            (*rng.permutation(pair), rng.dirichlet([1, 2, 2]).tolist())
            for pair in combinations(teams, 2)
        ]

    components = [
        make_round_robin(teams)
        for teams in np.split(rng.permutation(26), [4, 8, 12, 15, 18, 21, 24])
    ]
    league_fixtures = make_round_robin(range(10))
    groups = {
        "ordinary": ([0] * 4, make_round_robin(range(4))),
        "sparse": (rng.integers(0, 4, 26).tolist(), sum(components, [])),
        "partly decided": (
            [0] * 10 + [40, 41, 39, 42],
            [
                *league_fixtures,
                *make_round_robin([10, 11, 12]),
                *make_round_robin([0, 13]),
            ],
        ),
    }
    actual = chances(spark, groups)
    assert len(groups["sparse"][1]) == 31 and all(
        sum(percentages) == pytest.approx(200) for percentages in actual.values()
    )
    np.testing.assert_allclose(
        actual["ordinary"], chances_by_enumeration(*groups["ordinary"], 2), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["sparse"],
        chances_by_convolution(groups["sparse"][0], components, 2),
        atol=1e-9,
    )
    points, fixtures = groups["partly decided"]
    np.testing.assert_allclose(
        actual["partly decided"],
        chances_by_enumeration(points, fixtures[len(league_fixtures) :], 2),
        atol=1e-9,
    )
