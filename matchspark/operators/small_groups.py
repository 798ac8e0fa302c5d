"""Qualification probabilities for groups small enough to enumerate every outcome combination in memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    pandas_udf,
    sort_array,
    struct,
)

from matchspark.operators.matches import TEAM_COLUMNS
from matchspark.operators.schedules import POINTS_BY_OUTCOME

# A round robin of five teams has ten fixtures and 59,049 outcome combinations.
MAX_TEAMS, MAX_FIXTURES = 8, 10


def small_groups(teams: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the keys of the groups whose team count and ``open_fixtures`` are within the enumeration limits."""
    is_small = (count("*") <= MAX_TEAMS) & (
        F.sum("open_fixtures") <= len(TEAM_COLUMNS) * MAX_FIXTURES
    )
    return (
        teams.groupBy(*group_cols)
        .agg(is_small.alias("is_small"))
        .where("is_small")
        .select(*group_cols)
    )


def compute_small_group_chances(
    teams: DataFrame,
    open_fixtures: DataFrame,
    group_cols: Sequence[str],
    qualifying_places: int,
) -> DataFrame:
    """Return the qualification ``chance`` of each team in small groups, keyed by group and ``tie_order``.

    Each group is aggregated into one row and evaluated in a single step.
    """

    @pandas_udf("array<double>")
    def compute_chances(
        standings_batch: pd.Series, fixtures_batch: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _enumerate_chances(*group, qualifying_places)
                for group in zip(standings_batch, fixtures_batch)
            ]
        )

    standings = teams.select(
        *group_cols, struct("tie_order", "team", "points").alias("standing")
    )
    fixtures = open_fixtures.select(
        *group_cols, struct(*TEAM_COLUMNS, *POINTS_BY_OUTCOME).alias("fixture")
    )
    groups = (
        standings.unionByName(fixtures, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("standing", "fixture")
            )
        )
        .withColumns(
            {
                "tie_order": col("standings.tie_order"),
                "chance": compute_chances("standings", "fixtures"),
            }
        )
    )
    return groups.select(*group_cols, inline(arrays_zip("tie_order", "chance")))


def _enumerate_chances(
    standings: Sequence[dict], fixtures: Sequence[dict], qualifying_places: int
) -> np.ndarray:
    """Return each team's qualification probability, in tie-break order.

    ``points`` has one row per team and one column per outcome combination.
    """
    team_index = {standing["team"]: i for i, standing in enumerate(standings)}
    points, probs = np.array(
        [[standing["points"]] for standing in standings], np.int32
    ), np.ones(1)
    for fixture in fixtures:
        gains = np.zeros((len(standings), len(POINTS_BY_OUTCOME), 1), np.int32)
        gains[[team_index[fixture[team_col]] for team_col in TEAM_COLUMNS], :, 0] = (
            np.transpose(list(POINTS_BY_OUTCOME.values()))
        )
        points = (points[:, None] + gains).reshape(len(standings), -1)
        probs = np.outer([fixture[name] for name in POINTS_BY_OUTCOME], probs).ravel()
    ahead_counts = (
        (points[:i] >= team_points).sum(axis=0) + (points[i:] > team_points).sum(axis=0)
        for i, team_points in enumerate(points)
    )
    return np.array(
        [probs[num_ahead < qualifying_places].sum() for num_ahead in ahead_counts]
    )
