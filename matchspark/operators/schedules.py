"""Order a group's remaining fixtures so that few teams need to be tracked at the same time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    greatest,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from matchspark.conventions import DRAW_POINTS, LOSS_POINTS, WIN_POINTS

SIDES = ("home", "away")

# (home, away) points awarded for each outcome, keyed by the outcome's probability column.
POINTS_BY_OUTCOME = {
    "p_draw": (DRAW_POINTS, DRAW_POINTS),
    "p_local": (WIN_POINTS, LOSS_POINTS),
    "p_away": (LOSS_POINTS, WIN_POINTS),
}

# Sentinel tie order and slot for a team whose points do not affect the result.
_NON_CONTENDER = -1


def build_group_schedules(
    open_fixtures: DataFrame, contenders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return, per contender, a ``schedule`` of its group's relevant fixtures (its own first) and the ``slots`` count.

    A contender occupies a slot from its first fixture to its last. Each fixture is an array of outcomes. An outcome
    has a probability (``odds``) and, per side, the team's tie-break ``order``, current ``points``, ``slot``, whether
    this is its first fixture (``starts``), its number of remaining fixtures (``later``) and points awarded (``gain``).
    """
    for side in SIDES:
        standings = contenders.select(*group_cols, "team", "tie_order", "points")
        side_standings = standings.toDF(
            *group_cols, f"{side}_team", f"{side}_order", f"{side}_points"
        )
        open_fixtures = open_fixtures.join(
            side_standings, [*group_cols, f"{side}_team"], "left"
        )
    order_cols = [f"{side}_order" for side in SIDES]
    fixture_struct = struct(
        array(*order_cols).alias("teams"),
        array("home_points", "away_points").alias("points"),
        *POINTS_BY_OUTCOME,
    )
    relevant_fixtures = open_fixtures.dropna(how="all", subset=order_cols).fillna(
        _NON_CONTENDER, order_cols
    )
    group_fixtures = relevant_fixtures.groupBy(*group_cols).agg(
        sort_array(collect_list(fixture_struct)).alias("fixtures")
    )

    @pandas_udf("array<array<int>>")
    def plan_fixtures(fixtures: pd.Series, teams: pd.Series) -> pd.Series:
        pair_lists = ([pair.tolist() for pair in pairs] for pairs in fixtures)
        return pd.Series(
            [
                list(_order_fixtures(pairs, team))
                for pairs, team in zip(pair_lists, teams)
            ]
        )

    num_slots = (
        array_max(transform("plan", lambda step: greatest(step[1], step[4]))) + 1
    )
    contender_fixtures = contenders.select(*group_cols, "tie_order").join(
        group_fixtures, list(group_cols)
    )
    plans = contender_fixtures.withColumn(
        "plan", plan_fixtures("fixtures.teams", "tie_order")
    )
    return plans.select(
        *group_cols,
        "tie_order",
        transform("plan", _fixture_outcomes).alias("schedule"),
        num_slots.alias("slots"),
    )


def _order_fixtures(
    pairs: Sequence[Sequence[int]], first_team: int
) -> Iterator[list[int]]:
    """Yield each fixture's index, then each side's slot, first-fixture flag (0 or 1) and remaining fixture count.

    The order is greedy: after ``first_team``, pick the active team (one that occupies a slot) with the fewest
    remaining fixtures, preferring its fixtures against other active teams.
    """
    pending, slots = defaultdict(set), {}
    for index, pair in enumerate(pairs):
        for team in set(pair) - {_NON_CONTENDER}:
            pending[team].add(index)
    while pending:
        next_team = (
            first_team
            if first_team in pending
            else min(slots or pending, key=lambda team: (len(pending[team]), team))
        )
        index = min(
            pending[next_team], key=lambda i: (len(set(pairs[i]) - slots.keys()), i)
        )
        step = [index]
        for team in pairs[index]:
            is_first_fixture = team != _NON_CONTENDER and team not in slots
            if is_first_fixture:
                slots[team] = min(set(range(len(slots) + 1)) - set(slots.values()))
            pending[team].discard(index)
            step += (
                slots.get(team, _NON_CONTENDER),
                int(is_first_fixture),
                len(pending[team]),
            )
        for team in (team for team in pairs[index] if not pending[team]):
            del pending[team]
            slots.pop(team, None)
        yield step


def _fixture_outcomes(step: Column) -> Column:
    fixture, side_cols = col("fixtures")[step[0]], []
    for i, side in enumerate(SIDES):
        slot, start_flag, num_remaining = (step[3 * i + offset] for offset in (1, 2, 3))
        side_fields = dict(
            order=fixture.teams[i],
            points=fixture.points[i],
            slot=slot,
            starts=start_flag == 1,
            later=num_remaining,
        )
        side_cols += (
            value.alias(f"{side}_{name}") for name, value in side_fields.items()
        )
    outcomes = (
        struct(
            fixture[prob_col].alias("odds"),
            *side_cols,
            lit(home_gain).alias("home_gain"),
            lit(away_gain).alias("away_gain"),
        )
        for prob_col, (home_gain, away_gain) in POINTS_BY_OUTCOME.items()
    )
    return array(*outcomes)
