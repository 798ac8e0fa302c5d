"""Exact probabilities of finishing in a group's qualifying places.

Instead of running a Monte Carlo simulation, every combination of outcomes of a group's open fixtures
is weighted by its probability. A row is one *scenario* for one team: its target final points, the number
of rivals already guaranteed to finish ahead, and the points each undecided team still needs (to finish
ahead or, for the team itself, to reach the target). Each fixture expands a row into its outcomes.
A row is pruned once enough rivals are ahead, and identical scenarios are merged every few fixtures.

A team occupies a state column only from its first fixture until it is decided, so the cost of unconnected
fixtures is additive rather than multiplicative. Any group is supported, but a large, densely connected
group with no results yet takes exponential time, distributed across the cluster. Groups of typical size
skip this algorithm and have their outcomes enumerated in a single step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from matchspark.conventions import (
    DRAW_POINTS,
    OUTCOME_CLASSES,
    PROBABILITY_COLUMNS,
    WIN_POINTS,
)
from matchspark.functions.outcomes import is_played
from matchspark.operators.groups import QUALIFYING_PLACES
from matchspark.operators.matches import TEAM_COLUMNS, select_by_side, explode_sides
from matchspark.operators.ordered import top_n_per_group
from matchspark.operators.schedules import SIDES, build_group_schedules
from matchspark.operators.small_groups import compute_small_group_chances, small_groups
from matchspark.session import run_concurrently
from matchspark.sources.tables import union_all
from matchspark.sources.workspace import (
    LoopState,
    broadcast_if_small,
    create_lookup_table,
    write_scratch_table,
)

# Schedules with few active teams produce few scenarios, so they can be merged less often.
_FIXTURES_PER_MERGE = 1
_FIXTURES_PER_COMMON_MERGE = 4

_BRANCHES_PER_TASK = 1_000_000

# Schedules share a query plan if they are in the same power-of-two size bucket, or no larger than a five-team group's.
_COMMON_SLOTS, _COMMON_FIXTURES = 5, 12


def compute_qualification_chances(
    standings: DataFrame,
    open_fixtures: DataFrame,
    by: Sequence[str] = ("group_name",),
    places: int = QUALIFYING_PLACES,
) -> DataFrame:
    """Add each team's ``open_fixtures``, ``expected_points`` and ``qualify_pct`` to the standings.

    Args:
        standings: One row per ``by`` and ``team``, with its current ``points`` and its ``tie_order``.
        open_fixtures: The ``by`` columns, both teams and three probabilities that sum to 1. Outcomes are
            assumed to be independent. This DataFrame is scanned several times.
        by: The columns that identify a group, and the forecaster if there are several.
        places: The number of teams that qualify.
    """
    by, team_keys = list(by), [*by, "tie_order"]
    teams = write_scratch_table(_with_points_projection(standings, open_fixtures, by))
    small_group_keys = create_lookup_table(small_groups(teams, by))
    chances = compute_small_group_chances(
        *(df.join(small_group_keys, by, "left_semi") for df in (teams, open_fixtures)),
        by,
        places,
    )
    if not (remaining_teams := teams.join(small_group_keys, by, "left_anti")).isEmpty():
        chances = chances.unionByName(
            _compute_scenario_chances(remaining_teams, open_fixtures, by, places)
        )
    qualify_pct = least(100 * coalesce("chance", lit(0.0)), lit(100.0))
    return (
        teams.join(chances, team_keys, "left")
        .withColumn("qualify_pct", qualify_pct)
        .drop("chance")
    )


def compute_chances_by_forecaster(
    standings: DataFrame, fixtures: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute pre-tournament chances for each forecaster whose normalized forecasts cover an entire group."""
    by = ["model", "group_name"]
    fixture_forecasts = write_scratch_table(fixtures.join(forecasts, "match_id"))
    covered_groups = (
        fixture_forecasts.groupBy(*by)
        .count()
        .join(fixtures.groupBy("group_name").count(), ["group_name", "count"])
    )
    initial_standings = standings.join(
        covered_groups.select(*by), "group_name"
    ).withColumn("points", lit(0))
    return compute_qualification_chances(initial_standings, fixture_forecasts, by)


def compute_live_chances(
    standings: DataFrame, fixtures: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute chances from the current standings.

    Each open fixture uses its mean normalized forecast, or uniform probabilities if it has none.
    """
    unplayed = fixtures.filter(~is_played()).join(forecasts, "match_id", "left")
    means = (
        coalesce(avg(name), lit(1 / len(OUTCOME_CLASSES))).alias(name)
        for name in PROBABILITY_COLUMNS
    )
    return compute_qualification_chances(
        standings,
        write_scratch_table(unplayed.groupBy("group_name", *TEAM_COLUMNS).agg(*means)),
    )


def _with_points_projection(
    standings: DataFrame, open_fixtures: DataFrame, by: Sequence[str]
) -> DataFrame:
    expected_gain = F.sum(
        WIN_POINTS * select_by_side("p_local", "p_away") + DRAW_POINTS * col("p_draw")
    ).alias("gain")
    fixture_count = count("*").cast("int").alias("open_fixtures")
    projections = (
        explode_sides(open_fixtures)
        .groupBy(*by, "team")
        .agg(fixture_count, expected_gain)
    )
    teams = standings.join(projections, [*by, "team"], "left").fillna(
        0, ["open_fixtures", "gain"]
    )
    return teams.withColumn("expected_points", col("points") + col("gain")).drop("gain")


def _compute_scenario_chances(
    teams: DataFrame, open_fixtures: DataFrame, by: list[str], places: int
) -> DataFrame:
    team_keys = [*by, "tie_order"]
    contenders = write_scratch_table(_filter_contenders(teams, by, places))
    schedules = write_scratch_table(
        build_group_schedules(open_fixtures, contenders, by).withColumn(
            "shape", _schedule_size_bucket()
        )
    )
    # Size buckets are logarithmic, so only a few rows are collected to the driver.
    buckets = (
        schedules.groupBy("shape")
        .agg(F.max("slots"), F.max(size("schedule")))
        .collect()
    )
    solvers = (
        partial(
            _solve_schedule_bucket,
            contenders,
            schedules.filter(col("shape") == bucket),
            team_keys,
            places,
            slots,
            fixtures,
        )
        for bucket, slots, fixtures in buckets
    )
    already_qualified = contenders.join(schedules, team_keys, "left_anti").select(
        *team_keys, lit(1.0).alias("chance")
    )
    return union_all([already_qualified, *run_concurrently(*solvers)])


def _filter_contenders(teams: DataFrame, by: Sequence[str], places: int) -> DataFrame:
    """Return the teams that are among their group's current ``leaders`` or can still overtake one.

    No other team can qualify or finish ahead of a team that does.
    """
    standing = struct("points", "tie_order", "open_fixtures")
    top_teams = top_n_per_group(teams, by, [desc("points"), "tie_order"], places)
    leaders = top_teams.groupBy(*by).agg(collect_list(standing).alias("leaders"))
    max_points = col("points") + WIN_POINTS * col("open_fixtures")
    return teams.join(leaders, list(by)).filter(
        size(_leaders_ahead_of(max_points)) < places
    )


def _leaders_ahead_of(points: Column) -> Column:
    return F.filter(
        "leaders",
        lambda rival: rival.points + (rival.tie_order < col("tie_order")).cast("int")
        > points,
    )


def _schedule_size_bucket() -> Column:
    size_ratios = col("slots") / _COMMON_SLOTS, size("schedule") / _COMMON_FIXTURES
    return concat_ws(
        "-", *(ceil(log2(greatest(ratio, lit(1)))) for ratio in size_ratios)
    )


def _solve_schedule_bucket(
    contenders: DataFrame,
    schedules: DataFrame,
    team: list[str],
    places: int,
    slots: int,
    fixtures: int,
) -> DataFrame:
    """Compute ``chance`` for the contenders in one schedule size bucket. Teams with zero chance are omitted."""
    need_cols = [f"need_{slot}" for slot in range(slots)]
    loop_state = LoopState()
    scenario_keys = [*team, "target", "ahead", *need_cols]
    schedules = broadcast_if_small(schedules)
    batch_size = (
        _FIXTURES_PER_COMMON_MERGE if slots <= _COMMON_SLOTS else _FIXTURES_PER_MERGE
    )
    target_points = sequence(
        "points", col("points") + WIN_POINTS * col("open_fixtures")
    )
    leaders_ahead = _leaders_ahead_of(col("target"))
    scenarios = (
        contenders.join(schedules, team, "left_semi")
        .withColumn("target", explode(target_points))
        .filter(size(leaders_ahead) < places)
        .withColumn(
            "ahead",
            size(F.filter(leaders_ahead, lambda rival: rival.open_fixtures == 0)),
        )
        .withColumns(
            {"chance": lit(1.0), **dict.fromkeys(need_cols, lit(None).cast("int"))}
        )
    )
    # Shorter schedules start later, so their expanded scenarios are not carried through extra iterations.
    for num_remaining in reversed(range(0, fixtures, batch_size)):
        current_batch = F.slice(
            reverse("schedule"), num_remaining + 1, batch_size
        ).alias("due")
        later_outcomes = flatten(F.slice(reverse("schedule"), 1, num_remaining))
        has_pending_teams = exists(
            later_outcomes, lambda outcome: outcome.home_starts | outcome.away_starts
        ).alias("awaits_teams")
        batch_df = schedules.select(*team, current_batch, has_pending_teams)
        expanded_df = _repartition_scenarios(
            scenarios.select(*scenario_keys, "chance"), scenario_keys, batch_size
        ).join(batch_df, team)
        for index in reversed(range(min(fixtures - num_remaining, batch_size))):
            expanded_df = _expand_scenarios(
                expanded_df, get("due", index), need_cols, places
            )
        # The target only initializes each team's points needed. Once all teams have started, merge across targets.
        expanded_df = expanded_df.withColumn(
            "target", when(col("awaits_teams"), col("target"))
        )
        merged_df = expanded_df.groupBy(
            *(scenario_keys if num_remaining else team)
        ).agg(F.sum("chance").alias("chance"))
        scenarios = loop_state.advance(merged_df)
    return scenarios


def _repartition_scenarios(
    scenarios: DataFrame, keys: Sequence[str], fixtures: int
) -> DataFrame:
    """Repartition by the estimated row count after expansion, since a small input explodes into many rows."""
    estimated_rows = scenarios.count() * len(OUTCOME_CLASSES) ** fixtures
    return scenarios.repartition(
        math.ceil(estimated_rows / _BRANCHES_PER_TASK) or 1, *keys
    )


def _expand_scenarios(
    scenarios: DataFrame, outcomes: Column, need_cols: Sequence[str], places: int
) -> DataFrame:
    """Expand scenarios by a fixture's ``outcomes`` and prune infeasible ones. Rows with no fixture are unchanged."""
    slot_cases = " ".join(
        f"WHEN {slot} THEN {name}" for slot, name in enumerate(need_cols)
    )
    remaining_needs = {}
    update_cases = []
    ahead_increments = []
    feasibility_checks = []
    for side in SIDES:
        initial_need = f"target - {side}_points + int({side}_order > tie_order)"
        remaining_needs[f"{side}_need"] = expr(
            f"if({side}_starts, {initial_need}, CASE {side}_slot {slot_cases} END) - {side}_gain"
        )
        is_self = f"{side}_order <=> tie_order"
        is_reachable = f"{side}_need <= {WIN_POINTS} * {side}_later"
        is_undecided = (
            f"{side}_later > 0 AND {is_reachable} AND ({side}_need > 0 OR {is_self})"
        )
        update_cases.append(
            f"WHEN {side}_slot THEN if({is_undecided}, {side}_need, NULL)"
        )
        ahead_increments.append(f"if({side}_need <= 0 AND NOT {is_self}, 1, 0)")
        feasibility_checks.append(
            f"(NOT {is_self} OR {side}_need >= 0 AND {is_reachable})"
        )
    updated_needs = {
        name: expr(f"CASE {slot} {' '.join(update_cases)} ELSE {name} END")
        for slot, name in enumerate(need_cols)
    }
    return (
        scenarios.select("*", inline_outer(outcomes))
        .withColumns(remaining_needs)
        .withColumns(
            {
                "ahead": expr(" + ".join(["ahead", *ahead_increments])),
                "chance": expr("chance * coalesce(odds, 1)"),
            }
        )
        .filter(" AND ".join([f"ahead < {places}", "chance > 0", *feasibility_checks]))
        .withColumns(updated_needs)
        .select(*scenarios.columns)
    )
