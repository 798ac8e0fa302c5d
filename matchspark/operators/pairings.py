"""Operators for pairings: requests for a neutral-venue forecast of ``team_a`` against ``team_b``.

Unless stated otherwise, team names in pairings and matches must already be resolved to canonical names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from matchspark.conventions import FEATURE_COLUMNS, HOME, PROBABILITY_COLUMNS
from matchspark.functions.outcomes import is_played
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.form import FORM_METRICS
from matchspark.operators.matches import (
    TEAM_COLUMNS,
    to_appearances,
    select_by_side,
    explode_sides,
)
from matchspark.operators.ordered import top_n_per_group
from matchspark.operators.skew import HotKeys
from matchspark.sources.id_set import prefilter_by_keys
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

PAIRING_TEAMS = ("team_a", "team_b")
NEUTRAL_PROBABILITIES = ("p_draw", "p_a", "p_b")
SNAPSHOT_METRICS = ("elo", *FORM_METRICS, "ranking", "fifa_points", "change")

# The two home/away assignments of a pairing: the home team's letter, then the away team's.
_ORIENTATIONS = ("ab", "ba")


def get_latest_snapshots(features: DataFrame) -> DataFrame:
    """Return each team's metrics from its latest row in the feature table, whether home or away."""
    return _get_latest_per_team(explode_sides(features))


def get_stored_snapshots(features: DataFrame) -> DataFrame:
    """Compute :func:`get_latest_snapshots` for a stored table.

    Rows are prefiltered to approximately each team's latest date to reduce sorting.
    """
    sides = explode_sides(features)
    latest_dates = write_scratch_table(
        sides.groupBy("team").agg(F.max("date").alias("date"))
    )
    return _get_latest_per_team(prefilter_by_keys(latest_dates, sides))


def _get_latest_per_team(sides: DataFrame) -> DataFrame:
    team_metrics = sides.select(
        "team", "match_id", "date", "side", *_side_metric_columns()
    )
    return top_n_per_group(
        team_metrics, ["team"], [desc("date"), desc("match_id"), "side"]
    ).drop("side")


def get_pairing_team_matches(pairings: DataFrame, features: DataFrame) -> DataFrame:
    """Return all appearances of the teams in the pairings. If a team is on both sides, keep only the home row."""
    teams = create_lookup_table(
        pairings.select(explode(array(*PAIRING_TEAMS)).alias("team")).distinct()
    )
    metric_cols = [
        f"{name}_{suffix}" for name in SNAPSHOT_METRICS for suffix in ("local", "away")
    ]
    return (
        to_appearances(features, keep=metric_cols)
        .filter((col("side") == HOME) | ~col("opponent").eqNullSafe(col("team")))
        .join(teams, "team", "left_semi")
        .select(
            "team",
            "match_id",
            "date",
            "side",
            "opponent",
            "goals_for",
            "goals_against",
            *_side_metric_columns(),
        )
    )


def build_matchup_features(pairings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build model features for each pairing of two known teams, with one row per home/away orientation."""
    orientation_structs = (
        struct(
            lit(home + away).alias("orientation"),
            col(f"team_{home}").alias("home_team"),
            col(f"team_{away}").alias("away_team"),
            *(value.alias(name) for name, value in _features(home, away).items()),
        )
        for home, away in _ORIENTATIONS
    )
    return (
        _with_snapshots(pairings, snapshots)
        .filter("known")
        .select("pair_id", inline(array(*orientation_structs)))
    )


def predict_neutral_pairings(
    pairings: DataFrame,
    snapshots: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    with_features: bool = False,
) -> DataFrame:
    """Forecast every pairing, cancelling home advantage by averaging over both orientations.

    ``score_fn`` adds the three outcome probabilities to feature rows. Both orientations are scored
    in the same row, so no aggregation is needed and ``pairings`` may be a streaming DataFrame. Pairings
    with an unknown team are kept, with ``known`` false and null probabilities. ``with_features`` also
    returns the features computed with ``team_a`` at home.
    """
    df = _with_snapshots(pairings, snapshots)
    orientation_cols = []
    for orientation in _ORIENTATIONS:
        renames = {
            name: f"{orientation}_{name.removeprefix('p_')}"
            for name in PROBABILITY_COLUMNS
        }
        df = score_fn(df.withColumns(_features(*orientation))).withColumnsRenamed(
            renames
        )
        orientation_cols += renames.values()
    sums = (
        col("ab_draw") + col("ba_draw"),
        col("ab_local") + col("ba_away"),
        col("ab_away") + col("ba_local"),
    )
    total = sums[0] + (sums[1] + sums[2])
    values = {name: col(name) for name in orientation_cols} | {
        name: p / total for name, p in zip(NEUTRAL_PROBABILITIES, sums)
    }
    if with_features:
        values = _features("a", "b") | values
    output_cols = (
        when(col("known"), value).alias(name) for name, value in values.items()
    )
    return df.select("pair_id", *PAIRING_TEAMS, "known", *output_cols)


def find_unknown_teams(
    raw_pairings: DataFrame, matches: DataFrame, aliases: TeamAliases
) -> DataFrame:
    """Return each side of the raw (unresolved) pairings whose team is null or not found in ``matches``."""
    raw_name_by_side = create_map(lit("a"), "team_a", lit("b"), "team_b")
    sides = raw_pairings.select(
        "pair_id", explode(raw_name_by_side).alias("side", "raw_name")
    )
    known_teams = create_lookup_table(explode_sides(matches).select("team").distinct())
    reason = when(col("team").isNull(), "missing").otherwise("unknown")
    return (
        aliases.resolve(sides.withColumn("team", col("raw_name")), "team")
        .join(known_teams, "team", "left_anti")
        .select("pair_id", "side", "raw_name", "team", reason.alias("reason"))
    )


def compute_head_to_head(pairings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each pairing's head-to-head record, aggregating played matches per team pair before the join."""
    home_is_first = col("home_team") < col("away_team")
    first_goals = when(home_is_first, col("home_score")).otherwise(col("away_score"))
    second_goals = when(home_is_first, col("away_score")).otherwise(col("home_score"))
    pair_stats = (
        matches.filter(is_played() & (col("home_team") != col("away_team")))
        .groupBy(
            least(*TEAM_COLUMNS).alias("first"), greatest(*TEAM_COLUMNS).alias("second")
        )
        .agg(
            count("*").alias("meetings"),
            count_if(first_goals > second_goals).alias("wins_first"),
            count_if(first_goals == second_goals).alias("draws"),
            count_if(first_goals < second_goals).alias("wins_second"),
            F.sum(first_goals).alias("goals_first"),
            F.sum(second_goals).alias("goals_second"),
            F.max("date").alias("last_meeting"),
        )
    )
    keyed_pairings = pairings.withColumns(
        {"first": least(*PAIRING_TEAMS), "second": greatest(*PAIRING_TEAMS)}
    )

    def get_team_stat(stat: str, letter: str) -> Column:
        stat_if_first = when(
            col(f"team_{letter}") == col("first"), col(f"{stat}_first")
        )
        return stat_if_first.otherwise(col(f"{stat}_second")).alias(f"{stat}_{letter}")

    outcome_cols = [get_team_stat("wins", "a"), "draws", get_team_stat("wins", "b")]
    stat_cols = [
        "meetings",
        *outcome_cols,
        get_team_stat("goals", "a"),
        get_team_stat("goals", "b"),
    ]
    join_keys = ["first", "second"]
    joined_df = HotKeys.of(keyed_pairings, join_keys).join(
        keyed_pairings, pair_stats, join_keys, "left", spread_by=["pair_id"]
    )
    return joined_df.select(
        "pair_id", *PAIRING_TEAMS, *stat_cols, "last_meeting"
    ).fillna(0)


def _side_metric_columns() -> list[Column]:
    return [
        select_by_side(f"{name}_local", f"{name}_away").alias(name)
        for name in SNAPSHOT_METRICS
    ]


def _with_snapshots(pairings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each team's metrics as the structs ``_a`` and ``_b``, and a ``known`` flag for whether both exist."""
    hot_teams = HotKeys.of(pairings, *([team_col] for team_col in PAIRING_TEAMS))
    for letter in "ab":
        side_metrics = snapshots.select(
            col("team").alias(f"team_{letter}"),
            struct(*SNAPSHOT_METRICS).alias(f"_{letter}"),
        )
        pairings = hot_teams.join(
            pairings, side_metrics, [f"team_{letter}"], "left", spread_by=["pair_id"]
        )
    return pairings.withColumn("known", col("_a").isNotNull() & col("_b").isNotNull())


def _features(home_letter: str, away_letter: str) -> dict[str, Column]:
    home = col(f"_{home_letter}")
    away = col(f"_{away_letter}")
    feature_exprs = {}
    for name in SNAPSHOT_METRICS:
        feature_exprs |= {
            f"diff_{name}": home[name] - away[name],
            f"{name}_local": home[name],
            f"{name}_away": away[name],
        }
    return {name: feature_exprs[name].cast("double") for name in FEATURE_COLUMNS}
