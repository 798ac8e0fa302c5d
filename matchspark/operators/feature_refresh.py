"""Incremental feature table refresh: recompute only the values that a change can affect."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from matchspark.conventions import AWAY, HOME
from matchspark.errors import InputError
from matchspark.functions.text import column_named
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.asof import filter_affected_rows
from matchspark.operators.features import (
    FeatureSpec,
    assemble_features,
    compute_team_day_metrics,
)
from matchspark.operators.form import FORM_METRICS, compute_affected_form
from matchspark.operators.matches import (
    TEAM_COLUMNS,
    clean_text,
    filter_by_period,
    get_team_days,
    with_differences,
    explode_sides,
)
from matchspark.operators.ratings import COMPARED_RATINGS, RATING_METRICS, RatingHistory
from matchspark.operators.skew import HotKeys, SkewedTable
from matchspark.operators.updates import INSERTED, UNCHANGED, UPDATED, apply_updates
from matchspark.sources.id_set import IdSet, prefilter_by_keys
from matchspark.sources.tables import union_all
from matchspark.sources.workspace import fits_broadcast, write_scratch_table

_DAY = ["team", "date"]
_SUFFIXES = {HOME: "local", AWAY: "away"}

# Sentinel digest for a match with duplicate stored rows. It never equals a real row's digest.
_REPEATED = b""

# Metadata columns on a revised row that describe its stored version.
OLD_DIGEST = "_old_digest"
IS_REPEATED = "_is_repeated"

RatingsProvider = Callable[[DataFrame | None], RatingHistory]


def find_affected_by_updates(
    matches: DataFrame, latest_updates: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the ``match_id`` of updated matches and of later matches whose form they affect. IDs may repeat.

    ``matches`` is the raw table before the updates, and ``latest_updates`` is a materialized table with at most one
    update per match. Each affected ``side`` is returned with its ``team``, ``date`` and new form. Each update also
    produces a row with a null side.
    """
    if spec.legacy_form:
        raise InputError(
            "Legacy form mixes teams, so any change calls for a full rebuild."
        )
    updated_matches = apply_updates(matches, latest_updates)
    columns = ["match_id", "date", *TEAM_COLUMNS]
    versions = (
        IdSet(latest_updates, "match_id")
        .keep(matches)
        .select(columns)
        .union(latest_updates.select(columns))
    )
    form = compute_affected_form(
        clean_text(updated_matches),
        clean_text(versions),
        spec.form_length,
        spec.leak_free,
    )
    sides = _join_team_days(
        _get_modern_sides(updated_matches, spec),
        write_scratch_table(filter_by_period(form, spec.era_start)),
    )
    return sides.unionByName(
        latest_updates.select("match_id"), allowMissingColumns=True
    )


def find_affected_by_elo(
    matches: DataFrame, new_elo: DataFrame, ratings: RatingHistory, spec: FeatureSpec
) -> DataFrame:
    """Return the ``match_id`` of raw matches whose Elo lookup may resolve to a row in ``new_elo``."""
    sides = ratings.aliases.finalize(_get_modern_sides(matches, spec), "team")
    # Include the new rows so that the history also covers previously unrated teams.
    history = ratings.elo.select("team", "elo_date").union(
        new_elo.select("team", "elo_date")
    )
    return filter_affected_rows(sides, history, new_elo, "team", "elo_date").select(
        "match_id"
    )


def find_affected_by_aliases(
    matches: DataFrame, old: TeamAliases, new: TeamAliases, spec: FeatureSpec
) -> DataFrame:
    """Return the sides of raw matches whose team has a different lookup name under the new aliases.

    Form is keyed by the unaliased team name, so only the names and ratings of these sides can change.
    """
    sides = _get_modern_sides(matches, spec)
    teams = write_scratch_table(sides.select("team").distinct())
    renamed_teams = new.with_lookup_names(teams, "team").subtract(
        old.with_lookup_names(teams, "team")
    )
    return SkewedTable(sides).join(
        team=write_scratch_table(renamed_teams.select("team"))
    )


def recompute_side_ratings(
    sides: DataFrame, ratings_provider: RatingsProvider, spec: FeatureSpec
) -> DataFrame:
    """Return ``match_id``, ``side``, final name and ratings for materialized sides, without shuffling opponent history."""
    team_days = write_scratch_table(sides.select(_DAY).distinct())
    ratings = ratings_provider(_get_broadcastable_teams(team_days)).around(team_days)
    daily_ratings = write_scratch_table(
        ratings.look_up(team_days, spec.direction).select(
            *_DAY, "final_name", *RATING_METRICS
        )
    )
    return _join_team_days(sides, daily_ratings).select(
        "match_id", "side", col("final_name").alias("team"), *RATING_METRICS
    )


def rebuild_match_features(
    matches: DataFrame,
    ids: DataFrame,
    ratings_provider: RatingsProvider,
    spec: FeatureSpec,
    form: DataFrame | None = None,
) -> DataFrame:
    """Rebuild feature rows for the raw matches in the materialized ``ids``, shuffling only their teams' history.

    ``ratings_provider`` returns ratings covering each cleaned ``team`` in a DataFrame, or all teams for ``None``. If
    ``form`` supplies the form of these matches' teams on each match ``date``, no other matches are shuffled.
    """
    affected_matches = write_scratch_table(IdSet(ids, "match_id").keep(matches))
    team_days = write_scratch_table(
        get_team_days(clean_text(affected_matches)) if form is None else form
    )
    teams = _get_broadcastable_teams(team_days)
    ratings = ratings_provider(teams).around(team_days)
    if form is None:
        metrics = compute_team_day_metrics(matches, ratings, spec, teams).join(
            team_days, _DAY, "left_semi"
        )
    else:
        metrics = ratings.look_up(team_days, spec.direction)
    return assemble_features(affected_matches, metrics, ratings.aliases, spec)


def apply_feature_revisions(
    features: DataFrame, revisions: Sequence[DataFrame], excluded_ids: DataFrame | None
) -> DataFrame:
    """Apply per-side revisions and return the changed feature rows, skipping the matches in ``excluded_ids``.

    A revision is a materialized table of ``match_id``, ``side`` and any of that side's metrics or its ``team``. Output
    rows include :data:`OLD_DIGEST`. Rows flagged :data:`IS_REPEATED` have a duplicate ID and must be rebuilt.
    """
    revision_fields = {
        f"_revision_{i}": revision.drop("match_id", "side").columns
        for i, revision in enumerate(revisions)
    }
    sides = union_all(
        revision.select(
            "match_id", "side", struct(*revision_fields[struct_col]).alias(struct_col)
        )
        for struct_col, revision in zip(revision_fields, revisions)
    )
    if excluded_ids is not None:
        sides = IdSet(excluded_ids, "match_id").remove(sides)
    pivot_aggs, new_values = {}, {}
    for side, suffix in _SUFFIXES.items():
        for struct_col in revision_fields:
            side_col = f"{struct_col}_{suffix}"
            pivot_aggs[side_col] = F.max(
                when(col("side") == side, col(struct_col))
            ).alias(side_col)
            for name in revision_fields[struct_col]:
                target_col = (
                    TEAM_COLUMNS[side] if name == "team" else f"{name}_{suffix}"
                )
                new_values[target_col] = when(
                    isnull(side_col), new_values.get(target_col, col(target_col))
                ).otherwise(col(side_col)[name])
    affected = (
        IdSet(sides, "match_id")
        .keep(features)
        .join(sides.groupBy("match_id").agg(*pivot_aggs.values()), "match_id")
    )
    metadata_cols = {
        IS_REPEATED: count("*").over(Window.partitionBy("match_id")) > 1,
        OLD_DIGEST: _digest(features),
    }
    revised = with_differences(
        affected.withColumns(metadata_cols).withColumns(new_values),
        FORM_METRICS + COMPARED_RATINGS,
    )
    return revised.filter(
        col(IS_REPEATED) | (col(OLD_DIGEST) != _digest(features))
    ).drop(*pivot_aggs)


def compute_row_digests(features: DataFrame) -> DataFrame:
    """Return each row's ``match_id`` and a ``digest`` of its contents, for change detection."""
    return features.select("match_id", _digest(features).alias("digest"))


def compute_stored_digests(features: DataFrame) -> DataFrame:
    """Return one digest per match: its :func:`compute_row_digests` value, or a sentinel if it has duplicate rows."""
    digest = when(count("*") == 1, F.max("digest")).otherwise(lit(_REPEATED))
    return compute_row_digests(features).groupBy("match_id").agg(digest.alias("digest"))


def filter_changed_rows(rebuilt: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the rebuilt rows that are new or changed relative to ``digests`` from :func:`compute_stored_digests`."""
    stored_digests = digests.withColumnRenamed("digest", "_digest")
    return (
        rebuilt.withColumn("_digest", _digest(rebuilt))
        .join(stored_digests, stored_digests.columns, "left_anti")
        .drop("_digest")
    )


def find_discrepancies(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find the matches that differ between a stored table and a rebuilt one. Only digests are shuffled.

    Returns:
        ``match_id`` and the ``problem`` with its stored row: ``missing``, ``surplus``, ``repeated`` or ``stale``.
    """
    stored_digests = compute_stored_digests(stored).withColumnRenamed("digest", "held")
    problem = (
        when(isnull("held"), "missing")
        .when(isnull("digest"), "surplus")
        .when(col("held") == lit(_REPEATED), "repeated")
        .when(col("held") != col("digest"), "stale")
    )
    return (
        stored_digests.join(compute_row_digests(rebuilt), "match_id", "full")
        .select("match_id", problem.alias("problem"))
        .dropna()
    )


def with_change_state(features: DataFrame, original_digests: DataFrame) -> DataFrame:
    """Add each row's change ``state``, given the original ``digest`` of every row ever modified (null for inserts)."""
    current_digests = compute_row_digests(
        IdSet(original_digests, "match_id").keep(features)
    )
    digest_pairs = current_digests.join(
        original_digests.withColumnRenamed("digest", "original"), "match_id"
    )
    updated_ids = IdSet(
        write_scratch_table(
            digest_pairs.filter("digest != original").select("match_id")
        ),
        "match_id",
    )
    inserted_ids = IdSet(original_digests.filter(isnull("digest")), "match_id")
    rows_by_state = {
        UPDATED: updated_ids.keep(features),
        INSERTED: inserted_ids.keep(features),
        UNCHANGED: inserted_ids.remove(updated_ids.remove(features)),
    }
    columns = "match_id", *map(column_named, features.drop("match_id").columns)
    return union_all(
        rows.select(*columns).withColumn("state", lit(state))
        for state, rows in rows_by_state.items()
    )


def _digest(features: DataFrame) -> Column:
    return unhex(md5(to_json(struct(*map(column_named, sorted(features.columns))))))


def _get_modern_sides(matches: DataFrame, spec: FeatureSpec) -> DataFrame:
    return explode_sides(clean_text(filter_by_period(matches, spec.era_start))).select(
        "match_id", "side", *_DAY
    )


def _join_team_days(sides: DataFrame, team_days: DataFrame) -> DataFrame:
    """Inner join sides to the materialized ``team_days`` on team and date."""
    if fits_broadcast(team_days):
        return sides.join(broadcast(team_days), _DAY)
    return HotKeys.of(sides, _DAY).join(
        prefilter_by_keys(team_days.select(_DAY), sides),
        team_days,
        _DAY,
        "inner",
        ["match_id"],
    )


def _get_broadcastable_teams(team_days: DataFrame) -> DataFrame | None:
    """Return the distinct teams, or ``None`` if too many to broadcast, as filtering would then shuffle every history."""
    teams = write_scratch_table(team_days.select("team").distinct())
    return broadcast(teams) if fits_broadcast(teams) else None
