"""The feature table: one row per match with its label, both sides' form and ratings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from matchspark.conventions import ERA_START
from matchspark.errors import InputError
from matchspark.functions.text import column_named
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.asof import Direction
from matchspark.operators.form import (
    FORM_LENGTH,
    FORM_METRICS,
    LONG_FORM_LENGTH,
    get_bounded_appearances,
    aggregate_daily_form,
    compute_legacy_daily_form,
)
from matchspark.operators.matches import (
    TEAM_COLUMNS,
    join_daily_metrics,
    clean_text,
    filter_by_period,
    with_differences,
    with_labels,
)
from matchspark.operators.ratings import COMPARED_RATINGS, RATING_METRICS, RatingHistory
from matchspark.sources.schemas import DERIVED_FEATURES


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for building a feature table.

    Attributes:
        form_length: The number of previous matches used to compute a team's form.
        leak_free: Use only data available before the match date. By default, ratings come from the
            nearest date, which may be after the match, and unplayed matches count as draws.
        legacy_form: Reproduce the form in legacy feature files, whose rolling window mixes teams.
        era_start: The first match date included in the output. Earlier matches still count towards form.
    """

    form_length: int = FORM_LENGTH
    leak_free: bool = False
    legacy_form: bool = False
    era_start: date = ERA_START

    def __post_init__(self) -> None:
        if self.leak_free and self.legacy_form:
            raise InputError(
                "Legacy form reads matches of the same day, so it cannot be leak-free."
            )

    @property
    def direction(self) -> Direction:
        """The as-of join direction for rating lookups."""
        return Direction.BEFORE if self.leak_free else Direction.NEAREST


STANDARD_SPEC = FeatureSpec()
LONG_FORM_SPEC = FeatureSpec(form_length=LONG_FORM_LENGTH)
LEAK_FREE_SPEC = FeatureSpec(leak_free=True)


def build_features(
    matches: DataFrame, ratings: RatingHistory, spec: FeatureSpec = STANDARD_SPEC
) -> DataFrame:
    """Build the feature table from raw matches. Lookups preserve the row count, and extra columns pass through."""
    return assemble_features(
        matches, compute_team_day_metrics(matches, ratings, spec), ratings.aliases, spec
    )


def compute_team_day_metrics(
    matches: DataFrame,
    ratings: RatingHistory,
    spec: FeatureSpec,
    teams: DataFrame | None = None,
) -> DataFrame:
    """Compute form and ratings per team and match date from raw matches, optionally only for the cleaned ``teams``.

    Both rating lookups and the form window share one shuffle on the final team name, which each of their keys determines.
    """
    cleaned_matches = clean_text(matches)
    length = spec.form_length
    if spec.legacy_form:
        team_rows = compute_legacy_daily_form(cleaned_matches, length)
    else:
        team_rows = get_bounded_appearances(cleaned_matches, length, spec.leak_free)
    if teams is not None:
        team_rows = team_rows.join(teams, "team", "left_semi")
    rated_rows = ratings.look_up(team_rows, spec.direction)
    return (
        rated_rows
        if spec.legacy_form
        else aggregate_daily_form(
            rated_rows, length, spec.leak_free, within=["final_name"]
        )
    )


def assemble_features(
    matches: DataFrame, metrics: DataFrame, aliases: TeamAliases, spec: FeatureSpec
) -> DataFrame:
    """Build feature rows by joining raw matches to their teams' ``metrics`` from :func:`compute_team_day_metrics`."""
    cleaned_matches = clean_text(filter_by_period(matches, spec.era_start))
    daily_metrics = filter_by_period(metrics, spec.era_start).select(
        "team", "date", *FORM_METRICS, *RATING_METRICS
    )
    labelled_matches = with_labels(
        join_daily_metrics(cleaned_matches, daily_metrics), played_only=spec.leak_free
    )
    features = with_differences(labelled_matches, FORM_METRICS + COMPARED_RATINGS)
    return aliases.finalize(features, *TEAM_COLUMNS).select(
        *map(column_named, matches.columns), *DERIVED_FEATURES
    )
