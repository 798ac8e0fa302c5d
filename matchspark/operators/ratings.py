"""Cleaning and as-of lookups of world rankings and Elo ratings by team and date."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substr, when

from matchspark.functions.dates import (
    detect_date_format,
    parse_date_ignoring_whitespace,
)
from matchspark.functions.numbers import finite_or_null
from matchspark.functions.text import remove_whitespace
from matchspark.operators.aliases import ELO_STAGE, TeamAliases
from matchspark.operators.asof import (
    Direction,
    AsOfTable,
    asof_join,
    get_daily_boundary_rows,
    prune_history,
    compact_skewed_history,
)

RATING_METRICS = ("fifa_points", "ranking", "elo", "change")
COMPARED_RATINGS = ("elo", "ranking", "fifa_points")

_LOOKUP_NAMES = ("ranking_name", "final_name")

# Columns of each history, in order: date, sequence within a date, then values.
_RANKING_COLUMNS = ("rank_date", "ranking_id", "total_points", "rank")
_ELO_COLUMNS = ("elo_date", "rating_id", "rating", "change")


def clean_rankings(rankings: DataFrame) -> DataFrame:
    """Normalize the country name into ``team`` and replace non-finite points with null."""
    return rankings.withColumns(
        {
            "team": remove_whitespace("country_full"),
            "total_points": finite_or_null(col("total_points")),
        }
    ).drop("country_full")


def clean_elo(elo: DataFrame) -> DataFrame:
    """Normalize ``team``, replace non-finite values with null, and parse ``elo_date`` (null if unparseable).

    The raw date string is kept in ``date_text`` and its detected format in ``date_format``.
    """
    parsed_df = elo.withColumns(
        {
            "_text": remove_whitespace("date"),
            "elo_date": parse_date_ignoring_whitespace(col("date")),
        }
    )
    return parsed_df.select(
        "rating_id",
        "elo_date",
        detect_date_format(col("_text"), col("elo_date")).alias("date_format"),
        remove_whitespace("team").alias("team"),
        finite_or_null(col("rating")).alias("rating"),
        finite_or_null(col("change")).alias("change"),
        col("date").alias("date_text"),
    )


def with_ranking(
    team_dates: DataFrame,
    rankings: DataFrame,
    aliases: TeamAliases,
    direction: Direction = Direction.NEAREST,
) -> DataFrame:
    """Add ``rank_date``, ``fifa_points`` and ``ranking`` to each team and date by as-of joining cleaned rankings."""
    keyed_df = aliases.with_lookup_names(team_dates, "team")
    return asof_join(
        keyed_df,
        _build_ranking_history(rankings, aliases),
        on="date",
        direction=direction,
    ).drop(*_LOOKUP_NAMES)


def with_elo(
    team_dates: DataFrame,
    elo: DataFrame,
    aliases: TeamAliases,
    direction: Direction = Direction.NEAREST,
) -> DataFrame:
    """Add ``elo_date``, ``elo`` and ``change`` to each team and date by as-of joining cleaned Elo rows."""
    keyed_df = aliases.with_lookup_names(team_dates, "team")
    return asof_join(
        keyed_df, _build_elo_history(elo), on="date", direction=direction
    ).drop(*_LOOKUP_NAMES)


def compact_elo_history(elo: DataFrame) -> DataFrame:
    """Select the lookup columns of cleaned Elo rows and compact skewed teams to a bounded number of rows per date."""
    return compact_skewed_history(
        AsOfTable(elo.select("team", *_ELO_COLUMNS), ["team"], *_ELO_COLUMNS[:2])
    )


def findable_elo(elo: DataFrame) -> DataFrame:
    """Return the rows of :func:`compact_elo_history` that an as-of join can match.

    Any extra columns must be functionally dependent on the team.
    """
    date_col, sequence_col, *value_cols = _ELO_COLUMNS
    boundary_rows = get_daily_boundary_rows(
        elo, elo.drop(sequence_col, *value_cols).columns, sequence_col, *value_cols
    )
    return boundary_rows.dropna(subset=["team", date_col, sequence_col])


def _build_ranking_history(rankings: DataFrame, aliases: TeamAliases) -> AsOfTable:
    renames = {"team": "ranking_name", "total_points": "fifa_points", "rank": "ranking"}
    df = rankings.select("team", *_RANKING_COLUMNS).withColumnsRenamed(renames)
    return AsOfTable(
        aliases.apply(df, ELO_STAGE, *_LOOKUP_NAMES),
        _LOOKUP_NAMES,
        "rank_date",
        "ranking_id",
    )


def _build_elo_history(elo: DataFrame) -> AsOfTable:
    df = elo.select("team", *_ELO_COLUMNS).withColumnsRenamed(
        {"team": "final_name", "rating": "elo"}
    )
    return AsOfTable(df, ["final_name"], "elo_date", "rating_id")


def _compact_and_sort_history(
    history: DataFrame, date_col: str, sequence_col: str, *value_cols: str
) -> DataFrame:
    """Keep the rows an as-of join can match, partitioned by team and sorted by date for better compression."""
    df = compact_skewed_history(
        AsOfTable(
            history.select("team", date_col, sequence_col, *value_cols),
            ["team"],
            date_col,
            sequence_col,
        )
    )
    return get_daily_boundary_rows(
        df.repartition("team"), ["team", date_col], sequence_col, *value_cols
    ).sortWithinPartitions("team", date_col)


@dataclass(frozen=True)
class RatingHistory:
    """Cleaned rankings and Elo ratings, with the aliases that map team names in match results to them."""

    rankings: DataFrame
    elo: DataFrame
    aliases: TeamAliases

    def reduced(self) -> RatingHistory:
        """Keep only the rows an as-of join can match, leaving a bounded number of rows per team and date."""
        rankings = _compact_and_sort_history(self.rankings, *_RANKING_COLUMNS)
        elo = _compact_and_sort_history(self.elo, *_ELO_COLUMNS)
        return replace(self, rankings=rankings, elo=elo)

    def around(self, team_dates: DataFrame) -> RatingHistory:
        """Prune both histories without changing the lookup results for ``team_dates``.

        ``team_dates`` must be materialized and have a cleaned ``team`` and a ``date``.
        """
        keyed_df = self.aliases.with_lookup_names(team_dates, "team")
        ranking_keys, elo_keys = (
            keyed_df.select(col(name).alias("team"), "date") for name in _LOOKUP_NAMES
        )
        rankings = prune_history(self.rankings, ranking_keys, "team", "rank_date")
        return replace(
            self,
            rankings=rankings,
            elo=prune_history(self.elo, elo_keys, "team", "elo_date"),
        )

    def look_up(
        self, team_dates: DataFrame, direction: Direction = Direction.NEAREST
    ) -> DataFrame:
        """Add the ranking columns, the Elo columns and both lookup names to ``team_dates``.

        The input should have only a few rows per cleaned ``team`` and ``date``. The result is partitioned by
        ``final_name``, so a downstream per-team window can reuse the partitioning without another shuffle.
        """
        rankings = _build_ranking_history(self.rankings, self.aliases)
        rankings = rankings._replace(
            rows=_encode_names(rankings.rows, "ranking_name"),
            by=["final_name", "ranking_name"],
        )
        keyed_df = _encode_names(
            self.aliases.with_lookup_names(team_dates, "team"), "team", "ranking_name"
        )
        joined_df = asof_join(
            keyed_df,
            _build_elo_history(self.elo),
            rankings,
            on="date",
            direction=direction,
        )
        return _decode_names(joined_df, "team", "ranking_name")


def _encode_names(df: DataFrame, *columns: str) -> DataFrame:
    """Encode names equal to ``final_name`` (most are) as empty strings to cut shuffle size. Prefix others with ``=``."""
    encoded = (
        when(col(name) == col("final_name"), "").otherwise(concat(lit("="), name))
        for name in columns
    )
    return df.withColumns(dict(zip(columns, encoded)))


def _decode_names(df: DataFrame, *columns: str) -> DataFrame:
    decoded = (
        when(col(name) == "", col("final_name")).otherwise(substr(name, lit(2)))
        for name in columns
    )
    return df.withColumns(dict(zip(columns, decoded)))
