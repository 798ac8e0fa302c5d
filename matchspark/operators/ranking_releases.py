"""Incremental updates to the ranking history and feature table from new releases, including backfills of past matches.

A *delivery* is one received version of a file, identified by its ``file_name`` and a ``content`` checksum. Sources
reuse the same file name for successive releases, so a new delivery is appended to the earlier ones. If it repeats a
team and date, it is treated as a correction and the earlier deliveries' rows for that team and date are retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, xxhash64

from matchspark.operators.aliases import RANKING_STAGE, TeamAliases
from matchspark.operators.asof import (
    AsOfTable,
    asof_join,
    prune_history,
    filter_affected_rows,
)
from matchspark.operators.features import FeatureSpec
from matchspark.operators.matches import clean_text, filter_by_period, explode_sides
from matchspark.operators.ratings import clean_rankings
from matchspark.operators.raw_lines import STATUS_OK
from matchspark.operators.skew import HotKeys
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

DELIVERY_KEY = ("file_name", "content")

# Unique key of the stored history, and the sort order within a date: added rows sort after all original rows.
RELEASE_KEY = ("is_added", "file_name", "line_no", "content")

_RELEASE_COLUMNS = (*RELEASE_KEY, "team", "rank_date", "total_points", "rank")
_VALUES = {"total_points": "fifa_points", "rank": "ranking"}


def summarize_ranking_files(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` and its ``content`` checksum from numbered lines, independent of partitioning."""
    checksum = F.sum(xxhash64("line_no", "line").cast("decimal(38)"))
    return lines.groupBy("file_name").agg(
        concat_ws(":", count("*"), checksum).alias("content")
    )


def rankings_to_history(rankings: DataFrame) -> DataFrame:
    """Convert cleaned rankings to the initial rows of a stored history."""
    key_exprs = dict(
        zip(RELEASE_KEY, [lit(False), lit(""), col("ranking_id"), lit("")])
    )
    return rankings.withColumns(key_exprs).select(*_RELEASE_COLUMNS)


def parsed_lines_to_history(parsed_lines: DataFrame) -> DataFrame:
    """Convert the valid parsed lines of deliveries to the stored history schema."""
    valid_df = clean_rankings(parsed_lines.filter(col("status") == STATUS_OK))
    return valid_df.withColumn("is_added", lit(True)).select(*_RELEASE_COLUMNS)


def history_to_rankings(history: DataFrame) -> DataFrame:
    """Convert a stored history to the cleaned rankings schema used by lookups."""
    return history.withColumn("ranking_id", struct(*RELEASE_KEY)).drop(*RELEASE_KEY)


def find_superseded_rows(added_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history rows that new deliveries replace, matched on file name, team and date."""
    join_key = struct("file_name", "team", "rank_date").alias("_listing")
    added_keys = create_lookup_table(added_rows.select(join_key).distinct())
    return (
        history.filter("is_added")
        .select("*", join_key)
        .join(added_keys, "_listing", "left_semi")
        .drop("_listing")
    )


def sides_taking(
    added_rows: DataFrame,
    history: DataFrame,
    matches: DataFrame,
    aliases: TeamAliases,
    spec: FeatureSpec,
) -> DataFrame:
    """Return the sides of raw matches whose as-of ranking in ``history`` is one of ``added_rows``.

    Each side includes that row and, in ``old_`` columns, its ranking before any rows were added. The shuffle is
    limited to the teams in ``added_rows``, their matches since the previous release, and the rankings around those.
    """
    key_cols = ["ranking_name"]
    renames = {"team": "ranking_name", **_VALUES}
    added_rows = added_rows.withColumnsRenamed(renames)
    releases = history.withColumnsRenamed(renames).join(
        create_lookup_table(added_rows.select(key_cols).distinct()),
        key_cols,
        "left_semi",
    )
    sides = explode_sides(clean_text(filter_by_period(matches, spec.era_start))).select(
        "match_id", "side", "date", "team"
    )
    sides = aliases.apply(sides, RANKING_STAGE, "team", *key_cols)
    sides = write_scratch_table(
        filter_affected_rows(sides, releases, added_rows, *key_cols, "rank_date")
    )
    old_names = {name: f"old_{name}" for name in ("rank_date", *_VALUES.values())}
    baseline = (
        releases.filter(~col("is_added"))
        .select(*key_cols, "line_no", *old_names)
        .withColumnsRenamed(old_names)
    )
    releases = prune_history(releases, sides, *key_cols, "rank_date")
    baseline = prune_history(baseline, sides, *key_cols, "old_rank_date")
    joined = asof_join(
        sides.select(*key_cols, "date").distinct(),
        AsOfTable(
            releases.withColumn("order", struct(*RELEASE_KEY)),
            key_cols,
            "rank_date",
            "order",
        ),
        AsOfTable(baseline, key_cols, "old_rank_date", "line_no"),
        on="date",
        direction=spec.direction,
    )
    updates = joined.filter("is_added").join(added_rows, list(RELEASE_KEY), "left_semi")
    join_keys = [*key_cols, "date"]
    return aliases.finalize(
        HotKeys.of(sides, join_keys).join(
            sides, updates, join_keys, "inner", ["match_id"]
        ),
        "team",
    ).select(
        "match_id",
        "side",
        "date",
        "team",
        "file_name",
        "line_no",
        *old_names,
        *old_names.values(),
    )


def to_ranking_revisions(sides: DataFrame) -> DataFrame:
    """Select the feature table updates from the output of :func:`sides_taking`, keyed by ``match_id`` and ``side``."""
    return sides.select("match_id", "side", *_VALUES.values())
