"""Normalize team names across sources.

Results, rankings and Elo ratings spell some teams differently. A name has its whitespace removed
(``clean_name``), then goes through the ranking aliases (``ranking_name``) and the Elo aliases (``final_name``).
Each mapping is applied once, to whole names. The mappings need not be inverses, so distinct teams can merge.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    try_element_at,
)
from pyspark.sql.types import MapType, StringType

from matchspark.errors import InputError
from matchspark.functions.text import remove_whitespace
from matchspark.sources.workspace import create_lookup_table

RANKING_STAGE, ELO_STAGE = "ranking", "elo"

# National teams whose name differs between the public result, world ranking and Elo files.
NATIONAL_TEAM_ALIASES = {
    RANKING_STAGE: {
        "UnitedStates": "USA",
        "SouthKorea": "KoreaRepublic",
        "Korea": "KoreaRepublic",
        "DRCongo": "Congo",
        "Iran": "IRIran",
        "IvoryCoast": "Côted'Ivoire",
    },
    ELO_STAGE: {
        "USA": "UnitedStates",
        "KoreaRepublic": "SouthKorea",
        "Congo": "DemocraticRepublicOfCongo",
        "CzechRepublic": "Czechia",
        "IRIran": "Iran",
    },
}

# Alias tables with up to this many rows are inlined in the query plan as map literals; larger ones are joined.
MAX_INLINE_ALIASES = 200


class TeamAliases:
    """The ranking and Elo alias mappings, each a dictionary or a DataFrame of ``name`` and ``replacement``."""

    def __init__(
        self,
        stages: Mapping[str, Mapping[str, str] | DataFrame] = NATIONAL_TEAM_ALIASES,
    ):
        self._stages = stages

    @classmethod
    def from_table(
        cls, aliases_df: DataFrame, max_inline: int = MAX_INLINE_ALIASES
    ) -> TeamAliases:
        """Build the mappings from ``name``, ``replacement`` and ``stage`` rows, dropping duplicates and rows with nulls.

        Raises:
            InputError: If a name has conflicting replacements within a stage.
        """
        stages = (RANKING_STAGE, ELO_STAGE)
        entries_df = aliases_df.select("stage", "name", "replacement").dropna()
        rows = entries_df.take(max_inline + 1)
        if len(rows) > max_inline:
            entries_df = create_lookup_table(entries_df.distinct())
            conflicts = (
                entries_df.groupBy("stage", "name")
                .count()
                .filter(col("count") > 1)
                .take(1)
            )
            mappings = {
                stage: entries_df.filter(col("stage") == stage) for stage in stages
            }
        else:
            replacements = {(row.stage, row.name): row.replacement for row in rows}
            conflicts = [
                row
                for row in rows
                if replacements[row.stage, row.name] != row.replacement
            ]
            mappings = {
                stage: {row.name: row.replacement for row in rows if row.stage == stage}
                for stage in stages
            }
        if conflicts:
            raise InputError(
                f"The {conflicts[0].stage} aliases give {conflicts[0].name} more than one replacement."
            )
        return cls(mappings)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the mappings as a DataFrame in the schema that :meth:`from_table` accepts."""

        def to_dataframe(mapping: Mapping[str, str] | DataFrame) -> DataFrame:
            if isinstance(mapping, DataFrame):
                return mapping.select("name", "replacement")
            return spark.range(1, numPartitions=1).select(
                explode(_to_map_literal(mapping)).alias("name", "replacement")
            )

        stages = (RANKING_STAGE, ELO_STAGE)
        stage_dfs = (
            to_dataframe(self._stages.get(stage, {})).withColumn("stage", lit(stage))
            for stage in stages
        )
        return reduce(DataFrame.union, stage_dfs)

    def apply(
        self, df: DataFrame, stage: str, source_col: str, target_col: str
    ) -> DataFrame:
        """Set ``target_col`` to the stage's alias for the clean name in ``source_col``, defaulting to that name."""
        mapping = self._stages.get(stage, {})
        name = col(source_col)
        if isinstance(mapping, DataFrame):
            lookup_df = mapping.select(
                col("name").alias("_name"), col("replacement").alias("_replacement")
            )
            joined_df = df.join(lookup_df, name == col("_name"), "left")
            return joined_df.withColumn(
                target_col, coalesce("_replacement", name)
            ).drop("_name", "_replacement")
        if not mapping:
            return df.withColumn(target_col, name)
        return df.withColumn(
            target_col, coalesce(try_element_at(_to_map_literal(mapping), name), name)
        )

    def with_lookup_names(self, df: DataFrame, clean_name_col: str) -> DataFrame:
        """Add ``ranking_name`` and ``final_name`` for a column of clean names."""
        with_ranking_name_df = self.apply(
            df, RANKING_STAGE, clean_name_col, "ranking_name"
        )
        return self.apply(with_ranking_name_df, ELO_STAGE, "ranking_name", "final_name")

    def lookup_names(self, teams_df: DataFrame) -> DataFrame:
        """Return the distinct ranking and Elo lookup names for each clean ``team``, as a ``team`` column."""
        names_df = self.with_lookup_names(teams_df.select("team"), "team")
        return names_df.select(
            explode(array("ranking_name", "final_name")).alias("team")
        ).distinct()

    def finalize(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the clean names in ``columns`` with final names."""
        for column in columns:
            for stage in (RANKING_STAGE, ELO_STAGE):
                df = self.apply(df, stage, column, column)
        return df

    def resolve(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the raw names in ``columns`` with final names."""
        for column in columns:
            # Catalyst would repeatedly inline the cleaning expression into every downstream filter on this column.
            # A generator acts as an optimization barrier, even when it yields a single row.
            df = df.withColumn(column, explode(array(remove_whitespace(column))))
        return self.finalize(df, *columns)


def build_team_name_map(matches_df: DataFrame, aliases: TeamAliases) -> DataFrame:
    """Map each raw team name to its lookup names; ``merged`` flags distinct clean names that share a final name."""
    raw_names_df = (
        matches_df.select(explode(array("home_team", "away_team")).alias("raw_name"))
        .filter(col("raw_name").isNotNull())
        .groupBy("raw_name")
        .agg(count("*").alias("appearances"))
        .withColumn("clean_name", remove_whitespace("raw_name"))
    )
    team_window = Window.partitionBy("final_name")
    is_merged = F.min("clean_name").over(team_window) != F.max("clean_name").over(
        team_window
    )
    return aliases.with_lookup_names(raw_names_df, "clean_name").select(
        "raw_name",
        "clean_name",
        "ranking_name",
        "final_name",
        "appearances",
        is_merged.alias("merged"),
    )


def _to_map_literal(mapping: Mapping[str, str]) -> Column:
    return from_json(lit(json.dumps(mapping)), MapType(StringType(), StringType()))
