"""Declared schemas of the jobs' input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from matchspark.functions.csv_lines import MISSING_MARKERS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class TableSchema:
    """The expected schema of a table. Columns are resolved by name, and undeclared columns pass through.

    Attributes:
        name: The table name, used in the data directory and in messages.
        columns: The data type of each declared column.
        optional: Declared columns that may be missing from a source.
        row_id: An id column that is generated in file order if missing from the source.
        missing_markers: CSV field values that are read as null.
    """

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    row_id: str | None = None
    missing_markers: tuple[str, ...] = MISSING_MARKERS

    @property
    def required(self) -> list[str]:
        """The columns that a source must have."""
        return [
            name
            for name in self.columns
            if name not in self.optional and name != self.row_id
        ]

    @property
    def struct(self) -> StructType:
        """All declared columns as a Spark schema."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def requiring(self, *names: str) -> TableSchema:
        """Return a copy of the schema in which all columns except ``names`` are optional."""
        return replace(
            self, optional=tuple(name for name in self.columns if name not in names)
        )


MATCH_DETAILS = {
    "date": DATE,
    "home_team": STRING,
    "away_team": STRING,
    "home_score": INT,
    "away_score": INT,
    "tournament": STRING,
    "venue": STRING,
    "neutral": BOOLEAN,
}

MATCH_RESULTS = TableSchema(
    "match_results",
    {"match_id": LONG, **MATCH_DETAILS},
    optional=("venue", "neutral"),
    row_id="match_id",
)

RESULT_UPDATES = TableSchema(
    "result_updates",
    {
        "update_id": LONG,
        "match_id": LONG,
        "changed_at": TIMESTAMP,
        "withdrawn": BOOLEAN,
        **MATCH_DETAILS,
    },
    optional=("venue", "neutral"),
)

TEAM_RANKINGS = TableSchema(
    "team_rankings",
    {
        "ranking_id": LONG,
        "file_no": INT,
        "rank_date": DATE,
        "country_full": STRING,
        "total_points": DOUBLE,
        "rank": INT,
    },
    optional=("file_no",),
    row_id="ranking_id",
)

ELO_RATINGS = TableSchema(
    "elo_ratings",
    {
        "rating_id": LONG,
        "date": STRING,
        "team": STRING,
        "rating": DOUBLE,
        "change": DOUBLE,
    },
    row_id="rating_id",
)

TEAM_ALIASES = TableSchema(
    "team_aliases", {"name": STRING, "replacement": STRING, "stage": STRING}
)

TEAM_GROUPS = TableSchema("team_groups", {"team": STRING, "group_name": STRING})

PAIRINGS = TableSchema(
    "pairings", {"pair_id": LONG, "team_a": STRING, "team_b": STRING}, row_id="pair_id"
)

FORECAST_LOG = TableSchema(
    "forecast_log",
    {
        "match_id": LONG,
        "model": STRING,
        "issued_at": TIMESTAMP,
        "p_draw": DOUBLE,
        "p_local": DOUBLE,
        "p_away": DOUBLE,
        "lambda_local": DOUBLE,
        "lambda_away": DOUBLE,
    },
)

RESULT_LINES = TableSchema(
    "result_lines", {"file_name": STRING, "line_no": LONG, "line": STRING}
)

RANKING_LINES = replace(RESULT_LINES, name="ranking_lines")

# Columns that the feature build adds to the matches, in output order.
DERIVED_FEATURES = {
    "result": INT,
    "tournament_weight": DOUBLE,
    "avg_goals_for_local": DOUBLE,
    "avg_goals_against_local": DOUBLE,
    "avg_points_local": DOUBLE,
    "avg_goals_for_away": DOUBLE,
    "avg_goals_against_away": DOUBLE,
    "avg_points_away": DOUBLE,
    "diff_avg_goals_for": DOUBLE,
    "diff_avg_goals_against": DOUBLE,
    "diff_avg_points": DOUBLE,
    "fifa_points_local": DOUBLE,
    "ranking_local": INT,
    "fifa_points_away": DOUBLE,
    "ranking_away": INT,
    "elo_local": DOUBLE,
    "change_local": DOUBLE,
    "elo_away": DOUBLE,
    "change_away": DOUBLE,
    "diff_elo": DOUBLE,
    "diff_ranking": INT,
    "diff_fifa_points": DOUBLE,
}

# Feature files are written by this library, so only unquoted empty fields are read as null.
MATCH_FEATURES = replace(
    MATCH_RESULTS,
    name="match_features",
    columns={**MATCH_RESULTS.columns, **DERIVED_FEATURES},
    missing_markers=(),
)
