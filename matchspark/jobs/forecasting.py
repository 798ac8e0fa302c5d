"""Jobs that forecast team pairings, upcoming fixtures and group standings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from matchspark.conventions import (
    COMPARISON_CUTOFF,
    FEATURE_COLUMNS,
    PROBABILITY_COLUMNS,
    TOURNAMENT_START,
    TRAINING_CUTOFF,
)
from matchspark.errors import InputError
from matchspark.functions.outcomes import is_played
from matchspark.functions.probabilities import draw_margin_outcome
from matchspark.functions.text import format_percent
from matchspark.jobs.features import UpdateSources, update_feature_store
from matchspark.jobs.inputs import read_aliases, read_features
from matchspark.jobs.training import save_production_model
from matchspark.models.boosting import (
    PRODUCTION_SETTINGS,
    BoostingSettings,
    fit_outcome_model,
)
from matchspark.models.candidates import SMALL_LEAVES, Scorer, load_model
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.forecasts import build_outcome_sheet
from matchspark.operators.groups import GroupDraw
from matchspark.operators.matches import TEAM_COLUMNS, filter_by_period
from matchspark.operators.pairings import (
    NEUTRAL_PROBABILITIES,
    PAIRING_TEAMS,
    predict_neutral_pairings,
    get_pairing_team_matches,
    get_stored_snapshots,
)
from matchspark.operators.qualification import compute_qualification_chances
from matchspark.operators.training import (
    has_all_features,
    temporal_split,
    filter_usable_rows,
)
from matchspark.sources.csv_files import write_reports
from matchspark.sources.schemas import MATCH_FEATURES, PAIRINGS, TEAM_GROUPS
from matchspark.sources.tables import create_literal_table, read_table, write_table
from matchspark.sources.workspace import create_lookup_table, materialize


@dataclass(frozen=True)
class PairingForecaster:
    """Forecasts pairings using a saved model and the latest snapshot of each team's metrics."""

    model: Scorer
    snapshots: DataFrame
    aliases: TeamAliases

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_path: str,
        features_path: str,
        aliases_path: str | None = None,
    ) -> PairingForecaster:
        """Load the model and the feature table, raising ``InputError`` if either is missing."""
        model = load_model(spark, model_path)
        snapshots = create_lookup_table(
            get_stored_snapshots(read_table(spark, features_path, MATCH_FEATURES))
        )
        return cls(model, snapshots, read_aliases(spark, aliases_path, features_path))

    def forecast(self, pairings: DataFrame, with_features: bool = False) -> DataFrame:
        """Resolve user-entered team names and return a neutral-venue forecast for each pairing."""
        resolved = self.aliases.resolve(pairings, *PAIRING_TEAMS)
        return predict_neutral_pairings(
            resolved, self.snapshots, self.model.score, with_features
        )


def build_pairing_report(forecasts: DataFrame) -> DataFrame:
    """Return three labelled outcome rows for each forecast pairing in which both teams are known."""
    return build_outcome_sheet(
        forecasts.filter("known"), ["pair_id"], NEUTRAL_PROBABILITIES, PAIRING_TEAMS
    )


def answer_pairings(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    pairings_path: str,
    report_dir: str,
    aliases_path: str | None = None,
) -> DataFrame:
    """Forecast the requested pairings without retraining, and write the ``outcomes`` and ``unknown`` reports."""
    forecaster = PairingForecaster.load(spark, model_path, features_path, aliases_path)
    return _publish_forecasts(
        forecaster.forecast(read_table(spark, pairings_path, PAIRINGS)), report_dir
    )


def update_and_retrain(
    spark: SparkSession,
    store_path: str,
    deliveries: UpdateSources,
    model_path: str,
    pairings_path: str,
    report_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Ingest new results and ratings into a feature store, retrain the production model, and forecast the pairings.

    Training and forecasting read the stored features. Each forecast includes its input features, with ``team_a`` as
    the home team, and the model's training row count, ``n_train``. If interrupted at any point, the job can be rerun
    with the same arguments to complete.
    """
    pairings = read_table(spark, pairings_path, PAIRINGS)
    update_feature_store(spark, store_path, deliveries)
    save_production_model(spark, store_path, model_path, cutoff, settings)
    forecaster = PairingForecaster.load(spark, model_path, store_path)
    n_train = lit(forecaster.model.training_rows).cast("long").alias("n_train")
    columns = [
        "pair_id",
        *PAIRING_TEAMS,
        "known",
        n_train,
        *FEATURE_COLUMNS,
        *NEUTRAL_PROBABILITIES,
    ]
    return _publish_forecasts(
        forecaster.forecast(pairings, with_features=True).select(columns), report_dir
    )


def _publish_forecasts(forecasts: DataFrame, report_dir: str) -> DataFrame:
    saved_forecasts = write_table(forecasts, f"{report_dir}/forecasts")
    unknown_pairings = saved_forecasts.filter(~col("known")).select(
        "pair_id", *PAIRING_TEAMS
    )
    write_reports(
        report_dir,
        outcomes=build_pairing_report(saved_forecasts),
        unknown=unknown_pairings,
    )
    return saved_forecasts


def predict_pairing(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    team_a: str,
    team_b: str,
    aliases_path: str | None = None,
) -> DataFrame:
    """Return the three outcome probabilities for one neutral-venue match, as percentages."""
    forecaster = PairingForecaster.load(spark, model_path, features_path, aliases_path)
    report = build_pairing_report(
        materialize(
            forecaster.forecast(
                create_literal_table(spark, [(1, team_a, team_b)], PAIRINGS)
            )
        )
    )
    if report.isEmpty():
        raise InputError(f"{team_a} or {team_b} has no match in the feature table.")
    return report.drop("pair_id").withColumn("chance", format_percent("pct"))


def list_requested_matches(
    spark: SparkSession,
    features_path: str,
    pairings_path: str,
    output_path: str,
    aliases_path: str | None = None,
) -> DataFrame:
    """Write the match history behind the forecasts: every match of each requested team, from that team's perspective."""
    aliases = read_aliases(spark, aliases_path, features_path)
    pairings = aliases.resolve(
        read_table(spark, pairings_path, PAIRINGS), *PAIRING_TEAMS
    )
    return write_table(
        get_pairing_team_matches(
            pairings, read_table(spark, features_path, MATCH_FEATURES)
        ),
        output_path,
    )


def score_upcoming(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    cutoff: date = TRAINING_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit an unweighted model on all played matches before the cutoff and score every later fixture.

    Rows with missing features are included in both training and scoring: the trees learn a split direction for nulls.
    """
    history, upcoming = temporal_split(
        read_features(spark, features_path, *TEAM_COLUMNS), cutoff
    )
    scored = fit_outcome_model(history.filter(is_played()), settings).score(upcoming)
    fixtures = scored.select(
        "match_id",
        "date",
        *TEAM_COLUMNS,
        has_all_features().alias("complete"),
        *PROBABILITY_COLUMNS,
        draw_margin_outcome().alias("predicted_by_rule"),
    )
    return write_table(fixtures, output_path)


def forecast_groups(
    spark: SparkSession,
    features_path: str,
    groups_path: str,
    report_dir: str,
    aliases_path: str | None = None,
    cutoff: date = COMPARISON_CUTOFF,
    start: date = TOURNAMENT_START,
    settings: BoostingSettings = SMALL_LEAVES,
) -> DataFrame:
    """Compute each team's probability of qualifying from its group, as of just before the tournament's ``start``.

    An unweighted model trained on matches before ``cutoff`` scores all fixtures, whether played or not.
    """
    aliases = read_aliases(spark, aliases_path, features_path)
    groups = GroupDraw.from_draw(read_table(spark, groups_path, TEAM_GROUPS), aliases)
    features = read_features(spark, features_path, *TEAM_COLUMNS)
    model = fit_outcome_model(
        filter_by_period(filter_usable_rows(features), end=cutoff), settings
    )
    tournament_matches = filter_by_period(features, start)
    scored = model.score(
        groups.fixtures(tournament_matches).join(
            tournament_matches.select("match_id", *FEATURE_COLUMNS), "match_id"
        )
    )
    fixtures = write_table(scored, f"{report_dir}/fixtures")
    initial_standings = groups.standings(fixtures).withColumn("points", lit(0))
    forecast = compute_qualification_chances(
        initial_standings, fixtures
    ).withColumnRenamed("open_fixtures", "fixtures")
    columns = [
        "group_name",
        "team",
        "fixtures",
        "tie_order",
        "expected_points",
        "qualify_pct",
    ]
    chances = materialize(forecast.select(columns))
    write_reports(
        report_dir,
        chances=chances.orderBy("group_name", desc("qualify_pct"), "tie_order"),
        members_without_fixtures=chances.filter(col("fixtures") == 0).select(
            "group_name", "team"
        ),
    )
    return chances
