"""Jobs that write the descriptive, calibration and feature drift reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchspark.conventions import HOLDOUT_CUTOFF, PROBABILITY_COLUMNS
from matchspark.evaluation.calibration import compute_calibration_curve
from matchspark.evaluation.drift import compute_drift_by_year
from matchspark.functions.probabilities import has_valid_probabilities
from matchspark.jobs.inputs import read_aliases, read_features, read_results
from matchspark.operators.forecasts import deduplicate_forecasts, with_results
from matchspark.operators.matches import filter_by_period, resolve_match_teams
from matchspark.operators.reports import (
    MIN_ESTABLISHED_MATCHES,
    rank_attacks_and_defences,
    summarize_editions,
    build_form_grid,
    compute_scoring_rates,
)
from matchspark.operators.training import filter_usable_rows
from matchspark.sources.csv_files import write_csv, write_reports
from matchspark.sources.schemas import FORECAST_LOG, INT
from matchspark.sources.tables import read_table
from matchspark.sources.workspace import materialize


def write_scoring_report(
    spark: SparkSession,
    results_path: str,
    report_dir: str,
    aliases_path: str | None = None,
    min_matches: int = MIN_ESTABLISHED_MATCHES,
) -> DataFrame:
    """Write the four tables of the descriptive report and return the scoring rates per team."""
    matches = read_results(spark, results_path)
    scoring_rates = compute_scoring_rates(
        resolve_match_teams(matches, read_aliases(spark, aliases_path, results_path)),
        min_matches,
    )
    write_reports(
        report_dir,
        team_scoring=scoring_rates.orderBy("team"),
        top_attack_and_defence=rank_attacks_and_defences(scoring_rates),
        world_cup_editions=summarize_editions(matches).orderBy("year"),
        form_outcome_grid=build_form_grid(matches),
    )
    return scoring_rates


def write_calibration_report(
    spark: SparkSession,
    forecasts_path: str,
    report_path: str,
    results_path: str | None = None,
    bins: int = 10,
) -> DataFrame:
    """Write the calibration curve (observed frequency vs. forecast probability) for each outcome and ``model``.

    Accepts any table with ``match_id`` and the three probability columns. ``results_path`` is required unless
    the table has a ``result`` column, as the predictions written by the evaluation jobs do.
    """
    required_columns = ["match_id", *PROBABILITY_COLUMNS] + ["result"] * (
        results_path is None
    )
    schema = replace(
        FORECAST_LOG, columns={**FORECAST_LOG.columns, "result": INT}
    ).requiring(*required_columns)
    forecasts = read_table(spark, forecasts_path, schema)
    model_col = col("model") if "model" in forecasts.columns else lit("forecast")
    valid_forecasts = deduplicate_forecasts(
        forecasts.select(model_col.alias("model"), *required_columns).filter(
            has_valid_probabilities()
        )
    )
    labelled_forecasts = (
        with_results(valid_forecasts, read_results(spark, results_path))
        if results_path
        else valid_forecasts.dropna()
    )
    report = materialize(compute_calibration_curve(labelled_forecasts, ["model"], bins))
    write_csv(report.orderBy("model", "outcome", "bin"), report_path)
    return report


def write_drift_report(
    spark: SparkSession,
    features_path: str,
    report_path: str,
    cutoff: date = HOLDOUT_CUTOFF,
) -> DataFrame:
    """Write each feature's yearly drift from the cutoff onwards, using the earlier training matches as the baseline.

    A rising missing-value rate suggests a stale input; rising drift distances suggest the model needs retraining.
    """
    features = read_features(spark, features_path)
    report = materialize(
        compute_drift_by_year(
            filter_by_period(filter_usable_rows(features), end=cutoff),
            filter_by_period(features, cutoff),
        )
    )
    write_csv(report.orderBy("year", "feature"), report_path)
    return report
