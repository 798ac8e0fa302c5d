"""Command-line interface. Options are generated from each job's signature, so the two stay in sync."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from matchspark.errors import InputError
from matchspark.jobs import (
    features,
    forecasting,
    goal_models,
    ingest,
    reports,
    training,
)
from matchspark.plans.catalog import run_query
from matchspark.session import build_session
from matchspark.sources.workspace import temporary_tables
from matchspark.streaming import forecasts, ratings, results, standings
from matchspark.streaming.feeds import RunningJob

COMMANDS: Mapping[str, Callable] = {
    "ingest-results": ingest.ingest_results,
    "ingest-rankings": ingest.ingest_rankings,
    "ingest-elo": ingest.ingest_elo,
    "merge-rankings": ingest.merge_rankings,
    "merge-updates": ingest.merge_result_updates,
    "export-results": ingest.export_results,
    "check-inputs": ingest.check_inputs,
    "features": features.build_feature_table,
    "create-store": features.create_feature_store,
    "update-store": features.update_feature_store,
    "audit-store": features.audit_feature_store,
    "export-store": features.export_store_table,
    "refresh-features": features.refresh_feature_table,
    "apply-rankings": features.apply_ranking_files,
    "train": training.train_production_model,
    "train-unweighted": training.train_unweighted_model,
    "train-candidate": training.train_candidate,
    "retrain": forecasting.update_and_retrain,
    "drift": reports.write_drift_report,
    "inspect-model": training.inspect_saved_model,
    "calibration": reports.write_calibration_report,
    "evaluate": training.evaluate_holdout,
    "evaluate-draw-rule": training.evaluate_draw_rule,
    "compare-models": training.compare_models,
    "compare-features": training.compare_feature_tables,
    "backtest": training.backtest_by_year,
    "evaluate-goals": goal_models.evaluate_expected_goals,
    "evaluate-goal-outcomes": goal_models.evaluate_goal_outcomes,
    "predict": forecasting.predict_pairing,
    "forecast-pairings": forecasting.answer_pairings,
    "forecast-fixtures": forecasting.score_upcoming,
    "forecast-groups": forecasting.forecast_groups,
    "team-matches": forecasting.list_requested_matches,
    "superseded-files": ingest.list_superseded_files,
    "report": reports.write_scoring_report,
    "stream-updates": results.track_result_updates,
    "stream-form": results.track_team_form,
    "stream-standings": standings.track_group_standings,
    "stream-elo": ratings.track_latest_elo,
    "stream-ratings": ratings.rate_matches,
    "stream-metrics": forecasts.monitor_forecasters,
    "stream-pairings": forecasts.answer_pairing_requests,
    "query": run_query,
}

_PREVIEW_ROWS = 20
_EMPTY_DEFAULT = inspect.Parameter.empty


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, preview its result, clean up its temporary tables and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    try:
        job_kwargs = _build_arguments(job, options)
        spark = build_session(options["master"])
        with temporary_tables(spark):
            result = job(spark, **job_kwargs)
            result_df = result.finish() if isinstance(result, RunningJob) else result
            result_df.show(_PREVIEW_ROWS, truncate=40)
    except InputError as error:
        print(f"matchspark: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="matchspark", description="Football match features, models and forecasts."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _iter_parameters(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter of a job or settings class, except ``spark``."""
    type_hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name != "spark":
            yield name, type_hints[name], parameter.default


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, preset: Any = None
) -> None:
    for name, param_type, default in _iter_parameters(target):
        flag = "--" + name.replace("_", "-")
        default = getattr(preset, name, default)
        if is_dataclass(param_type):
            _add_options(parser, param_type, preset=default)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(param_type) is Sequence:
            parser.add_argument(flag, nargs="+", required=True, metavar="PATH")
        elif get_origin(param_type) is Mapping:
            parser.add_argument(
                flag,
                nargs="+",
                required=True,
                metavar="NAME=PATH",
                type=_parse_named_path,
            )
        else:
            param_type = next(iter(get_args(param_type)), param_type)
            help_text = (
                None if default in (None, _EMPTY_DEFAULT) else "default: %(default)s"
            )
            converter = date.fromisoformat if param_type is date else param_type
            parser.add_argument(
                flag,
                type=converter,
                required=default is _EMPTY_DEFAULT,
                default=default,
                help=help_text,
            )


def _build_arguments(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _iter_parameters(target):
        if is_dataclass(param_type):
            kwargs[name] = param_type(**_build_arguments(param_type, options))
        else:
            kwargs[name] = (
                dict(options[name])
                if get_origin(param_type) is Mapping
                else options[name]
            )
    return kwargs


def _parse_named_path(text: str) -> tuple[str, str]:
    name, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text}")
    return name, path
