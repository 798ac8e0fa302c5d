"""Check every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchspark.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    groups,
    groups_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.sql_check import assert_matches_sql

SQL_BY_QUERY = {
    features.match_features: features_sql.MATCH_FEATURES,
    features.match_features_30: features_sql.MATCH_FEATURES_30,
    features.match_features_leak_free: features_sql.LEAK_FREE_FEATURES,
    features.match_features_legacy: features_sql.LEGACY_FEATURES,
    features.refresh_match_features: features_sql.REFRESHED_FEATURES,
    features.apply_ranking_releases: features_sql.RERANKED_SIDES,
    features.maintain_feature_store: features_sql.UPDATED_AND_RERANKED_FEATURES,
    features.apply_alias_changes: features_sql.REALIASED_FEATURES,
    features.label_matches: features_sql.LABELLED_MATCHES,
    features.resolve_team_names: features_sql.TEAM_NAMES,
    features.chronological_index: features_sql.CHRONOLOGICAL_INDEX,
    features.team_match_log: features_sql.TEAM_MATCH_LOG,
    features.match_form: features_sql.MATCH_FORM,
    features.global_form: features_sql.GLOBAL_FORM,
    features.match_rankings: features_sql.MATCH_RANKINGS,
    features.match_elo: features_sql.MATCH_ELO,
    ingest.ingest_result_files: ingest_sql.PARSED_RESULT_LINES,
    ingest.stack_ranking_files: ingest_sql.PARSED_RANKING_LINES,
    ingest.ingest_elo_ratings: ingest_sql.TYPED_ELO_RATINGS,
    ingest.export_results_csv: ingest_sql.EXPORTED_RESULTS,
    ingest.merge_ranking_files: ingest_sql.MERGED_RANKINGS,
    ingest.upsert_results: ingest_sql.UPDATED_RESULTS,
    quality.input_quality_report: quality_sql.INPUT_QUALITY_REPORT,
    quality.unmatched_team_names: quality_sql.UNMATCHED_TEAM_NAMES,
    quality.unknown_pairing_teams: quality_sql.UNKNOWN_PAIRING_TEAMS,
    quality.feature_coverage: quality_sql.FEATURE_COVERAGE,
    quality.feature_drift: quality_sql.FEATURE_DRIFT,
    quality.rating_lookahead_audit: quality_sql.RATING_LOOKAHEAD_AUDIT,
    training.training_matrix: training_sql.TRAINING_MATRIX,
    training.impute_features: training_sql.IMPUTED_FEATURES,
    training.team_snapshots: training_sql.TEAM_SNAPSHOTS,
    training.requested_team_matches: training_sql.REQUESTED_TEAM_MATCHES,
    training.pairing_features: training_sql.PAIRING_FEATURES,
    reports.team_scoring_report: reports_sql.TEAM_SCORING_REPORT,
    reports.team_goal_totals: reports_sql.TEAM_GOAL_TOTALS,
    reports.top_attack_and_defence: reports_sql.TOP_ATTACK_AND_DEFENCE,
    reports.world_cup_editions: reports_sql.WORLD_CUP_EDITIONS,
    reports.form_scatter: reports_sql.FORM_SCATTER,
    reports.form_outcome_grid: reports_sql.FORM_OUTCOME_GRID,
    reports.outcome_frequencies: reports_sql.OUTCOME_FREQUENCIES,
    reports.pairing_head_to_head: reports_sql.PAIRING_HEAD_TO_HEAD,
    reports.adjusted_team_strength: reports_sql.ADJUSTED_TEAM_STRENGTH,
    forecasts.forecast_decisions: forecasts_sql.FORECAST_DECISIONS,
    forecasts.poisson_outcomes: forecasts_sql.POISSON_OUTCOMES,
    forecasts.fixture_forecast_sheet: forecasts_sql.FIXTURE_FORECAST_SHEET,
    groups.group_fixtures: groups_sql.GROUP_FIXTURES,
    groups.group_standings: groups_sql.GROUP_STANDINGS,
    groups.qualification_probabilities: groups_sql.QUALIFICATION_PROBABILITIES,
    groups.live_qualification_probabilities: groups_sql.LIVE_QUALIFICATION_PROBABILITIES,
    evaluation.forecast_leaderboard: evaluation_sql.FORECAST_LEADERBOARD,
    evaluation.forecast_metrics_by_segment: evaluation_sql.FORECAST_METRICS_BY_SEGMENT,
    evaluation.forecast_calibration: evaluation_sql.FORECAST_CALIBRATION,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.draw_threshold_sweep: evaluation_sql.DRAW_THRESHOLD_SWEEP,
    evaluation.roc_curves: evaluation_sql.ROC_CURVES,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.goal_error_metrics: evaluation_sql.GOAL_ERROR_METRICS,
    evaluation.goal_residuals: evaluation_sql.GOAL_RESIDUALS,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAM,
    streams.stream_result_upserts: streams_sql.CURRENT_UPDATES,
    streams.stream_team_form: streams_sql.CURRENT_TEAM_FORM,
    streams.stream_group_standings: streams_sql.UPDATED_STANDINGS,
    streams.stream_latest_elo: streams_sql.LATEST_ELO,
    streams.stream_match_ratings: streams_sql.MATCH_RATINGS,
    streams.stream_forecast_metrics: streams_sql.MONTHLY_METRICS,
}

QUERIES_BY_DATASET = {
    "awkward": list(SQL_BY_QUERY),
    "realistic": [
        features.match_features,
        features.refresh_match_features,
        features.apply_ranking_releases,
        features.maintain_feature_store,
        quality.feature_drift,
        streams.stream_group_standings,
        reports.team_scoring_report,
        reports.top_attack_and_defence,
        groups.qualification_probabilities,
        evaluation.roc_curves,
    ],
    "empty": [
        features.match_features,
        features.global_form,
        features.maintain_feature_store,
        quality.feature_drift,
        ingest.export_results_csv,
        quality.input_quality_report,
        training.training_matrix,
        training.impute_features,
        reports.top_attack_and_defence,
        reports.adjusted_team_strength,
        groups.live_qualification_probabilities,
        streams.stream_team_form,
        streams.stream_group_standings,
    ],
}


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, medium_dir, tmp_path_factory):
    """Yield a future for each selected comparison.

    The comparisons run concurrently because queries on such small datasets spend most of their time waiting.
    """
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )
    data_dirs = {"awkward": awkward_dir, "realistic": medium_dir, "empty": empty_dir}

    def check_query(rows, query):
        assert_matches_sql(
            query(spark, data_dirs[rows]), SQL_BY_QUERY[query], data_dirs[rows]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["rows"], case["query"]): pool.submit(check_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("rows", "query"),
    [
        (dataset, query)
        for dataset in QUERIES_BY_DATASET
        for query in QUERIES_BY_DATASET[dataset]
    ],
)
def test_query_matches_reference_sql(checks, rows, query):
    checks[rows, query].result()
