"""Tests for the output and rerun behaviour of the ingest, feature and report jobs. All inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone
from itertools import chain
from pathlib import Path

import pandas as pd
import pytest

from matchspark.errors import InputError
from matchspark.jobs import ingest
from matchspark.jobs.feature_store import QUARANTINE, FeatureStore
from matchspark.jobs.features import (
    apply_ranking_files,
    build_feature_table,
    refresh_feature_table,
)
from matchspark.jobs.inputs import RatingInputs
from matchspark.jobs.reports import write_calibration_report, write_scoring_report
from matchspark.operators.feature_refresh import (
    find_affected_by_updates,
    rebuild_match_features,
)
from matchspark.operators.features import LEAK_FREE_SPEC, STANDARD_SPEC, build_features
from matchspark.operators.updates import apply_updates
from matchspark.plans import features_sql, folder, ingest_sql
from matchspark.sources.schemas import MATCH_FEATURES, RESULT_UPDATES
from matchspark.sources.tables import load, read_table
from tests.awkward_tables import (
    MALFORMED_DATES,
    RESULT_LINES,
    generate_edge_case_tables,
    write_tables,
)
from tests.reports import read_report
from tests.sql_check import assert_matches_sql


def test_each_result_line_is_stored_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        parsed_pdf = ingest.ingest_results(
            spark, f"{awkward_dir}/result_lines.parquet", str(tmp_path)
        ).toPandas()
    valid_pdf = pd.read_parquet(tmp_path / "table")
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine")
    assert (
        sorted(valid_pdf.line_no)
        == sorted(parsed_pdf.line_no[parsed_pdf.status == "ok"])
        == [2, 3, 4, 10]
    )
    assert sorted([*valid_pdf.line_no, *quarantine_pdf.line_no]) == sorted(
        parsed_pdf.line_no
    )
    assert list(quarantine_pdf.line) == [
        RESULT_LINES[line_no - 1] for line_no in quarantine_pdf.line_no
    ]
    assert set(quarantine_pdf.reason) == {"bad_fields", "bad_date", "bad_score"}


@pytest.mark.usefixtures("many_partitions")
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        RESULT_LINES[0],
        "",
        *(
            f"2020-01-02,Aria,Dune,{line_no},0,Cup,Park,TRUE"
            for line_no in range(3, 400)
        ),
    ]
    (tmp_path / "results.csv").write_text("\n".join(lines))
    parsed_df = ingest.ingest_results(
        spark, str(tmp_path / "results.csv"), str(tmp_path / "out")
    )
    assert sorted(parsed_df.select("line_no", "home_score").collect()) == [
        (line_no, line_no) for line_no in range(3, 400)
    ]


def test_incomplete_ranking_headers_are_reported(spark, awkward_dir, tmp_path):
    ingest.ingest_rankings(spark, f"{awkward_dir}/ranking_lines.parquet", str(tmp_path))
    assert read_report(tmp_path / "missing_columns").groupby(
        "file_name"
    ).missing_column.agg(set).to_dict() == {
        "padded.csv": {"total_points"},
        "faulty.csv": {"country_full", "rank"},
        "dateless.csv": {"rank_date", "country_full", "total_points"},
        "headless.csv": {"rank_date", "country_full", "total_points", "rank"},
    }


def test_malformed_elo_rows_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    elo_df = ingest.ingest_elo(
        spark, f"{awkward_dir}/elo_ratings.parquet", str(tmp_path)
    )
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine")
    assert set(quarantine_pdf.date_text) == set(MALFORMED_DATES)
    assert (
        spark.read.parquet(str(tmp_path / "table")).count() + len(quarantine_pdf)
        == elo_df.count()
    )


def test_ranking_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    rankings = generate_edge_case_tables()["team_rankings"]
    for file_no in (2, 3, 2, 1, 3):
        rows = [row for row in rankings if row[1] == file_no]
        input_dir = write_tables(tmp_path / str(file_no), {"team_rankings": rows})
        history_df = ingest.merge_rankings(
            spark, [f"{input_dir}/team_rankings.parquet"], str(tmp_path / "history")
        )
    assert_matches_sql(history_df, ingest_sql.MERGED_RANKINGS, awkward_dir)


def test_unnumbered_ranking_files_supersede_earlier_files_across_runs(spark, tmp_path):
    def write_ranking_file(name, points):
        (tmp_path / name).write_text(
            f"rank_date,country_full,total_points,rank\n2020-01-02,Aria,{points},3\n"
        )
        return str(tmp_path / name)

    def run_merge(table_name, *paths):
        return (
            ingest.merge_rankings(spark, paths, str(tmp_path / table_name))
            .drop("team", "rank_date")
            .collect()
        )

    old_path = write_ranking_file("z.csv", 100)
    new_path = write_ranking_file("a.csv", 200)
    assert run_merge("apart", old_path) == [(100, 3, 1, 1, False)]
    assert (
        run_merge("apart", new_path)
        == run_merge("apart", old_path)
        == run_merge("together", old_path, new_path)
        == [(200, 3, 2, 2, True)]
    )
    assert run_merge("apart", write_ranking_file("z.csv", 300)) == [
        (300, 3, 3, 3, True)
    ]


def test_out_of_order_ranking_releases_match_full_rebuild(spark, awkward_dir, tmp_path):
    header = "rank_date,country_full,total_points,rank"
    tables = generate_edge_case_tables()
    _, _, existing_date, existing_team, *_ = next(
        row for row in tables["team_rankings"] if row[3] == "Aria"
    )
    releases = {
        "a.csv": [
            (existing_date, existing_team, 1.5, 7),
            (date(2026, 5, 1), "Aria", 2.5, 8),
            (date(2026, 5, 1), "Dune", None, 9),
        ],
        "b.csv": [
            (date(2026, 5, 1), "Aria", 3.5, None),
            (date(2026, 6, 9), "Dune", 4.5, 1),
        ],
    }
    for name, rows in releases.items():
        lines = (",".join(str(value or "") for value in row) for row in rows)
        (tmp_path / name).write_text("\n".join([header, *lines, "2026-13-01,Aria,1,1"]))
    inputs = (
        folder.get_results_path(awkward_dir),
        folder.get_rating_inputs(awkward_dir),
    )
    store_path = str(tmp_path / "table")
    for name in ("b.csv", "a.csv", "b.csv"):
        assert not apply_ranking_files(
            spark, *inputs, str(tmp_path / name), store_path
        ).isEmpty()
    added_rows = [
        (10**15 + i, 9, *row) for i, row in enumerate(chain(*releases.values()))
    ]
    rebuilt_dir = write_tables(
        tmp_path / "rebuilt",
        tables | {"team_rankings": [*tables["team_rankings"], *added_rows]},
    )
    assert_matches_sql(
        FeatureStore(spark, store_path).read(), features_sql.MATCH_FEATURES, rebuilt_dir
    )
    quarantine_df = FeatureStore(spark, store_path).read(QUARANTINE)
    assert sorted(quarantine_df.select("line_no", "reason").collect()) == [
        (4, "bad_date"),
        (5, "bad_date"),
    ]


def test_result_update_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    updates = sorted(
        generate_edge_case_tables()["result_updates"], key=lambda row: row[2]
    )
    for batch_no, batch in enumerate([updates[60:], updates[:60], updates]):
        path = (
            write_tables(tmp_path / str(batch_no), {"result_updates": batch})
            + "/result_updates.parquet"
        )
        matches_df = ingest.merge_result_updates(
            spark, folder.get_results_path(awkward_dir), path, str(tmp_path / "matches")
        )
    assert_matches_sql(matches_df, ingest_sql.UPDATED_RESULTS, awkward_dir)


@pytest.mark.usefixtures("many_partitions")
def test_feature_files_are_sorted_by_date_and_overwrite_previous_output(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "features"
    output_dir.mkdir()
    (output_dir / "part-99999.csv").write_text("left by a run that was stopped\n")
    build_feature_table(
        spark,
        folder.get_results_path(awkward_dir),
        folder.get_rating_inputs(awkward_dir),
        str(output_dir),
    )
    assert_matches_sql(
        read_table(spark, str(output_dir), MATCH_FEATURES),
        features_sql.MATCH_FEATURES,
        awkward_dir,
    )
    assert (
        len(list(output_dir.glob("*.csv"))) > 1
        and read_report(output_dir).date.is_monotonic_increasing
    )
    assert set(pd.read_parquet(tmp_path / "features_unreadable_elo").date_text) == set(
        MALFORMED_DATES
    )


def test_feature_build_fails_before_writing_when_input_is_missing(
    spark, awkward_dir, tmp_path
):
    inputs = RatingInputs(
        [f"{awkward_dir}/team_rankings.parquet"], str(tmp_path / "absent.csv")
    )
    with pytest.raises(InputError, match="elo_ratings not found"):
        build_feature_table(
            spark,
            folder.get_results_path(awkward_dir),
            inputs,
            str(tmp_path / "features"),
        )
    assert not list(tmp_path.iterdir())


def write_two_leagues(path: Path, updates: list[tuple]) -> str:
    """Write test tables with 20 daily matches each of Aria vs Dune and Gale vs Heath.

    Every third match has a null home score.
    """
    schedule = [
        (n, date(2020, 1, 1) + timedelta(n), None if n % 3 == 2 else n % 4)
        for n in range(20)
    ]
    matches = chain(
        (
            (n, match_date, "Aria", "Dune", score, 1, "Cup", None, None)
            for n, match_date, score in schedule
        ),
        (
            (100 + n, match_date, "Gale", "Heath", score, 1, "Cup", None, None)
            for n, match_date, score in schedule
        ),
    )
    return write_tables(
        path,
        generate_edge_case_tables()
        | {"match_results": list(matches), "result_updates": updates},
    )


def make_update_row(update_id: int, match_id: int, home_team: str) -> tuple:
    changed_at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    match_date = date(2020, 1, 1) + timedelta(match_id)
    return (
        update_id,
        match_id,
        changed_at,
        False,
        match_date,
        home_team,
        "Dune",
        9,
        0,
        "Cup",
        None,
        None,
    )


@pytest.mark.parametrize(
    ("spec", "reached"),
    [(STANDARD_SPEC, [4, 5, 6, 7]), (LEAK_FREE_SPEC, [4, 5, 6, 7, 8, 9])],
)
def test_refresh_rebuilds_only_affected_matches(spark, tmp_path, spec, reached):
    data_dir = write_two_leagues(tmp_path, [make_update_row(1, 4, "Aria")])
    matches_df = folder.load_results(spark, data_dir)
    updates_df = load(spark, data_dir, RESULT_UPDATES)
    ratings = folder.load_ratings(spark, data_dir)
    full_rebuild_rows = sorted(
        build_features(apply_updates(matches_df, updates_df), ratings, spec).collect()
    )
    affected_ids = find_affected_by_updates(matches_df, updates_df, spec)
    rebuilt_df = rebuild_match_features(
        apply_updates(matches_df, updates_df), affected_ids, lambda _: ratings, spec
    )
    assert sorted(rebuilt_df.collect()) == [full_rebuild_rows[n] for n in reached]


def test_later_refresh_reverts_superseded_update(spark, tmp_path):
    update_log = [make_update_row(1, 4, "Gale"), make_update_row(2, 4, "Aria")]
    snapshots = []
    for run, num_updates in enumerate([1, 2, 2]):
        data_dir = write_two_leagues(tmp_path / str(run), update_log[:num_updates])
        inputs = (
            folder.get_results_path(data_dir),
            folder.get_rating_inputs(data_dir),
            f"{data_dir}/result_updates.parquet",
        )
        refreshed_df = refresh_feature_table(spark, *inputs, str(tmp_path / "table"))
        assert_matches_sql(refreshed_df, features_sql.REFRESHED_FEATURES, data_dir)
        snapshots.append(sorted(refreshed_df.collect()))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_calibration_report_from_labelled_predictions(spark, tmp_path):
    predictions_csv = "match_id,result,p_draw,p_local,p_away\n1,0,0.3,0.7,0\n2,1,0.35,0.65,0\n3,,0,1,0\n4,2,0,0,1\n"
    (tmp_path / "predictions.csv").write_text(predictions_csv)
    write_calibration_report(
        spark, str(tmp_path / "predictions.csv"), str(tmp_path / "report")
    )
    report = read_report(tmp_path / "report").set_index(["outcome", "bin"])
    assert len(report) == 30 and report.n.sum() == 9 and report.hits[2, 9] == 1
    assert list(
        report.loc[(0, 3), ["n", "hits", "mean_forecast", "observed"]]
    ) == pytest.approx([2, 1, 0.325, 0.5])


def test_scoring_report_writes_all_four_tables(spark, awkward_dir, tmp_path):
    rates_pdf = write_scoring_report(
        spark, folder.get_results_path(awkward_dir), str(tmp_path), min_matches=30
    ).toPandas()
    assert (
        sorted(read_report(tmp_path / "team_scoring").team) == sorted(rates_pdf.team)
        and rates_pdf.total_matches.min() > 30
    )
    assert len(read_report(tmp_path / "top_attack_and_defence")) == 2 * len(rates_pdf)
    assert not read_report(tmp_path / "world_cup_editions").empty
    assert not read_report(tmp_path / "form_outcome_grid").empty
