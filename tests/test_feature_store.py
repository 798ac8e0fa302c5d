"""Tests that a feature store matches a full rebuild after updates, failures and retries. All updates are synthetic."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col, lit

from matchspark.errors import InputError
from matchspark.jobs.feature_store import (
    ELO_QUARANTINE,
    FEATURES,
    QUARANTINE,
    RANKINGS,
    RESULTS,
    FeatureStore,
)
from matchspark.jobs.features import (
    UpdateSources,
    apply_ranking_files,
    audit_feature_store,
    build_feature_table,
    create_feature_store,
    export_store_table,
    refresh_feature_table,
    update_feature_store,
)
from matchspark.jobs.forecasting import answer_pairings, update_and_retrain
from matchspark.jobs.inputs import RatingInputs, read_results
from matchspark.models.boosting import BoostingSettings
from matchspark.operators.aliases import MAX_INLINE_ALIASES
from matchspark.operators.features import (
    LEAK_FREE_SPEC,
    STANDARD_SPEC,
    FeatureSpec,
    build_features,
)
from matchspark.operators.updates import apply_updates, get_latest_updates
from matchspark.plans import features_sql, folder, ingest_sql
from matchspark.sources import files
from matchspark.sources.schemas import MATCH_FEATURES, PAIRINGS, RESULT_UPDATES
from matchspark.sources.table_set import NewTable, TableSet
from matchspark.sources.tables import load, read_table
from matchspark.streaming.feeds import Feed
from matchspark.streaming.ratings import rate_matches
from tests.awkward_tables import (
    MALFORMED_DATES,
    generate_edge_case_tables,
    write_tables,
)
from tests.reports import read_report
from tests.sql_check import assert_matches_sql

HEADER = "rank_date,country_full,total_points,rank"
MAY, JUNE = date(2026, 5, 1), date(2026, 6, 9)

RELEASES = {
    "a.csv": [
        (date(2010, 6, 3), "Aria", 1.5, 7),
        (MAY, "Aria", 2.5, 8),
        (MAY, "Dune", None, 9),
        (MAY, None, 1.0, 1),
    ],
    "b.csv": [
        (MAY, "Aria", 3.5, None),
        *[(JUNE, "BL", 4.5, 1)] * 2,
        (JUNE, "BL", 5.5, 2),
        (JUNE, "Fen", 6.5, 3),
    ],
}


def to_csv_lines(rows):
    return [
        HEADER,
        *(",".join(str(value or "") for value in row) for row in rows),
        "2026-13-01,Aria,1,1",
    ]


def write_release_file(path, rows):
    path.write_text("\n".join(to_csv_lines(rows)))
    return str(path)


def write_data_dir_with_releases(path, rows):
    """Write the edge-case tables to a data directory, with the given rows appended to the rankings."""
    tables = generate_edge_case_tables()
    added_rows = [(10**15 + i, 9, *row) for i, row in enumerate(rows)]
    return write_tables(
        path, tables | {"team_rankings": [*tables["team_rankings"], *added_rows]}
    )


def get_input_paths(data_dir):
    return folder.get_results_path(data_dir), folder.get_rating_inputs(data_dir)


class ScenarioContext(NamedTuple):
    """Scenario inputs: a fresh store, its source data directory, pending updates and a scratch directory."""

    store: str
    data_dir: str
    deliveries: UpdateSources
    work: Path


def deliveries_in_pieces_with_the_newest_first(spark, setting):
    store, data_dir, _, work_dir = setting
    updates = sorted(
        generate_edge_case_tables()["result_updates"], key=lambda row: (row[2], row[0])
    )
    for batch, name in [(updates[60:], "b.csv"), (updates[:60], "a.csv")]:
        batch_dir = write_tables(work_dir / name.upper()[0], {"result_updates": batch})
        update_feature_store(
            spark,
            store,
            UpdateSources(updates_path=f"{batch_dir}/result_updates.parquet"),
        )
        update_feature_store(
            spark,
            store,
            UpdateSources(
                ranking_files_path=write_release_file(work_dir / name, RELEASES[name])
            ),
        )
    assert_matches_sql(
        read_table(spark, store, MATCH_FEATURES),
        features_sql.UPDATED_AND_RERANKED_FEATURES,
        data_dir,
    )
    current_results_sql = f"SELECT * EXCLUDE origin FROM ({ingest_sql.UPDATED_RESULTS})"
    assert_matches_sql(read_results(spark, store), current_results_sql, data_dir)
    export_store_table(spark, store, QUARANTINE, str(work_dir / "rejected"))
    rejected = read_report(work_dir / "rejected").sort_values("file_name")
    assert list(zip(rejected.line_no, rejected.line, rejected.reason)) == [
        (line_no, "2026-13-01,Aria,1,1", "bad_date") for line_no in (6, 7)
    ]


def a_stop_leaves_the_old_store_a_rerun_completes_and_a_repeat_writes_nothing(
    spark, setting
):
    store, data_dir, update_sources, _ = setting
    initial_snapshot = TableSet(spark, store).current()
    publish = files.publish

    def fail_before_manifest_commit(session, path, content):
        if path.startswith(store):
            raise InterruptedError
        return publish(session, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", fail_before_manifest_commit)
        update_feature_store(spark, store, update_sources)
    assert TableSet(spark, store).current() == initial_snapshot
    assert_matches_sql(
        FeatureStore(spark, store).read(), features_sql.MATCH_FEATURES, data_dir
    )
    for _ in range(2):
        features = update_feature_store(spark, store, update_sources)
        assert_matches_sql(
            features, features_sql.UPDATED_AND_RERANKED_FEATURES, data_dir
        )
        assert FeatureStore(spark, store).version == 1
    old_rows = set(initial_snapshot.read(FEATURES).collect())
    written_rows = (
        TableSet(spark, store)
        .current()
        .changes(FEATURES)
        .select(features.columns)
        .collect()
    )
    assert (
        written_rows
        and old_rows & set(features.collect())
        and not old_rows & set(written_rows)
    )


def a_refresh_keeps_the_rankings_that_were_applied(spark, setting):
    store, data_dir, update_sources, _ = setting
    updates_path = update_sources.updates_path
    ranking_files_path = update_sources.ranking_files_path
    reranked_sides = apply_ranking_files(
        spark, *get_input_paths(data_dir), ranking_files_path, store
    )
    assert_matches_sql(reranked_sides, features_sql.RERANKED_SIDES, data_dir)
    refreshed = refresh_feature_table(
        spark, *get_input_paths(data_dir), updates_path, store
    )
    assert_matches_sql(
        refreshed.drop("state"), features_sql.UPDATED_AND_RERANKED_FEATURES, data_dir
    )
    assert {
        row.state for row in refreshed.join(reranked_sides, "match_id").collect()
    } == {"updated"}


def a_file_name_that_is_used_again_adds_releases_and_corrects_listed_ones(
    spark, setting
):
    store, _, _, work_dir = setting
    retained_rows = [(MAY, "Aria", 2.5, 8), (JUNE, "Dune", 9.5, 4)]
    superseded_rows = [(JUNE, "BL", 4.5, 1)] * 2
    new_rows = [(JUNE, "BL", 7.5, 2), (date(2026, 6, 5), "Aria", 8.5, 3)]
    for rows in (
        retained_rows + superseded_rows,
        new_rows,
        retained_rows + superseded_rows,
    ):
        update_sources = UpdateSources(
            ranking_files_path=write_release_file(work_dir / "ranking.csv", rows)
        )
        features = update_feature_store(spark, store, update_sources)
    assert_matches_sql(
        features,
        features_sql.MATCH_FEATURES,
        write_data_dir_with_releases(work_dir / "rebuilt", retained_rows + new_rows),
    )
    assert {2.5, 7.5, 8.5, 9.5} <= set(
        chain(*features.select("fifa_points_local", "fifa_points_away").collect())
    )
    added_rankings = FeatureStore(spark, store).read(RANKINGS).filter("is_added")
    assert sorted(
        added_rankings.select("rank_date", "team", "total_points", "rank").collect()
    ) == sorted(retained_rows + new_rows)


def elo_rows_that_come_late_with_other_deliveries_and_again(spark, setting):
    _, data_dir, update_sources, work_dir = setting
    tables = generate_edge_case_tables()
    store = str(work_dir / "other")
    batches = [
        tables
        | {"elo_ratings": [row for row in tables["elo_ratings"] if row[0] % 3 == i]}
        for i in range(3)
    ]
    first_dir, second_dir, third_dir = (
        write_tables(work_dir / str(i), batch) for i, batch in enumerate(batches)
    )
    create_feature_store(spark, *get_input_paths(second_dir), store)
    update_feature_store(
        spark,
        store,
        replace(update_sources, elo_path=f"{third_dir}/elo_ratings.parquet"),
    )
    for _ in range(2):
        features = update_feature_store(
            spark, store, UpdateSources(elo_path=f"{first_dir}/elo_ratings.parquet")
        )
    assert_matches_sql(features, features_sql.UPDATED_AND_RERANKED_FEATURES, data_dir)
    feature_store = FeatureStore(spark, store)
    malformed_ids = {
        row[0] for row in tables["elo_ratings"] if row[1] in MALFORMED_DATES
    }
    assert sorted(
        row.rating_id for row in feature_store.read(ELO_QUARANTINE).collect()
    ) == sorted(malformed_ids)
    assert feature_store.version == 2


def a_store_remembers_its_kind_of_features_and_its_built_in_aliases(
    spark, setting, spec
):
    _, data_dir, update_sources, work_dir = setting

    def make_rating_inputs(source_dir):
        return RatingInputs(
            [f"{source_dir}/team_rankings.parquet"], f"{source_dir}/elo_ratings.parquet"
        )

    store = str(work_dir / "other")
    rebuilt_dir = write_data_dir_with_releases(
        work_dir / "rebuilt", chain(*RELEASES.values())
    )
    create_feature_store(
        spark,
        folder.get_results_path(data_dir),
        make_rating_inputs(data_dir),
        store,
        spec,
    )
    matches = apply_updates(
        folder.load_results(spark, data_dir),
        get_latest_updates(load(spark, data_dir, RESULT_UPDATES)),
    )
    rebuilt = build_features(matches, make_rating_inputs(rebuilt_dir).read(spark), spec)
    assert sorted(
        update_feature_store(spark, store, update_sources).collect()
    ) == sorted(rebuilt.collect())
    with pytest.raises(InputError, match="features of another kind"):
        create_feature_store(spark, *get_input_paths(data_dir), store, STANDARD_SPEC)


def the_update_cycle_forecasts_as_any_job_does_from_the_store(spark, setting):
    store, data_dir, update_sources, work_dir = setting
    model_path = str(work_dir / "model")
    pairings_path = f"{data_dir}/pairings.parquet"
    fast_settings = BoostingSettings(2, 0.5, 2, 5)
    cycle_df = update_and_retrain(
        spark,
        store,
        update_sources,
        model_path,
        pairings_path,
        str(work_dir / "cycle"),
        settings=fast_settings,
    )
    standalone_df = answer_pairings(
        spark, model_path, store, pairings_path, str(work_dir / "plain")
    )
    common_columns = [
        name for name in standalone_df.columns if name in cycle_df.columns
    ]
    assert sorted(cycle_df.select(common_columns).collect()) == sorted(
        standalone_df.select(common_columns).collect()
    )
    assert cycle_df.filter("team_a = 'BL'").isEmpty()
    assert not cycle_df.filter("known AND diff_elo IS NULL AND p_a > 0").isEmpty()
    unknown_ids = [
        row.pair_id
        for row in cycle_df.filter(
            "NOT known AND coalesce(ranking_local, p_a) IS NULL"
        ).collect()
    ]
    assert unknown_ids and sorted(
        read_report(work_dir / "cycle" / "unknown").pair_id
    ) == sorted(unknown_ids)
    with pytest.raises(InputError, match="No training row"):
        update_and_retrain(
            spark,
            store,
            update_sources,
            model_path,
            pairings_path,
            str(work_dir),
            cutoff=date(1980, 1, 1),
        )


def aliases_are_withdrawn_and_come_back_with_other_deliveries(spark, setting):
    store, data_dir, update_sources, work_dir = setting
    tables = generate_edge_case_tables()
    new_aliases = [*tables["team_aliases"][1::2], ("Aria", "Dune", "elo")]
    new_aliases += [
        (f"unused{i}", "Aria", "ranking") for i in range(MAX_INLINE_ALIASES)
    ]
    new_aliases_dir = write_tables(
        work_dir / "other", tables | {"team_aliases": new_aliases}
    )
    for _ in range(2):
        features = update_feature_store(
            spark,
            store,
            UpdateSources(aliases_path=folder.aliases_path(new_aliases_dir)),
        )
    assert_matches_sql(features, features_sql.MATCH_FEATURES, new_aliases_dir)
    snapshot = TableSet(spark, store).current()
    assert (
        snapshot.number == 1
        and 0 < snapshot.changes(FEATURES).count() < features.count()
    )
    features = update_feature_store(
        spark,
        store,
        replace(update_sources, aliases_path=folder.aliases_path(data_dir)),
    )
    assert_matches_sql(features, features_sql.UPDATED_AND_RERANKED_FEATURES, data_dir)


def an_audit_names_each_kind_of_damage_and_repairs_it(spark, setting):
    store, data_dir, update_sources, work_dir = setting
    features = update_feature_store(spark, store, update_sources)
    tables = TableSet(spark, store)
    missing_id, duplicate_id, stale_id = sorted(
        row.match_id for row in features.collect()
    )[:3]

    def filter_match(match_id):
        return features.filter(col("match_id") == match_id)

    # Deliberately corrupted rows.
    bad_rows_df = (
        filter_match(stale_id)
        .withColumn("diff_elo", lit(0.125))
        .union(filter_match(missing_id).withColumn("match_id", lit(-7)))
    )
    corrupted_df = (
        features.filter(~col("match_id").isin(missing_id, stale_id))
        .union(filter_match(duplicate_id))
        .union(bad_rows_df)
    )
    tables.commit(tables.current(), {FEATURES: NewTable(corrupted_df, ["match_id"])})
    expected = {
        missing_id: "missing",
        duplicate_id: "repeated",
        stale_id: "stale",
        -7: "surplus",
    }
    for repair, problems, version in [
        (False, expected, 2),
        (True, expected, 3),
        (True, {}, 3),
    ]:
        assert (
            dict(
                audit_feature_store(
                    spark, store, str(work_dir / "audit"), repair
                ).collect()
            )
            == problems
        )
        assert tables.current().number == version
    assert_matches_sql(
        FeatureStore(spark, store).read(),
        features_sql.UPDATED_AND_RERANKED_FEATURES,
        data_dir,
    )


def other_features_and_the_rating_stream_take_the_updated_ratings(spark, setting):
    store, data_dir, update_sources, work_dir = setting
    features = update_feature_store(
        spark, store, replace(update_sources, updates_path=None)
    )
    ratings = RatingInputs([store], store)
    rebuilt_dir = write_data_dir_with_releases(
        work_dir / "rebuilt", chain(*RELEASES.values())
    )
    leak_free_df = build_feature_table(
        spark, store, ratings, str(work_dir / "leak-free"), spec=LEAK_FREE_SPEC
    )
    assert_matches_sql(leak_free_df, features_sql.LEAK_FREE_FEATURES, rebuilt_dir)
    read_results(spark, store).write.parquet(str(work_dir / "feed"))
    rated_df = rate_matches(
        spark, Feed(str(work_dir / "feed")), ratings, str(work_dir / "rated")
    ).finish()
    assert sorted(rated_df.collect()) == sorted(
        features.select(rated_df.columns).collect()
    )
    with pytest.raises(InputError, match="not from another store"):
        create_feature_store(spark, store, ratings, str(work_dir / "other"))


def what_is_missing_is_named(spark, setting):
    store, _, update_sources, work_dir = setting
    with pytest.raises(InputError, match="No feature store found"):
        update_feature_store(spark, str(work_dir / "absent"), update_sources)
    with pytest.raises(
        InputError, match="Name result updates, ranking files or Elo rows"
    ):
        UpdateSources()
    with pytest.raises(InputError, match="ranking_lines not found"):
        update_feature_store(
            spark,
            store,
            UpdateSources(update_sources.updates_path, str(work_dir / "absent.csv")),
        )
    with pytest.raises(InputError, match="No stored table pairings"):
        read_table(spark, store, PAIRINGS)
    assert (
        FeatureStore(spark, store).version == 0
        and FeatureStore(spark, store).read(RESULTS).count() == 400
    )


SCENARIOS = [
    (deliveries_in_pieces_with_the_newest_first, ()),
    (a_stop_leaves_the_old_store_a_rerun_completes_and_a_repeat_writes_nothing, ()),
    (a_refresh_keeps_the_rankings_that_were_applied, ()),
    (a_file_name_that_is_used_again_adds_releases_and_corrects_listed_ones, ()),
    (elo_rows_that_come_late_with_other_deliveries_and_again, ()),
    (the_update_cycle_forecasts_as_any_job_does_from_the_store, ()),
    (aliases_are_withdrawn_and_come_back_with_other_deliveries, ()),
    (an_audit_names_each_kind_of_damage_and_repairs_it, ()),
    (other_features_and_the_rating_stream_take_the_updated_ratings, ()),
    (what_is_missing_is_named, ()),
    (
        a_store_remembers_its_kind_of_features_and_its_built_in_aliases,
        (LEAK_FREE_SPEC,),
    ),
    (
        a_store_remembers_its_kind_of_features_and_its_built_in_aliases,
        (FeatureSpec(30, era_start=date(2010, 6, 4)),),
    ),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run each selected scenario on its own copy of the store, concurrently because they mostly wait on Spark."""
    lines = [
        (name, line_no, line)
        for name, rows in RELEASES.items()
        for line_no, line in enumerate(to_csv_lines(rows), 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        generate_edge_case_tables() | {"ranking_lines": lines},
    )
    update_sources = UpdateSources(
        f"{data_dir}/result_updates.parquet", f"{data_dir}/ranking_lines.parquet"
    )
    create_feature_store(spark, *get_input_paths(data_dir), f"{data_dir}/store")

    def make_context():
        work_dir = tmp_path_factory.mktemp("scenario")
        return ScenarioContext(
            str(shutil.copytree(f"{data_dir}/store", work_dir / "store")),
            data_dir,
            update_sources,
            work_dir,
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        cases = ((case["scenario"], case["options"]) for case in selected)
        yield {
            (scenario, options): pool.submit(scenario, spark, make_context(), *options)
            for scenario, options in cases
        }


@pytest.mark.parametrize(("scenario", "options"), SCENARIOS)
def test_scenario(outcomes, scenario, options):
    outcomes[scenario, options].result()
