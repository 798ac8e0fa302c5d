"""Tests for readers, writers and KeyedTable. All file contents, including malformed ones, are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from matchspark.errors import InputError
from matchspark.session import run_concurrently
from matchspark.sources import files, workspace
from matchspark.sources.csv_files import read_csv, write_csv
from matchspark.sources.keyed_table import KeyedTable
from matchspark.sources.schemas import (
    LONG,
    MATCH_RESULTS,
    PAIRINGS,
    STRING,
    TEAM_RANKINGS,
    TableSchema,
)
from matchspark.sources.tables import read_and_union, read_table, write_table

HEADER = "date,home_team,away_team,home_score,away_score,tournament"


def write_text_file(path: Path, *lines: str) -> str:
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_csv_columns_are_cast_by_name_and_ids_follow_file_order(spark, tmp_path):
    path = write_text_file(
        tmp_path / "results.csv",
        "tournament, date ,away_team,home_team,away_score,home_score,kick.off",
        'Cup,2020-01-02,"Bolt, The",Aria,1,2.0,noon',
        "NA,13/4/2001,Dune,,NA,,",
    )
    first, second = read_table(spark, path, MATCH_RESULTS).orderBy("match_id").collect()
    assert first[1:] == ("Cup", date(2020, 1, 2), "Bolt, The", "Aria", 1, 2, "noon")
    assert second[1:] == (None, date(2001, 4, 13), "Dune", None, None, None, None)


def test_csv_cast_error_reports_column_and_value(spark, tmp_path):
    path = write_text_file(
        tmp_path / "results.csv", HEADER, "2020-01-02,Aria,Dune,w/o,1,Cup"
    )
    with pytest.raises(
        PySparkException, match="match_results.home_score is not of type int: w/o"
    ):
        read_table(spark, path, MATCH_RESULTS).collect()


def test_missing_input_or_schema_mismatch_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="pairings not found at"):
        read_table(spark, str(tmp_path / "absent"), PAIRINGS)
    with pytest.raises(InputError, match="lacks required columns: team_b"):
        read_table(
            spark,
            write_text_file(tmp_path / "pairings.csv", "team_a", "Aria"),
            PAIRINGS,
        )
    spark.sql("SELECT 1 AS pair_id, 'Aria' AS team_a, 7 AS team_b").write.parquet(
        str(tmp_path / "typed")
    )
    with pytest.raises(InputError, match="column team_b is int, but must be string"):
        read_table(spark, str(tmp_path / "typed"), PAIRINGS)


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark, tmp_path):
    old_path = write_text_file(
        tmp_path / "z.csv",
        "rank,country_full,total_points,rank_date",
        *["3,Aria,10.5,2020-01-02"] * 2,
    )
    new_path = write_text_file(
        tmp_path / "a.csv",
        "rank_date,zone,country_full,rank",
        "2020-01-02,north,Aria,4",
    )
    union_df = read_and_union(spark, [old_path, new_path], TEAM_RANKINGS).orderBy(
        "ranking_id"
    )
    expected = [(1, 3, 10.5, None), (1, 3, 10.5, None), (2, 4, None, "north")]
    assert (
        union_df.select("file_no", "rank", "total_points", "zone").collect() == expected
    )


def test_csv_round_trip_preserves_arbitrary_text_after_overwrite(spark, tmp_path):
    tokens = [
        "",
        " ",
        "\t",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "é",
        "NA",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = [
        None,
        "x" * 100_000,
        "\uffff",
        *(a + b + c for a in tokens for b in tokens for c in tokens),
    ]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    schema = TableSchema(
        "notes", {"first": STRING, "id": LONG, "last": STRING}, missing_markers=()
    )
    for _ in range(2):
        write_csv(spark.createDataFrame(rows, schema.struct), str(tmp_path))
    assert read_csv(spark, str(tmp_path), schema).orderBy("id").collect() == rows
    default_markers_df = read_csv(
        spark, str(tmp_path), TableSchema("notes", schema.columns)
    ).orderBy("id")
    assert [row.last for row in default_markers_df.collect()] == [
        None if text in ("", "NA") else text for text in texts
    ]


def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_text_file(tmp_path / "notes.txt", "not an output")
    for write in (write_csv, write_table):
        for path in (notes_path, str(tmp_path)):
            with pytest.raises(InputError, match="is not the output of an earlier run"):
                write(spark.range(3), path)
    assert Path(notes_path).read_text() == "not an output\n"


def test_scratch_paths_use_configured_shared_folder(spark):
    shared_dir = spark.conf.get(
        workspace.SHARED_FOLDER_SETTING, None
    ) or workspace.shared_folder(spark)
    first_path = workspace.new_scratch_path(spark, "step")
    second_path = workspace.new_scratch_path(spark, "step")
    assert shared_dir in first_path and first_path != second_path
    assert (
        "ExistingRDD"
        in workspace.materialize(spark.range(3))._jdf.queryExecution().toString()
    )


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_join_plan() -> str:
        return (
            spark.range(9)
            .join(workspace.create_lookup_table(spark.range(5)), "id")
            ._jdf.queryExecution()
            .toString()
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 10)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_temporary_tables_deletes_only_lookup_tables_created_in_scope(spark):
    outer_df = workspace.create_lookup_table(spark.range(5))
    with workspace.temporary_tables(spark):
        temp_paths = workspace.create_lookup_table(outer_df).inputFiles()
    assert (
        outer_df.count() == 5
        and temp_paths
        and not any(files.exists(spark, path) for path in temp_paths)
    )


def test_broadcast_size_estimate_uses_data_size_not_file_size(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 100_000)
    nested_df = spark.range(50).selectExpr(
        "map(id, array(struct(repeat('x', 2000), null))) AS notes"
    )
    assert workspace.fits_broadcast(
        nested_df.limit(40)
    ) and not workspace.fits_broadcast(nested_df)


def test_loops_and_finished_jobs_do_not_leak_scratch_tables(spark, count_work_tables):
    df = spark.range(1)
    with workspace.temporary_tables(spark):
        state = workspace.LoopState()
        for _ in range(4):
            df = state.advance(df.selectExpr("id + 1 AS id"))
        assert df.collect() == [(4,)] and count_work_tables() == 1
        run_concurrently(lambda: workspace.write_scratch_table(df))
    assert count_work_tables() == 0


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path / "table"), ["id"], max_change_sets=3)

    @staticmethod
    def rows(spark, values):
        return spark.createDataFrame(list(values.items()), "id int, value string")

    def test_compaction_preserves_upserts_and_deletes(self, spark, table, tmp_path):
        expected = {}
        for step in range(8):
            changes, deleted = {step: "new", step // 2: f"set at {step}"}, (
                {step - 1: None} if step > 2 else {}
            )
            table.upsert(
                self.rows(spark, changes), deleted_keys=self.rows(spark, deleted)
            )
            expected = {
                key: value
                for key, value in (expected | changes).items()
                if key not in deleted
            }
            assert sorted(table.read().collect()) == sorted(expected.items())
        retained_versions = [
            int(path.name.split("-")[0]) for path in (tmp_path / "table").glob("0*")
        ]
        assert sorted(retained_versions) == [3, 4, 5, 6, 6, 7]

    def test_superseded_paths_are_listed_and_not_read(self, spark, tmp_path):
        for run in range(4):
            table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=1)
            table.upsert(self.rows(spark, {run: "new"}))
        superseded = table.superseded_paths()
        assert (
            len(list(tmp_path.glob("0*"))) - len(superseded) == 3
            and table.read().count() == 4
        )
        assert not any(
            path in file for path in superseded for file in table.read().inputFiles()
        )

    def test_failed_upsert_leaves_table_unchanged(self, spark, table):
        table.upsert(self.rows(spark, {1: "old"}))
        with pytest.raises(Exception, match="lost"):
            table.upsert(
                self.rows(spark, {1: "new"}).withColumn(
                    "value", raise_error("lost").cast("string")
                )
            )
        assert table.read().collect() == [(1, "old")]
        table.upsert(self.rows(spark, {1: "new"}))
        assert table.read().collect() == [(1, "new")]

    def test_versioned_upsert_is_idempotent(self, spark, table):
        for value in ("first", "again"):
            table.upsert(self.rows(spark, {1: value}), version=4)
        assert (table.version(), table.read().collect()) == (4, [(1, "first")])

    def test_read_before_first_upsert_raises_input_error(self, table):
        with pytest.raises(InputError, match="No stored table"):
            table.read()
