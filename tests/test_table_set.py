"""Tests for atomic multi-table commits and indexed key lookups."""

import pytest
from pyspark.sql.functions import input_file_name, lit, raise_error

from matchspark.errors import InputError
from matchspark.sources import key_index
from matchspark.sources.lasting_copy import load_or_build_cache
from matchspark.sources.table_set import Change, NewTable, TableSet
from tests.scans import rows_scanned


def make_range_df(spark, start, end, value=0):
    return spark.range(start, end, numPartitions=1).withColumn(
        "value", lit(value).cast("long")
    )


def collect_tables(version):
    return {name: sorted(version.read(name).collect()) for name in version.tables}


@pytest.fixture
def tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.commit(
        tables.current(),
        {
            name: NewTable(make_range_df(spark, 0, 2), ["id"])
            for name in ("left", "right")
        },
    )
    return tables


def test_commit_is_atomic_across_tables(spark, tables, tmp_path):
    before = tables.current()
    with pytest.raises(Exception, match="lost"):
        failing_df = make_range_df(spark, 1, 3, raise_error("lost"))
        earlier_writer = TableSet(spark, str(tmp_path))
        earlier_writer.commit(
            before,
            {
                "left": Change(make_range_df(spark, 1, 3, 5)),
                "right": Change(failing_df),
            },
        )
    assert tables.current() == before and tables.superseded_paths() == []
    tables.commit(
        before,
        {
            "left": Change(
                make_range_df(spark, 1, 3, 7), deleted_keys=make_range_df(spark, 0, 1)
            )
        },
    )
    assert collect_tables(tables.current()) == {
        "left": [(1, 7), (2, 7)],
        "right": [(0, 0), (1, 0)],
    }
    assert collect_tables(before) == dict.fromkeys(["left", "right"], [(0, 0), (1, 0)])
    assert len(tables.superseded_paths()) == 2


def test_commit_from_stale_version_is_rejected(spark, tables, tmp_path):
    base_version = tables.current()
    TableSet(spark, str(tmp_path)).commit(
        base_version, {"left": Change(make_range_df(spark, 0, 1, 1))}
    )
    with pytest.raises(InputError, match="Another job has changed"):
        tables.commit(base_version, {"left": Change(make_range_df(spark, 0, 1, 2))})
    assert collect_tables(tables.current())["left"] == [(0, 1), (1, 0)]


def test_changes_are_cast_to_table_schema_or_rejected(spark, tables):
    tables.commit(
        tables.current(), {"left": Change(spark.sql("SELECT '8' AS value, 1 AS id"))}
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        tables.commit(
            tables.current(),
            {"left": Change(spark.sql("SELECT 'many' AS value, 1 AS id"))},
        )
    assert collect_tables(tables.current())["left"] == [(0, 0), (1, 8)]


def test_changes_over_broadcast_limit_are_compacted_immediately(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("matchspark.sources.table_set.BROADCAST_LIMIT_BYTES", 100)
    before = tables.current()
    after = tables.commit(before, {"left": Change(make_range_df(spark, 1, 3, 7))})
    assert after.changes("left") is None and collect_tables(after)["left"] == [
        (0, 0),
        (1, 7),
        (2, 7),
    ]
    assert collect_tables(before)["left"] == [(0, 0), (1, 0)]


def test_small_changes_do_not_rewrite_a_large_table(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), max_change_sets=2)
    initial = version = tables.commit(
        tables.current(),
        {"rows": NewTable(make_range_df(spark, 0, 50_000), ["id"], "id")},
    )
    for step in range(1, 5):
        change = Change(
            make_range_df(spark, step, 6, step),
            deleted_keys=make_range_df(spark, step - 1, step),
        )
        version = tables.commit(version, {"rows": change})
    assert (
        version.tables["rows"].snapshot == initial.tables["rows"].snapshot
        and len(version.tables["rows"].changes) == 1
    )
    assert sorted(version.rows_of("rows", spark.range(7)).collect()) == [
        (4, 4),
        (5, 4),
        (6, 0),
    ]
    assert (
        version.read("rows").count() == 50_000 - 4
        and len(list(tmp_path.glob("_manifests/*.json"))) == 2
    )


def test_indexed_lookup_scans_one_page_per_key_without_shuffle(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(key_index, "FOLDER_ROWS", 250_000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = TableSet(spark, str(tmp_path))
    squares_df = spark.range(3_000_000).selectExpr("id", "id * id AS square")
    version = tables.commit(
        tables.current(), {"squares": NewTable(squares_df, index="id")}
    )
    lookup_keys = range(-6000, 2_994_000, 6000)
    result_df = version.rows_of(
        "squares", spark.range(lookup_keys.start, lookup_keys.stop, lookup_keys.step)
    )
    assert (
        rows_scanned(result_df, "snapshot")
        <= 1.05 * len(lookup_keys) * key_index.PAGE_ROWS
        < 300_000
    )
    assert sorted(result_df.collect()) == [
        (key, key * key) for key in lookup_keys if key >= 0
    ]
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows_scanned(version.rows_of("squares", spark.range(0)), "snapshot") == 0
    monkeypatch.setattr(key_index, "MAX_SOUGHT_KEYS", 1)
    partition_pruned_df = version.rows_of("squares", spark.range(7, 9))
    assert rows_scanned(partition_pruned_df, "snapshot") < 520_000 and sorted(
        partition_pruned_df.collect()
    ) == [(7, 49), (8, 64)]


def test_skewed_key_is_split_across_files_and_lookup_returns_all_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "FOLDER_ROWS", 2000)
    skewed_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS team", "id"
    )
    tables = TableSet(spark, str(tmp_path))
    version = tables.commit(
        tables.current(), {"rows": NewTable(skewed_df, index="team")}
    )
    assert (
        version.rows_of("rows", skewed_df.limit(3)).count() == 10_001
        and version.read("rows").count() == 30_000
    )
    assert (
        version.read("rows")
        .filter("team = 'hot'")
        .select(input_file_name())
        .distinct()
        .count()
        >= 4
    )


def test_cache_is_rebuilt_only_when_source_changes(spark, tmp_path):
    source_path = str(tmp_path / "source")

    def load_cache():
        return load_or_build_cache(
            spark,
            f"{tmp_path}/copy",
            [source_path],
            lambda: {"a": NewTable(spark.read.parquet(source_path))},
        )

    spark.range(2).write.parquet(source_path)
    assert load_cache().folders() == load_cache().folders()
    spark.range(3).write.parquet(source_path, mode="append")
    assert (load_cache().number, load_cache().read("a").count()) == (1, 5)
