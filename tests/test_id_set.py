"""Tests that IdSet filters match semi and anti joins and avoid shuffling wide rows."""

from collections import Counter

import pytest

from matchspark.sources import table_set, workspace
from matchspark.sources.id_set import IdSet
from matchspark.sources.table_set import Change, NewTable, TableSet
from tests.scans import shuffled_columns


@pytest.mark.parametrize(
    ("kind", "limit"), [("long", 10_000), ("long", 10), ("string", 10_000)]
)
def test_id_filters_match_semi_and_anti_joins(spark, monkeypatch, kind, limit):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", limit)
    id_values = [None, -(2**63), 2**63 - 1, 63, 63, 511, *range(-1100, 1100, 7)]
    ids_df, df = (
        spark.createDataFrame(zip(values), "id long").selectExpr(
            f"CAST(id AS {kind}) AS id"
        )
        for values in (id_values, [*id_values, 2**40, *range(-1200, 1200)])
    )
    id_set = IdSet(ids_df, "id")
    assert Counter(id_set.keep(df).collect()) == Counter(
        df.join(ids_df, "id", "left_semi").collect()
    )
    assert Counter(id_set.remove(df).collect()) == Counter(
        df.join(ids_df, "id", "left_anti").collect()
    )


def test_changes_above_broadcast_limit_do_not_shuffle_stored_rows(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 2000)
    monkeypatch.setattr(table_set, "_SMALL_CHANGE_BYTES", 0)
    tables = TableSet(spark, str(tmp_path))
    initial_df = spark.range(6000).selectExpr("id", "'old' AS note")
    base = tables.commit(tables.current(), {"notes": NewTable(initial_df, ["id"])})
    change = Change(
        spark.range(0, 6000, 3).selectExpr("id", "'new' AS note"),
        spark.range(1, 6000, 6),
    )
    notes_df = tables.commit(base, {"notes": change}).read("notes")
    assert "note" not in shuffled_columns(notes_df)
    assert Counter(row.note for row in notes_df.collect()) == {"old": 3000, "new": 2000}
