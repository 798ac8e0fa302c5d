"""Tests that bucketed temporary tables are not reshuffled between joins and are cleaned up afterwards."""

from matchspark.sources.workspace import Buckets, LoopState, temporary_tables
from tests.scans import shuffled_columns

ID_BUCKETS = Buckets("id", 5)


def test_join_does_not_shuffle_bucketed_table(spark, configure, count_work_tables):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    initial_tables = spark.catalog.listTables()
    with temporary_tables(spark):
        state = LoopState()
        df = state.advance_in(
            ID_BUCKETS,
            spark.range(100).selectExpr("id", "string(id) AS text", "1 AS `a.b`"),
        )
        for step in (2, 3):
            remaining_df = df.join(spark.range(0, 100, step), "id", "left_anti")
            assert (
                shuffled_columns(remaining_df)
                == shuffled_columns(remaining_df.repartition(ID_BUCKETS.number, "id"))
                == {"id"}
            )
            df = state.advance_in(ID_BUCKETS, remaining_df)
        assert sorted(df.collect()) == [
            (i, str(i), 1) for i in range(100) if i % 2 and i % 3
        ]
        assert len(df.inputFiles()) == ID_BUCKETS.number and count_work_tables() == 1
        assert spark.catalog.listTables() == initial_tables
    assert count_work_tables() == 0


def test_bucketing_handles_null_keys_and_empty_input(spark):
    df = spark.createDataFrame([(None, "a")] * 2, "id long, text string")
    assert LoopState().advance_in(ID_BUCKETS, df).collect() == [(None, "a")] * 2
    empty_df = LoopState().advance_in(ID_BUCKETS, df.limit(0))
    assert empty_df.isEmpty() and empty_df.dtypes == df.dtypes
