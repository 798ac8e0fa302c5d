"""Tests for ordered operators on skewed data and for quantiles, against plain window functions and NumPy."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, lag, row_number

from matchspark.operators import ordered
from matchspark.operators.quantiles import (
    compute_approximate_bin_edges,
    compute_exact_bin_edges,
    compute_exact_medians,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def key_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture
def rows(spark):
    return spark.range(10_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 37) AS key",
        "xxhash64(id) AS at",
        "id % 11 AS amount",
        "nullif(id % 5, 0) AS goals",
    )


def assert_same_rows(actual, expected):
    assert (
        actual.select(expected.columns).orderBy("at").collect()
        == expected.orderBy("at").collect()
    )


def test_positions(rows):
    expected = rows.withColumn(
        "position", row_number().over(Window.orderBy("key", "at")) - 1
    )
    assert_same_rows(ordered.with_position(rows, ["key", "at"]), expected)


def test_row_numbers(rows):
    expected = rows.withColumn("n", row_number().over(key_window()))
    assert_same_rows(ordered.with_row_number(rows, ["key"], ["at"], "n"), expected)


def test_lag_columns(rows):
    expected = rows.withColumns(
        {
            "prev_goals": lag("goals").over(key_window()),
            "n": row_number().over(key_window()),
        }
    )
    assert_same_rows(
        ordered.with_lag_columns(rows, ["key"], ["at"], ["goals"], number="n"), expected
    )


def test_running_totals(rows):
    partition_window = Window.partitionBy("key")
    running_total = F.sum("amount").over(partition_window.orderBy(desc("at")))
    expected = rows.withColumns(
        {
            "running_amount": running_total,
            "total_amount": F.sum("amount").over(partition_window),
        }
    )
    assert_same_rows(
        ordered.with_running_totals(rows, ["key"], [desc("at")], ["amount"]), expected
    )


@pytest.mark.parametrize("length", [1, 30])
def test_rolling_means(rows, length):
    expected = rows.withColumn(
        "mean", avg("goals").over(Window.orderBy("at").rowsBetween(1 - length, 0))
    )
    indexed_df = ordered.with_position(rows, ["at"])
    assert_same_rows(
        ordered.with_rolling_means(indexed_df, {"mean": "goals"}, length), expected
    )


def test_exact_medians(spark):
    df = spark.range(1000).selectExpr(
        "id * id AS even",
        "nullif(id, 999) * -2 AS odd",
        "IF(id < 700, 3, id) AS tied",
        "CAST(NULL AS INT) AS empty",
    )
    assert compute_exact_medians(df, df.columns) == {
        "even": (499**2 + 500**2) / 2,
        "odd": -998.0,
        "tied": 3.0,
    }


def test_exact_bin_edges(spark):
    df = spark.range(1, 1001).selectExpr(
        "id AS many", "least(id, 3) AS few", "7 AS one", "int(NULL) AS empty"
    )
    assert compute_exact_bin_edges(df, df.columns, 4) == {
        "many": [250, 500, 750],
        "few": [1, 2],
        "one": [],
        "empty": [],
    }


def test_approximate_bin_edges_are_within_rank_error_bound(spark):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "exp(randn(1)) AS smooth", "floor(randn(2) * 2) * 1D AS lumpy"
    )
    values = df.toPandas()
    edges = compute_approximate_bin_edges(df, df.columns, 255).toPandas()
    for name in df.columns:
        feature_edges = edges[edges.feature == name].sort_values("k")
        sorted_values = np.sort(values[name])
        assert list(feature_edges.k) == list(range(1, 255)) and set(
            feature_edges.n
        ) == {60_000}
        assert (
            feature_edges.edge.is_monotonic_increasing
            and feature_edges.edge.isin(sorted_values).all()
        )
        assert (
            np.searchsorted(sorted_values, feature_edges.edge, "left")
            <= (feature_edges.k / 255 + 0.001) * 60_000
        ).all()
        assert (
            np.searchsorted(sorted_values, feature_edges.edge, "right")
            >= (feature_edges.k / 255 - 0.001) * 60_000
        ).all()
    assert compute_approximate_bin_edges(df.limit(0), df.columns, 255).isEmpty()
