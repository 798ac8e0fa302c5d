"""Tests for drift metrics on small synthetic samples whose distances can be verified by hand."""

from datetime import date

import pytest

from matchspark.evaluation.drift import compute_drift_by_year

VALUES_BY_YEAR = {
    2024: [1.0, 2.0000001, 2.0, 4.0],
    2025: [-0.0, 0.5, None],
    2026: [3.0],
    2027: [None, None],
    2028: [1.0, 4.0, 4.0, 9.0],
}


def collect_drift(spark, baseline):
    rows = [
        (date(year, 6, 1), value)
        for year, values in VALUES_BY_YEAR.items()
        for value in values
    ]
    dfs = spark.createDataFrame(baseline, "double").toDF("x"), spark.createDataFrame(
        rows, "date date, x double"
    )
    return {row.year: row[2:] for row in compute_drift_by_year(*dfs, ["x"]).collect()}


@pytest.mark.usefixtures("many_partitions")
def test_drift_for_equal_disjoint_interleaved_and_missing_values(spark):
    assert collect_drift(spark, [1.0, 2.0, 1.9999999, 4.0]) == {
        2024: (4, 4, 0, 0, 0.0),
        2025: (4, 2, 1, 2, 1.0),
        2026: (4, 1, 0, 0, 0.75),
        2027: (4, 0, 2, 0, None),
        2028: (4, 4, 0, 1, 0.5),
    }


def test_empty_baseline_gives_zero_out_of_range_count_and_null_distance(spark):
    assert {
        (n_train, *rest) for n_train, _, _, *rest in collect_drift(spark, []).values()
    } == {(0, 0, None)}
