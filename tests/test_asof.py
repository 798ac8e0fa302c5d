"""Tests for the as-of join, including comparison with a brute-force reference implementation."""

from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchspark.operators.asof import Direction, AsOfTable, asof_join

KEYS = st.sampled_from(["a", "a", "b", "c", None])
DAYS = st.one_of(st.integers(0, 12), st.integers(0, 12), st.none())


def day(offset):
    return None if offset is None else date(2020, 1, 1) + timedelta(offset)


def run_asof_join(spark, lookups, history, direction):
    """Return the matched value for each (key, day) lookup against a history of (key, day, value) rows."""
    lookup_rows = [(i, key, day(offset)) for i, (key, offset) in enumerate(lookups)]
    lookup_df = spark.createDataFrame(lookup_rows, "n int, key string, on date")
    history_rows = [
        (key, day(offset), i, value) for i, (key, offset, value) in enumerate(history)
    ]
    history_df = spark.createDataFrame(
        history_rows, "key string, since date, id long, value int"
    )
    joined_df = asof_join(
        lookup_df,
        AsOfTable(history_df, ["key"], "since", "id"),
        on="on",
        direction=direction,
    )
    return [row.value for row in sorted(joined_df.collect())]


def reference_asof_lookup(key, as_of, history, direction):
    entries = [
        (since, value)
        for entry_key, since, value in history
        if None not in (key, as_of, since) and entry_key == key
    ]
    earlier = [
        entry
        for entry in entries
        if entry[0] < as_of + (direction is not Direction.BEFORE)
    ]
    backward_match = max(reversed(earlier), key=lambda entry: entry[0], default=None)
    forward_match = min(
        (entry for entry in entries if entry[0] >= as_of),
        key=lambda entry: entry[0],
        default=None,
    )
    candidates = {
        Direction.NEAREST: [backward_match, forward_match],
        Direction.FORWARD: [forward_match],
    }.get(direction, [backward_match])
    return min(
        filter(None, candidates),
        key=lambda entry: abs(entry[0] - as_of),
        default=(None, None),
    )[1]


@pytest.mark.parametrize(
    ("direction", "expected"),
    [
        (Direction.NEAREST, [1, 2, 2, 2, 3, 4, 4]),
        (Direction.BACKWARD, [None, 2, 2, 2, 2, 4, 4]),
        (Direction.BEFORE, [None, None, 2, 2, 2, 2, 4]),
        (Direction.FORWARD, [1, 1, 3, 3, 3, 3, None]),
    ],
)
def test_breaks_ties_between_days_and_within_a_day(spark, direction, expected):
    history = [("a", 10, 1), ("a", 10, 2), ("a", 20, 3), ("a", 20, 4)]
    assert (
        run_asof_join(
            spark,
            [("a", offset) for offset in (5, 10, 12, 15, 18, 20, 25)],
            history,
            direction,
        )
        == expected
    )


def test_null_value_is_not_filled_from_another_row(spark):
    assert run_asof_join(
        spark, [("a", 5)], [("a", 1, 7), ("a", 4, 8), ("a", 4, None)], Direction.NEAREST
    ) == [None]


@settings(
    max_examples=16,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    lookups=st.lists(st.tuples(KEYS, DAYS), min_size=20, max_size=40),
    history=st.lists(
        st.tuples(KEYS, DAYS, st.one_of(st.integers(0, 999), st.none())),
        min_size=8,
        max_size=30,
    ),
    direction=st.sampled_from(Direction),
)
def test_matches_reference_on_random_histories(spark, lookups, history, direction):
    assert run_asof_join(spark, lookups, history, direction) == [
        reference_asof_lookup(key, as_of, history, direction) for key, as_of in lookups
    ]
