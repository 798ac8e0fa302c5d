"""Tests for row-level column functions, using hand-picked values."""

import math
import sys
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from matchspark.functions.dates import detect_date_format, parse_mixed_date, utc_month
from matchspark.functions.outcomes import WeightRule, match_outcome, tournament_weight
from matchspark.functions.poisson import poisson_probabilities
from matchspark.functions.probabilities import (
    draw_margin_outcome,
    most_likely_outcome,
    log_loss,
    rounded_goals_outcome,
    sampled_outcome,
)
from matchspark.functions.text import (
    normalize_name_words,
    remove_whitespace,
    trim_whitespace,
)

PROBABILITY_SCHEMA = "p_draw double, p_local double, p_away double"
LAMBDA_SCHEMA = "lambda_local double, lambda_away double"


def evaluate(spark, expression, rows, schema="x string"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for value, in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_remove_whitespace_matches_python_isspace(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    [remaining_chars] = evaluate(spark, remove_whitespace("x"), [all_chars])
    assert set(all_chars) - set(remaining_chars) == {
        char for char in all_chars if char.isspace()
    }


def test_trim_preserves_inner_whitespace(spark):
    assert evaluate(spark, trim_whitespace("x"), ["\xa0 a b\t\n", "", None]) == [
        "a b",
        "",
        None,
    ]


def test_name_normalization_ignores_case_accents_and_invisible_characters(spark):
    names = [
        "Île d'Or",
        "I\N{COMBINING CIRCUMFLEX ACCENT}LE\xa0D'O\N{ZERO WIDTH SPACE}R",
    ]
    assert evaluate(spark, normalize_name_words("x"), names) == [["ile", "d", "or"]] * 2


def test_mixed_date_parsing_prefers_month_first(spark):
    parsed = parse_mixed_date(col("x"))
    cases = {
        "1872-11-30": (date(1872, 11, 30), "iso"),
        "3/4/2001": (date(2001, 3, 4), "month_first"),
        "13/4/2001": (date(2001, 4, 13), "day_first"),
        "2/29/2001": (None, "unreadable"),
        "2001-3-4": (None, "unreadable"),
        "2001-03-04\n": (None, "unreadable"),
    }
    assert evaluate(
        spark, struct(parsed, detect_date_format(col("x"), parsed)), cases
    ) == list(cases.values())


def test_utc_month_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2026, 5, 31, 23, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, utc_month("x"), timestamps, "x timestamp") == [
        date(2026, 5, 1),
        date(1969, 12, 1),
    ]


def test_outcome_labels(spark):
    scores = [(2, 1), (0, 3), (1, 1), (None, None), (4, None)]
    assert evaluate(
        spark, match_outcome(), scores, "home_score int, away_score int"
    ) == [1, 2, 0, 0, 0]


def test_tournament_weights(spark):
    weights = {
        "FIFA World Cup": 4,
        "FIFA World Cup qualification": 2,
        "UEFA Euro": 3,
        "UEFA Euro qualification": 1.5,
        "Copa América qualification": 3,
        "UEFA Nations League": 1.5,
        "confederations cup": 2,
        "Friendly": 1,
        None: 1.5,
    }
    assert evaluate(spark, tournament_weight(remove_whitespace("x")), weights) == list(
        weights.values()
    )
    assert evaluate(
        spark,
        tournament_weight(col("x"), [WeightRule(9.0, "Cup")], 0.0),
        ["Cup", "Shield"],
    ) == [9, 0]


def test_decision_rules(spark):
    probabilities = [
        (0.26, 0.44, 0.30),
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (0.1, 0.2, 0.7),
    ]
    assert evaluate(
        spark, most_likely_outcome(), probabilities, PROBABILITY_SCHEMA
    ) == [1, 0, 1, 2]
    assert evaluate(
        spark, draw_margin_outcome(0.15), probabilities, PROBABILITY_SCHEMA
    ) == [0, 1, 0, 2]
    assert evaluate(
        spark, draw_margin_outcome(0.12), probabilities, PROBABILITY_SCHEMA
    ) == [1, 1, 0, 2]
    assert evaluate(
        spark,
        rounded_goals_outcome(),
        [(1.5, 2.5), (0.5, 0.4), (1.6, 1.4)],
        LAMBDA_SCHEMA,
    ) == [0, 0, 1]


def test_log_loss_is_finite_for_zero_probability(spark):
    losses = evaluate(
        spark, log_loss(lit(0)), [(0.0, 0.5, 0.5), (0.5, 0.5, 0.0)], PROBABILITY_SCHEMA
    )
    assert losses == pytest.approx([52 * math.log(2), math.log(2)])


def reference_outcome_probabilities(home_mean, away_mean):
    goals = np.arange(int(1.5 * max(home_mean, away_mean)) + 100)
    log_factorials = np.array([math.lgamma(count + 1) for count in goals])
    home_pmf, away_pmf = (
        np.exp(goals * math.log(mean) - mean - log_factorials)
        for mean in (home_mean, away_mean)
    )
    return (
        home_pmf @ away_pmf,
        home_pmf[1:] @ away_pmf.cumsum()[:-1],
        away_pmf[1:] @ home_pmf.cumsum()[:-1],
    )


def test_poisson_probabilities_match_sum_over_all_scorelines(spark):
    means = [
        1e-300,
        1e-9,
        0.01,
        0.4,
        1.0,
        2.7,
        12.0,
        13.0,
        24.9,
        40.0,
        99.0,
        130.0,
        800.0,
        1150.0,
        20_000.0,
        20_100.0,
    ]
    pairs = [(home, away) for home in means for away in means]
    actual = evaluate(
        spark,
        poisson_probabilities("lambda_local", "lambda_away"),
        pairs,
        LAMBDA_SCHEMA,
    )
    np.testing.assert_allclose(
        actual,
        [reference_outcome_probabilities(*pair) for pair in pairs],
        atol=1e-10,
        rtol=0,
    )


def test_poisson_probabilities_handle_extreme_means(spark):
    pairs = [(1e308, 1e308), (1e308, 1.0), (5e-324, 1e12)]
    actual = evaluate(
        spark,
        poisson_probabilities("lambda_local", "lambda_away"),
        pairs,
        LAMBDA_SCHEMA,
    )
    np.testing.assert_allclose(
        actual, [(0, 0.5, 0.5), (0, 1, 0), (0, 0, 1)], atol=1e-12
    )


@pytest.mark.parametrize("chances", [(0.2, 0.5, 0.3), (0.0, 0.7, 0.3), (0.6, 0.4, 0.0)])
def test_sampled_outcomes_follow_probabilities_regardless_of_partitioning(
    spark, chances
):
    def sample(num_partitions, seed):
        df = spark.range(0, 30_000, 1, num_partitions).withColumns(
            {
                name: lit(probability)
                for name, probability in zip(("p_draw", "p_local", "p_away"), chances)
            }
        )
        return df.select(sampled_outcome(["id"], seed)).toArrow()[0].to_numpy()

    samples = sample(1, 45)
    expected_counts = 30_000 * np.array(chances)
    assert np.all(
        np.abs(np.bincount(samples, minlength=3) - expected_counts)
        <= 4 * np.sqrt(expected_counts)
    )
    assert np.array_equal(samples, sample(5, 45))
    assert not np.array_equal(samples, sample(1, 46))
