"""Column expressions for validating, scoring and classifying forecasts.

A forecast has the outcome probabilities ``p_draw``, ``p_local`` and ``p_away``, the expected goals
``lambda_local`` and ``lambda_away``, or both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from matchspark.conventions import AWAY_WIN, DRAW, HOME_WIN, PROBABILITY_COLUMNS, SEED
from matchspark.functions.numbers import is_finite
from matchspark.functions.outcomes import select_by_outcome, outcome_from_scores

# Thresholds for predicting a draw: the two win probabilities must differ by less than the margin.
DRAW_MARGIN = 0.15
NARROW_DRAW_MARGIN = 0.12

_EPSILON = 2.0**-52
_MANTISSA_BITS = 53


def _probability_columns() -> list[Column]:
    return [col(name) for name in PROBABILITY_COLUMNS]


def has_valid_probabilities() -> Column:
    """Return whether all three probabilities are in [0, 1], which excludes null and NaN."""
    draw_valid, local_valid, away_valid = (
        p.between(0, 1) for p in _probability_columns()
    )
    return draw_valid & local_valid & away_valid


def has_valid_expected_goals() -> Column:
    """Return whether both sides' expected goals are finite and positive."""
    lambda_local = col("lambda_local")
    lambda_away = col("lambda_away")
    return (
        (lambda_local > 0)
        & (lambda_away > 0)
        & is_finite(lambda_local)
        & is_finite(lambda_away)
    )


def probability_sum() -> Column:
    """Return the sum of the three probabilities, which may not be exactly 1 in published forecasts."""
    p_draw, p_local, p_away = _probability_columns()
    return p_draw + p_local + p_away


def probability_of(outcome: Column) -> Column:
    """Return the predicted probability of an outcome class."""
    return select_by_outcome(outcome, *_probability_columns())


def log_loss(actual: Column, probabilities: Sequence[Column] | None = None) -> Column:
    """Return the negative log probability of the actual outcome, clipped to keep the loss finite."""
    p_actual = select_by_outcome(actual, *(probabilities or _probability_columns()))
    return -log(least(greatest(p_actual, lit(_EPSILON)), lit(1 - _EPSILON)))


def most_likely_outcome() -> Column:
    """Return the most probable class, breaking ties by the lowest class code."""
    p_draw, p_local, p_away = _probability_columns()
    return (
        when((p_draw >= p_local) & (p_draw >= p_away), DRAW)
        .when(p_local >= p_away, HOME_WIN)
        .otherwise(AWAY_WIN)
    )


def favourite_outcome() -> Column:
    """Return the more probable of a home win and an away win. Ties resolve to the away win."""
    return when(col("p_local") > col("p_away"), HOME_WIN).otherwise(AWAY_WIN)


def is_close_match(margin: float) -> Column:
    """Return whether the two win probabilities differ by less than ``margin``."""
    return F.abs(col("p_local") - col("p_away")) < margin


def draw_margin_outcome(margin: float = DRAW_MARGIN) -> Column:
    """Predict a draw for close matches, and a win for the favourite otherwise.

    A draw is rarely the most probable class, even though a quarter of matches end in one.
    """
    return when(is_close_match(margin), DRAW).otherwise(favourite_outcome())


def rounded_goals_outcome() -> Column:
    """Predict the outcome from expected goals rounded to integers (round half to even)."""
    return outcome_from_scores(rint("lambda_local"), rint("lambda_away"))


def deterministic_uniform(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key and seed to a uniform value in [0, 1). Unlike ``rand``, it is independent of partitioning."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return hash_bits / float(2**_MANTISSA_BITS)


def sampled_outcome(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Sample an outcome class weighted by its probability, deterministically for a given key and seed."""
    p_draw, p_local, _ = _probability_columns()
    sample = deterministic_uniform(key_cols, seed) * probability_sum()
    return (
        when(sample < p_draw, DRAW)
        .when(sample < p_draw + p_local, HOME_WIN)
        .otherwise(AWAY_WIN)
    )
