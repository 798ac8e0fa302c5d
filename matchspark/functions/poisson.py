"""Outcome probabilities for two independent Poisson scores, without simulation or a cap on goals.

The goal difference D follows the Skellam distribution, whose characteristic function is
``exp(s (cos t - 1) + i d sin t)`` for the sum ``s`` and difference ``d`` of the two means. Inverting
it gives P(D = 0) and P(D > 0) - P(D < 0) as integrals over t. For an integer-valued variable the
midpoint rule is exact up to the probability mass more than ``2 pi / step`` from 0 (Davies, "Numerical
inversion of a characteristic function", 1973), so a fixed number of nodes works for means of any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_QUADRATURE_NODES = 40

# Beyond this many standard deviations, the tail probability is negligible at double precision.
_INTEGRATION_LIMIT = 10.0


def poisson_probabilities(
    lambda_local: Column | str, lambda_away: Column | str
) -> Column:
    """Return a struct of ``p_draw``, ``p_local`` and ``p_away``. Expected goals must be finite and positive."""
    return pandas_udf(
        _compute_outcome_probabilities, "p_draw double, p_local double, p_away double"
    )(lambda_local, lambda_away)


def _compute_outcome_probabilities(
    lambda_local: pd.Series, lambda_away: pd.Series
) -> pd.DataFrame:
    local = lambda_local.to_numpy()
    away = lambda_away.to_numpy()
    stddev = np.hypot(np.sqrt(local), np.sqrt(away))
    mean_diff = local - away
    # The integrand is negligible once 2 * stddev * sin(t / 2) exceeds _INTEGRATION_LIMIT.
    step = (
        2
        * np.arcsin(np.minimum(1.0, _INTEGRATION_LIMIT / (2 * stddev)))
        / _QUADRATURE_NODES
    )
    p_draw = np.zeros_like(stddev)
    p_win_diff = np.zeros_like(stddev)
    for node in range(_QUADRATURE_NODES):
        half_sin = np.sin((node + 0.5) * step / 2)
        half_cos = np.sqrt((1 - half_sin) * (1 + half_sin))
        weight = step / np.pi * np.exp(-2 * (stddev * half_sin) ** 2)
        phase = mean_diff * (2 * half_sin * half_cos)
        p_draw += weight * np.cos(phase)
        p_win_diff += weight * np.sin(phase) * half_cos / half_sin
    is_one_sided = np.abs(mean_diff) > _INTEGRATION_LIMIT * stddev
    p_draw = np.where(is_one_sided, 0.0, p_draw)
    p_win_diff = np.where(is_one_sided, np.sign(mean_diff), p_win_diff)
    return pd.DataFrame(
        {
            "p_draw": p_draw,
            "p_local": (1 - p_draw + p_win_diff) / 2,
            "p_away": (1 - p_draw - p_win_diff) / 2,
        }
    ).clip(0, 1)
