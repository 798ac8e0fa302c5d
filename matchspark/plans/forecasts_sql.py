"""DuckDB reference SQL for the published forecast queries."""

from matchspark.plans.common_sql import (
    MODERN_RESULTS,
    VALID_LAMBDAS,
    VALID_PROBABILITIES,
    outcome_sql,
)

MOST_LIKELY_OUTCOME = "list_position([p_draw, p_local, p_away], greatest(p_draw, p_local, p_away))::INT - 1"


def draw_rule_sql(margin: str) -> str:
    """Return SQL that predicts a draw if the win probabilities differ by less than ``margin``, else the favourite."""
    return f"CASE WHEN abs(p_local - p_away) < ({margin})::DOUBLE THEN 0 WHEN p_local > p_away THEN 1 ELSE 2 END"


NORMALIZED_FORECASTS = f"""
SELECT DISTINCT match_id, model, p_draw / total AS p_draw, p_local / total AS p_local, p_away / total AS p_away
FROM (SELECT *, p_draw + p_local + p_away AS total FROM forecast_log WHERE {VALID_PROBABILITIES})
WHERE total > 0
"""

FORECAST_DECISIONS = f"""
SELECT DISTINCT match_id, model,
    CASE WHEN {VALID_PROBABILITIES} THEN {MOST_LIKELY_OUTCOME} END AS likeliest,
    CASE WHEN {VALID_PROBABILITIES} THEN {draw_rule_sql("0.15")} END AS margin_15,
    CASE WHEN {VALID_PROBABILITIES} THEN {draw_rule_sql("0.12")} END AS margin_12,
    CASE WHEN {VALID_LAMBDAS} THEN round_even(lambda_local, 0) END AS goals_local,
    CASE WHEN {VALID_LAMBDAS} THEN round_even(lambda_away, 0) END AS goals_away,
    CASE WHEN {VALID_LAMBDAS} THEN {outcome_sql("goals_local", "goals_away")} END AS rounded_goals
FROM forecast_log
"""

POISSON_OUTCOMES = f"""
WITH scores AS (
    SELECT *, unnest(range((2 * greatest(lambda_local, lambda_away) + 30)::BIGINT)) AS goals
    FROM (SELECT DISTINCT match_id, model, lambda_local, lambda_away FROM forecast_log WHERE {VALID_LAMBDAS})
),
chances AS (
    SELECT match_id, model,
        exp(goals * ln(lambda_local) - lambda_local - lgamma(goals + 1)) AS home,
        exp(goals * ln(lambda_away) - lambda_away - lgamma(goals + 1)) AS away,
        sum(home) OVER fewer AS home_fewer, sum(away) OVER fewer AS away_fewer
    FROM scores
    WINDOW fewer AS (PARTITION BY match_id, model ORDER BY goals ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT match_id, model, sum(home * away) AS p_draw, sum(home * away_fewer) AS p_local, sum(away * home_fewer) AS p_away
FROM chances
GROUP BY ALL
"""

FIXTURE_FORECAST_SHEET = f"""
SELECT *, 100 * pct AS expected_count
FROM (
    SELECT match_id, model, unnest([0, 1, 2]) AS outcome,
        unnest(['Draw', home_team || ' Wins', away_team || ' Wins']) AS label,
        100 * unnest([p_draw, p_local, p_away]) AS pct
    FROM ({NORMALIZED_FORECASTS}) JOIN ({MODERN_RESULTS}) USING (match_id)
    WHERE date >= DATE '2026-05-01' AND home_team IS NOT NULL AND away_team IS NOT NULL
)
"""
