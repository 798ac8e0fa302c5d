"""DuckDB reference SQL for the report queries."""

from matchspark.plans.common_sql import (
    MODERN_RESULTS,
    IS_PLAYED,
    RESOLVED_PAIRINGS,
    appearances_sql,
    clean_text_sql,
    outcome_sql,
)
from matchspark.plans.features_sql import MATCH_FORM

_MODERN_APPEARANCES = f"WITH modern AS ({MODERN_RESULTS}) {appearances_sql('modern')}"

TEAM_GOAL_TOTALS = f"""
SELECT team,
    count(*) FILTER (side = 0) AS home_matches,
    coalesce(sum(goals_for) FILTER (side = 0), 0)::BIGINT AS home_goals_for,
    coalesce(sum(goals_against) FILTER (side = 0), 0)::BIGINT AS home_goals_against,
    count(*) FILTER (side = 1) AS away_matches,
    coalesce(sum(goals_for) FILTER (side = 1), 0)::BIGINT AS away_goals_for,
    coalesce(sum(goals_against) FILTER (side = 1), 0)::BIGINT AS away_goals_against,
    home_matches + away_matches AS total_matches,
    home_goals_for + away_goals_for AS goals_for,
    home_goals_against + away_goals_against AS goals_against
FROM ({_MODERN_APPEARANCES})
GROUP BY team
"""

TEAM_SCORING_REPORT = f"""
SELECT team, total_matches, goals_for, goals_against,
    goals_for / total_matches AS goals_per_match, goals_against / total_matches AS goals_against_per_match,
    avg(goals_per_match) OVER () AS baseline_for, avg(goals_against_per_match) OVER () AS baseline_against,
    max(goals_per_match) OVER () AS best_rate
FROM ({TEAM_GOAL_TOTALS})
WHERE total_matches > 300
"""

TOP_ATTACK_AND_DEFENCE = f"""
WITH rates AS ({TEAM_SCORING_REPORT})
SELECT * FROM (
    SELECT 'attack' AS category, row_number() OVER (ORDER BY goals_per_match DESC, team)::INT AS position,
        team, total_matches, goals_per_match AS rate, baseline_for AS baseline
    FROM rates
    UNION ALL
    SELECT 'defence', row_number() OVER (ORDER BY goals_against_per_match, team)::INT,
        team, total_matches, goals_against_per_match, baseline_against
    FROM rates
)
WHERE position <= 15
"""

WORLD_CUP_EDITIONS = f"""
SELECT year(date)::INT AS year, count(*) AS n_matches, count(*) FILTER ({IS_PLAYED}) AS played,
    avg(home_score + away_score) AS avg_total_goals, avg(abs(home_score - away_score)) AS avg_margin
FROM match_results
WHERE date >= DATE '1993-01-01' AND {clean_text_sql("tournament")} = 'FIFAWorldCup'
GROUP BY ALL
"""

FORM_SCATTER = f"""
SELECT match_id, diff_avg_points, diff_avg_goals_for, {outcome_sql()} AS result
FROM ({MATCH_FORM}) JOIN match_results USING (match_id, date)
WHERE date >= DATE '1993-01-01' AND diff_avg_points IS NOT NULL AND diff_avg_goals_for IS NOT NULL
"""

FORM_OUTCOME_GRID = f"""
SELECT round(6 * diff_avg_points)::BIGINT AS points_sixths, round(6 * diff_avg_goals_for)::BIGINT AS goals_sixths,
    result, count(*) AS n_matches
FROM ({FORM_SCATTER})
GROUP BY ALL
"""

OUTCOME_FREQUENCIES = f"""
SELECT *, 100 * n_matches / sum(n_matches) OVER (PARTITION BY tournament, neutral) AS pct
FROM (
    SELECT {clean_text_sql("tournament")} AS tournament, neutral, {outcome_sql()} AS result, count(*) AS n_matches
    FROM match_results
    WHERE date >= DATE '1993-01-01' AND {IS_PLAYED}
    GROUP BY ALL
)
"""

PAIRING_HEAD_TO_HEAD = f"""
SELECT pair_id, team_a, team_b, count(match_id) AS meetings,
    count(*) FILTER (goals_for > goals_against) AS wins_a, count(*) FILTER (goals_for = goals_against) AS draws,
    count(*) FILTER (goals_for < goals_against) AS wins_b,
    coalesce(sum(goals_for), 0)::BIGINT AS goals_a, coalesce(sum(goals_against), 0)::BIGINT AS goals_b,
    max(date) AS last_meeting
FROM ({RESOLVED_PAIRINGS})
LEFT JOIN (
    SELECT * FROM ({_MODERN_APPEARANCES}) WHERE team <> opponent AND goals_for - goals_against IS NOT NULL
) ON team = team_a AND opponent = team_b
GROUP BY ALL
"""


def _strength_update_sql(iteration: int) -> str:
    return f"""
    attack_{iteration} AS (
        SELECT s.team, count(*) AS n_matches, (sum(goals_for / mean_goals) + 1) / (1 + sum(defence)) AS attack
        FROM sides s JOIN defence_{iteration - 1} other ON other.team = s.opponent
        GROUP BY s.team
    ),
    defence_{iteration} AS (
        SELECT s.team, (sum(goals_against / mean_goals) + 1) / (1 + sum(attack)) AS defence
        FROM sides s JOIN attack_{iteration} other ON other.team = s.opponent
        GROUP BY s.team
    )
    """


ADJUSTED_TEAM_STRENGTH = f"""
WITH sides AS (
    SELECT *, avg(goals_for) OVER () AS mean_goals
    FROM ({_MODERN_APPEARANCES})
    WHERE team <> opponent AND goals_for >= 0 AND goals_against >= 0
    QUALIFY mean_goals > 0
),
defence_0 AS (SELECT DISTINCT team, 1::DOUBLE AS defence FROM sides),
{",".join(_strength_update_sql(iteration) for iteration in range(1, 11))}
SELECT * FROM attack_10 JOIN defence_10 USING (team)
"""
