"""DuckDB reference queries for the model inputs."""

from matchspark.conventions import FEATURE_COLUMNS
from matchspark.plans.common_sql import IS_PLAYED, RESOLVED_PAIRINGS
from matchspark.plans.features_sql import MATCH_FEATURES


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in FEATURE_COLUMNS)


TRAINING_MATRIX = f"""
WITH usable AS (
    SELECT *, CASE WHEN date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split
    FROM ({MATCH_FEATURES})
    WHERE {IS_PLAYED} AND {_format_per_feature("{0} IS NOT NULL", " AND ")}
),
weights AS (
    SELECT split, result, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM usable
    WHERE split = 'train'
    GROUP BY split, result
)
SELECT match_id, date, split, result, class_weight, {_format_per_feature("{0}::DOUBLE AS {0}")}
FROM usable LEFT JOIN weights USING (split, result)
"""

IMPUTED_FEATURES = f"""
WITH features AS ({MATCH_FEATURES}), train AS (SELECT * FROM features WHERE date < DATE '2024-01-01' AND {IS_PLAYED})
SELECT match_id, {_format_per_feature("coalesce({0}::DOUBLE, (SELECT median({0}::DOUBLE) FROM train)) AS {0}")},
    concat_ws(',', {_format_per_feature("CASE WHEN features.{0} IS NULL THEN '{0}' END")}) AS missing
FROM features
"""

_TEAM_MATCH_METRICS = f"""
WITH features AS ({MATCH_FEATURES})
SELECT home_team AS team, match_id, date, 0 AS side, away_team AS opponent, home_score AS goals_for,
    away_score AS goals_against, elo_local AS elo, avg_goals_for_local AS avg_goals_for,
    avg_goals_against_local AS avg_goals_against, avg_points_local AS avg_points, ranking_local AS ranking,
    fifa_points_local AS fifa_points, change_local AS change
FROM features
UNION ALL
SELECT away_team, match_id, date, 1, home_team, away_score, home_score, elo_away, avg_goals_for_away,
    avg_goals_against_away, avg_points_away, ranking_away, fifa_points_away, change_away
FROM features
"""

TEAM_SNAPSHOTS = f"""
SELECT * EXCLUDE (side, opponent, goals_for, goals_against)
FROM ({_TEAM_MATCH_METRICS})
WHERE team IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team ORDER BY date DESC, match_id DESC, side) = 1
"""

REQUESTED_TEAM_MATCHES = f"""
SELECT *
FROM ({_TEAM_MATCH_METRICS})
WHERE team IN (SELECT unnest([team_a, team_b]) FROM ({RESOLVED_PAIRINGS}))
QUALIFY row_number() OVER (PARTITION BY team, match_id ORDER BY side) = 1
"""

PAIRING_FEATURES = f"""
WITH snapshots AS ({TEAM_SNAPSHOTS}),
staged AS (
    SELECT pair_id, unnest(['ab', 'ba']) AS orientation, unnest([team_a, team_b]) AS home_team,
        unnest([team_b, team_a]) AS away_team
    FROM ({RESOLVED_PAIRINGS})
)
SELECT staged.*, h.elo - a.elo AS diff_elo, h.avg_goals_for - a.avg_goals_for AS diff_avg_goals_for,
    h.avg_goals_against - a.avg_goals_against AS diff_avg_goals_against, h.avg_points - a.avg_points AS diff_avg_points,
    (h.ranking - a.ranking)::DOUBLE AS diff_ranking, h.fifa_points - a.fifa_points AS diff_fifa_points,
    h.ranking::DOUBLE AS ranking_local, a.ranking::DOUBLE AS ranking_away,
    h.change AS change_local, a.change AS change_away
FROM staged
JOIN snapshots h ON h.team = home_team
JOIN snapshots a ON a.team = away_team
"""
