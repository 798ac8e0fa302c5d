"""DuckDB reference queries for the final output tables of the streaming jobs."""

from matchspark.plans.common_sql import IS_PLAYED, appearances_sql
from matchspark.plans.evaluation_sql import SETTLED_FORECASTS
from matchspark.plans.features_sql import LABELLED_MATCHES, MATCH_FEATURES
from matchspark.plans.groups_sql import standings
from matchspark.plans.ingest_sql import (
    TYPED_ELO_RATINGS,
    UPDATED_RESULTS,
    WINNING_UPDATES,
)

CURRENT_UPDATES = f"""
SELECT match_id, * EXCLUDE (match_id)
FROM ({WINNING_UPDATES})
JOIN (SELECT match_id, count(DISTINCT update_id) AS versions FROM result_updates GROUP BY match_id) USING (match_id)
"""

CURRENT_TEAM_FORM = f"""
WITH played AS (SELECT * FROM ({LABELLED_MATCHES}) WHERE {IS_PLAYED})
SELECT team, count(*) AS played, max(date) AS last_date, avg(goals_for) FILTER (age <= 3) AS avg_goals_for,
    avg(goals_against) FILTER (age <= 3) AS avg_goals_against, avg(points) FILTER (age <= 3) AS avg_points
FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY date DESC, match_id DESC, side DESC) AS age
    FROM ({appearances_sql("played")})
)
GROUP BY team
"""

UPDATED_STANDINGS = standings(f"({UPDATED_RESULTS})")

LATEST_ELO = f"""
SELECT team, rating_id, elo_date, rating, change
FROM ({TYPED_ELO_RATINGS})
WHERE team IS NOT NULL AND elo_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team ORDER BY elo_date DESC, rating_id DESC) = 1
"""

MATCH_RATINGS = f"""
SELECT match_id, date, home_team, away_team, fifa_points_local, ranking_local, fifa_points_away, ranking_away,
    elo_local, change_local, elo_away, change_away, diff_elo, diff_ranking, diff_fifa_points
FROM ({MATCH_FEATURES})
"""

MONTHLY_METRICS = f"""
SELECT model, date_trunc('month', make_timestamp(epoch_us(issued_at)))::DATE AS month, count(*) AS n,
    avg((predicted = result)::INT) AS accuracy, avg(loss) AS log_loss
FROM ({SETTLED_FORECASTS})
GROUP BY ALL
"""
