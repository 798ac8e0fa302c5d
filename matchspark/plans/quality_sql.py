"""DuckDB reference SQL for the data quality queries."""

from matchspark.conventions import FEATURE_COLUMNS
from matchspark.plans.common_sql import (
    MODERN_RESULTS,
    clean_text_sql,
    final_name,
    finite_or_null_sql,
    ranking_name,
)
from matchspark.plans.features_sql import MATCH_ELO, MATCH_FEATURES, MATCH_RANKINGS
from matchspark.plans.ingest_sql import TYPED_ELO_RATINGS
from matchspark.plans.training_sql import TRAINING_MATRIX


def _duplicate_count_sql(*key_cols: str) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    return f"count(*) FILTER ({key_not_null}) - count(DISTINCT ({', '.join(key_cols)})) FILTER ({key_not_null})"


INPUT_QUALITY_REPORT = f"""
WITH checks AS (
    SELECT 'match_results' AS source, count(*) AS total,
        count(*) FILTER (home IS NULL OR away IS NULL) AS null_team,
        count(*) FILTER (home = away) AS same_team,
        count(*) FILTER (home_score IS NULL AND away_score IS NULL) AS unplayed,
        count(*) FILTER ((home_score IS NULL) <> (away_score IS NULL)) AS one_score,
        count(*) FILTER (home_score < 0 OR away_score < 0) AS negative_score,
        {_duplicate_count_sql("date", "home", "away")} AS repeated_key
    FROM (SELECT *, {clean_text_sql("home_team")} AS home, {clean_text_sql("away_team")} AS away FROM match_results)
    UNION ALL BY NAME
    SELECT 'team_rankings' AS source, count(*) AS total,
        count(*) FILTER (team IS NULL) AS null_team,
        count(*) FILTER ({finite_or_null_sql("total_points")} IS NULL OR rank IS NULL) AS missing_value,
        {_duplicate_count_sql("team", "rank_date")} AS repeated_key
    FROM (SELECT *, {clean_text_sql("country_full")} AS team FROM team_rankings)
    UNION ALL BY NAME
    SELECT 'elo_ratings' AS source, count(*) AS total,
        count(*) FILTER (team IS NULL) AS null_team,
        count(*) FILTER (rating IS NULL OR change IS NULL) AS missing_value,
        count(*) FILTER (elo_date IS NULL) AS bad_date,
        {_duplicate_count_sql("team", "elo_date")} AS repeated_key,
        {_duplicate_count_sql("rating_id")} AS repeated_row
    FROM (SELECT rating_id FROM elo_ratings) JOIN ({TYPED_ELO_RATINGS}) USING (rating_id)
)
SELECT source, check_name, failed, total
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (source, total)) INTO NAME check_name VALUE failed)
"""

UNMATCHED_TEAM_NAMES = f"""
WITH sides AS (
    SELECT unnest([home_team, away_team]) AS raw_name, date FROM match_results WHERE date >= DATE '1993-01-01'
),
lookups AS (
    SELECT 'ranking' AS source, {ranking_name("raw_name")} AS team, date FROM sides
    UNION ALL
    SELECT 'elo', {final_name("raw_name")}, date FROM sides
),
known AS (
    SELECT 'ranking' AS source, {clean_text_sql("country_full")} AS team FROM team_rankings
    UNION
    SELECT 'elo', team FROM ({TYPED_ELO_RATINGS}) WHERE elo_date IS NOT NULL
)
SELECT source, team, count(*) AS appearances, min(date) AS first_date, max(date) AS last_date
FROM lookups ANTI JOIN known USING (source, team)
WHERE team IS NOT NULL
GROUP BY ALL
"""

UNKNOWN_PAIRING_TEAMS = f"""
WITH sides AS (SELECT pair_id, unnest(['a', 'b']) AS side, unnest([team_a, team_b]) AS raw_name FROM pairings)
SELECT *, CASE WHEN team IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM (SELECT *, {final_name("raw_name")} AS team FROM sides)
ANTI JOIN (SELECT unnest([home_team, away_team]) AS team FROM ({MODERN_RESULTS})) USING (team)
"""

FEATURE_COVERAGE = f"""
WITH gaps AS (
    SELECT year(date)::INT AS year,
        home_score - away_score IS NULL AS score,
        diff_avg_goals_for + diff_avg_goals_against + diff_avg_points IS NULL AS form,
        diff_fifa_points + diff_ranking + ranking_local + ranking_away IS NULL AS ranking,
        diff_elo + change_local + change_away IS NULL AS elo
    FROM ({MATCH_FEATURES})
)
SELECT year, count(*) AS n_matches, count(*) FILTER (score) AS missing_score, count(*) FILTER (form) AS missing_form,
    count(*) FILTER (ranking) AS missing_ranking, count(*) FILTER (elo) AS missing_elo,
    count(*) FILTER (NOT (score OR form OR ranking OR elo)) AS usable, usable / n_matches AS usable_share
FROM gaps
GROUP BY year
"""

RATING_LOOKAHEAD_AUDIT = f"""
WITH lookups AS (
    SELECT 'ranking' AS source, date, unnest([home_team, away_team]) AS team,
        unnest([rank_date_local, rank_date_away]) - date AS gap
    FROM ({MATCH_RANKINGS})
    UNION ALL
    SELECT 'elo', date, unnest([home_team, away_team]), unnest([elo_date_local, elo_date_away]) - date
    FROM ({MATCH_ELO})
)
SELECT source, year(date)::INT AS year, count(*) AS lookups, count(*) FILTER (gap IS NULL) AS unmatched,
    count(*) FILTER (gap < 0) AS earlier, count(*) FILTER (gap = 0) AS same_day, count(*) FILTER (gap > 0) AS later,
    avg(abs(gap)) AS mean_gap_days, max(abs(gap))::INT AS max_gap_days
FROM lookups
WHERE team IS NOT NULL
GROUP BY ALL
"""

_FEATURE_VALUES = f"""
unnest({list(FEATURE_COLUMNS)}) AS feature, round(unnest([{", ".join(FEATURE_COLUMNS)}]::DOUBLE[]), 6) + 0 AS value
"""

FEATURE_DRIFT = f"""
WITH train AS (SELECT * FROM ({TRAINING_MATRIX}) WHERE split = 'train'),
baseline AS (SELECT {_FEATURE_VALUES} FROM train),
compared AS (SELECT year(date)::INT AS year, {_FEATURE_VALUES} FROM ({MATCH_FEATURES}) WHERE date >= DATE '2024-01-01'),
pooled AS (
    SELECT *, false AS trained FROM compared WHERE value IS NOT NULL
    UNION ALL SELECT *, true FROM (SELECT DISTINCT year FROM compared), baseline
),
gaps AS (
    SELECT year, feature, abs(
        count_if(trained) OVER up_to / nullif(count_if(trained) OVER whole, 0)
        - count_if(NOT trained) OVER up_to / nullif(count_if(NOT trained) OVER whole, 0)) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY year, feature), up_to AS (PARTITION BY year, feature ORDER BY value)
)
SELECT year, feature, (SELECT count(*) FROM train) AS n_train, count(value) AS n, count(*) - count(value) AS n_missing,
    count(*) FILTER (value < least OR value > most) AS n_outside, any_value(distance) AS distance
FROM compared
LEFT JOIN (SELECT feature, min(value) AS least, max(value) AS most FROM baseline GROUP BY ALL) USING (feature)
LEFT JOIN (SELECT year, feature, max(gap) AS distance FROM gaps GROUP BY ALL) USING (year, feature)
GROUP BY year, feature
"""
