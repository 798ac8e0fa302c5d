"""DuckDB SQL reference implementations of the feature queries."""

from matchspark.plans.common_sql import (
    IS_PLAYED,
    appearances_sql,
    clean_text_sql,
    final_name,
    finite_or_null_sql,
    outcome_sql,
    ranking_name,
)
from matchspark.plans.ingest_sql import (
    PARSED_RANKING_LINES,
    TYPED_ELO_RATINGS,
    UPDATED_RESULTS,
)

_RANKINGS = f"""
SELECT {clean_text_sql("country_full")} AS team, rank_date AS day, ranking_id AS id,
    {{'day': rank_date, 'fifa_points': {finite_or_null_sql("total_points")}, 'ranking': rank}} AS entry
FROM team_rankings
"""

_ELO = f"""
SELECT team, elo_date AS day, rating_id AS id, {{'day': elo_date, 'elo': rating, 'change': change}} AS entry
FROM ({TYPED_ELO_RATINGS})
WHERE elo_date IS NOT NULL
"""


def _labelled_matches_sql(results_table: str) -> str:
    return f"""
    SELECT *, {outcome_sql()} AS result,
        CASE
            WHEN tournament LIKE '%FIFAWorldCup%' AND tournament NOT LIKE '%FIFAWorldCupqualification%' THEN 4
            WHEN tournament LIKE '%CopaAmérica%' THEN 3
            WHEN tournament LIKE '%UEFAEuro%' AND tournament NOT LIKE '%qualification%' THEN 3
            WHEN regexp_matches(tournament, 'FIFAWorldCupqualification|nationsleague|confederations') THEN 2
            WHEN tournament LIKE '%Friendly%' THEN 1
            ELSE 1.5
        END::DOUBLE AS tournament_weight
    FROM (
        SELECT match_id, date, {clean_text_sql("home_team")} AS home_team, {clean_text_sql("away_team")} AS away_team,
            home_score, away_score, {clean_text_sql("tournament")} AS tournament, {clean_text_sql("venue")} AS venue, neutral
        FROM {results_table}
    )
    """


def _form_sql(results_table: str, length: int, match_filter: str = "true") -> str:
    """Return SQL that joins each match to both teams' form as of the end of their previous match day."""
    return f"""
    WITH labelled AS ({_labelled_matches_sql(results_table)}),
    counted AS (SELECT * FROM labelled WHERE {match_filter}),
    after_day AS (
        SELECT team, date, avg(goals_for) OVER recent AS scored, avg(goals_against) OVER recent AS conceded,
            avg(points) OVER recent AS earned
        FROM ({appearances_sql("counted")})
        WINDOW recent AS (PARTITION BY team ORDER BY date, match_id, side ROWS {length - 1} PRECEDING)
        QUALIFY row_number() OVER (PARTITION BY team, date ORDER BY match_id DESC, side DESC) = 1
    )
    SELECT m.match_id, m.date, m.home_team, m.away_team,
        h.scored AS avg_goals_for_local, h.conceded AS avg_goals_against_local, h.earned AS avg_points_local,
        a.scored AS avg_goals_for_away, a.conceded AS avg_goals_against_away, a.earned AS avg_points_away,
        h.scored - a.scored AS diff_avg_goals_for, h.conceded - a.conceded AS diff_avg_goals_against,
        h.earned - a.earned AS diff_avg_points
    FROM labelled m
    ASOF LEFT JOIN after_day h ON h.team = m.home_team AND m.date > h.date
    ASOF LEFT JOIN after_day a ON a.team = m.away_team AND m.date > a.date
    """


def _asof_lookup_sql(
    results_table: str, history_sql: str, resolve_name, leak_free: bool
) -> str:
    """Return SQL that as-of joins each match since 1993 to its ``home`` and ``away`` entries in ``history_sql``."""
    nearest_entry = "CASE WHEN past.day IS NULL OR future.day - date < date - past.day THEN future.first ELSE past.last END"
    return f"""
    WITH days AS (
        SELECT team, day, arg_min(entry, id) AS first, arg_max(entry, id) AS last FROM ({history_sql}) GROUP BY ALL
    ),
    fixtures AS (
        SELECT match_id, date, {resolve_name("home_team")} AS home_team, {resolve_name("away_team")} AS away_team
        FROM {results_table}
        WHERE date >= DATE '1993-01-01'
    ),
    found AS (
        SELECT asked.team, date, {"past.last" if leak_free else nearest_entry} AS entry
        FROM (SELECT home_team AS team, date FROM fixtures UNION SELECT away_team, date FROM fixtures) asked
        ASOF LEFT JOIN days past ON past.team = asked.team AND date {">" if leak_free else ">="} past.day
        ASOF LEFT JOIN days future ON future.team = asked.team AND date < future.day
    )
    SELECT m.*, h.entry AS home, a.entry AS away
    FROM fixtures m
    LEFT JOIN found h ON h.team = m.home_team AND h.date = m.date
    LEFT JOIN found a ON a.team = m.away_team AND a.date = m.date
    """


def _rankings_sql(
    results_table: str, leak_free: bool = False, history_sql: str = _RANKINGS
) -> str:
    return f"""
    SELECT match_id, date, home_team, away_team,
        home.day AS rank_date_local, home.fifa_points AS fifa_points_local, home.ranking AS ranking_local,
        away.day AS rank_date_away, away.fifa_points AS fifa_points_away, away.ranking AS ranking_away,
        home.ranking - away.ranking AS diff_ranking, home.fifa_points - away.fifa_points AS diff_fifa_points
    FROM ({_asof_lookup_sql(results_table, history_sql, ranking_name, leak_free)})
    """


def _elo_sql(results_table: str, leak_free: bool = False) -> str:
    return f"""
    SELECT match_id, date, home_team, away_team,
        home.day AS elo_date_local, home.elo AS elo_local, home.change AS change_local,
        away.day AS elo_date_away, away.elo AS elo_away, away.change AS change_away,
        home.elo - away.elo AS diff_elo
    FROM ({_asof_lookup_sql(results_table, _ELO, final_name, leak_free)})
    """


def _features(
    results_table: str = "match_results",
    length: int = 3,
    leak_free: bool = False,
    rankings: str = _RANKINGS,
) -> str:
    match_filter = IS_PLAYED if leak_free else "true"
    return f"""
    SELECT match_id, m.date, elo.home_team, elo.away_team, home_score, away_score, tournament, venue, neutral,
        CASE WHEN {match_filter} THEN result END AS result, tournament_weight,
        form.* EXCLUDE (match_id, date, home_team, away_team),
        fifa_points_local, ranking_local, fifa_points_away, ranking_away,
        elo_local, change_local, elo_away, change_away, diff_elo, diff_ranking, diff_fifa_points
    FROM ({_labelled_matches_sql(results_table)}) m
    JOIN ({_form_sql(results_table, length, match_filter)}) form USING (match_id)
    JOIN ({_rankings_sql(results_table, leak_free, rankings)}) ranking USING (match_id)
    JOIN ({_elo_sql(results_table, leak_free)}) elo USING (match_id)
    """


LABELLED_MATCHES = _labelled_matches_sql("match_results")
MATCH_FORM = _form_sql("match_results", 3)
MATCH_RANKINGS = _rankings_sql("match_results")
MATCH_ELO = _elo_sql("match_results")
MATCH_FEATURES = _features()
MATCH_FEATURES_30 = _features(length=30)
LEAK_FREE_FEATURES = _features(leak_free=True)

REFRESHED_FEATURES = f"""
WITH updated_results AS ({UPDATED_RESULTS}), before AS ({MATCH_FEATURES}), after AS ({_features("updated_results")})
SELECT *,
    CASE
        WHEN match_id NOT IN (SELECT match_id FROM before) THEN 'inserted'
        WHEN match_id IN (SELECT match_id FROM (FROM after INTERSECT FROM before)) THEN 'unchanged'
        ELSE 'updated'
    END AS state
FROM after
"""

REALIASED_FEATURES = f"""
WITH before AS (WITH team_aliases AS (SELECT '' AS name, '' AS replacement, '' AS stage) FROM ({MATCH_FEATURES})),
after AS ({MATCH_FEATURES})
SELECT *,
    CASE WHEN match_id IN (SELECT match_id FROM (FROM after EXCEPT FROM before)) THEN 'updated' ELSE 'unchanged' END
        AS state
FROM after
"""

_RANKINGS_WITH_RELEASES = f"""
SELECT team, day, row_number() OVER (ORDER BY file_name NULLS FIRST, line_no) AS id,
    struct_pack(day, file_name, line_no, fifa_points, ranking) AS entry
FROM (
    SELECT country_full AS team, rank_date AS day, file_name, line_no, {finite_or_null_sql("total_points")} AS fifa_points,
        rank AS ranking
    FROM ({PARSED_RANKING_LINES})
    WHERE status = 'ok'
    UNION ALL
    SELECT team, day, NULL, id, entry.fifa_points, entry.ranking FROM ({_RANKINGS})
)
"""

UPDATED_AND_RERANKED_FEATURES = f"""
WITH updated_results AS ({UPDATED_RESULTS}) {_features("updated_results", rankings=_RANKINGS_WITH_RELEASES)}
"""

RERANKED_SIDES = f"""
WITH sides AS (
    SELECT match_id, unnest([0, 1]) AS side, m.date, unnest([m.home_team, m.away_team]) AS name,
        unnest([after.home, after.away]) AS taken, unnest([before.home, before.away]) AS held
    FROM match_results m
    JOIN ({_asof_lookup_sql("match_results", _RANKINGS_WITH_RELEASES, ranking_name, False)}) after USING (match_id)
    JOIN ({_asof_lookup_sql("match_results", _RANKINGS, ranking_name, False)}) before USING (match_id)
)
SELECT match_id, side, date, {final_name("name")} AS team, taken.file_name, taken.line_no, taken.day AS rank_date,
    taken.fifa_points, taken.ranking,
    held.day AS old_rank_date, held.fifa_points AS old_fifa_points, held.ranking AS old_ranking
FROM sides
WHERE taken.file_name IS NOT NULL
"""

TEAM_NAMES = f"""
WITH names AS (
    SELECT raw_name, {clean_text_sql("raw_name")} AS clean_name, {ranking_name("raw_name")} AS ranking_name,
        {final_name("raw_name")} AS final_name, appearances
    FROM (
        SELECT raw_name, count(*) AS appearances
        FROM (SELECT unnest([home_team, away_team]) AS raw_name FROM match_results)
        WHERE raw_name IS NOT NULL
        GROUP BY raw_name
    )
)
SELECT *, count(DISTINCT clean_name) OVER (PARTITION BY final_name) > 1 AS merged FROM names
"""

CHRONOLOGICAL_INDEX = """
SELECT match_id, date, row_number() OVER (ORDER BY date, match_id) - 1 AS position FROM match_results
"""

TEAM_MATCH_LOG = f"""
WITH labelled AS ({LABELLED_MATCHES})
SELECT *, row_number() OVER series AS appearance_no, lag(goals_for) OVER series AS prev_goals_for,
    lag(goals_against) OVER series AS prev_goals_against, lag(points) OVER series AS prev_points
FROM ({appearances_sql("labelled")})
WINDOW series AS (PARTITION BY team ORDER BY date, match_id, side)
"""

GLOBAL_FORM = f"""
SELECT match_id, side, team, row_number() OVER recent - 1 AS position,
    avg(prev_goals_for) OVER recent AS avg_goals_for, avg(prev_goals_against) OVER recent AS avg_goals_against,
    avg(prev_points) OVER recent AS avg_points
FROM ({TEAM_MATCH_LOG})
WINDOW recent AS (ORDER BY date, match_id, side ROWS 2 PRECEDING)
"""

_LEGACY_FORM_COLUMNS = ", ".join(
    f"h.{name} AS {name}_local, a.{name} AS {name}_away, h.{name} - a.{name} AS diff_{name}"
    for name in ("avg_goals_for", "avg_goals_against", "avg_points")
)

LEGACY_FEATURES = f"""
WITH shared AS (
    SELECT match_id, side, first(avg_goals_for) OVER day AS avg_goals_for,
        first(avg_goals_against) OVER day AS avg_goals_against, first(avg_points) OVER day AS avg_points
    FROM ({GLOBAL_FORM}) JOIN match_results USING (match_id)
    WINDOW day AS (PARTITION BY team, date ORDER BY position)
)
SELECT features.* REPLACE ({_LEGACY_FORM_COLUMNS})
FROM ({MATCH_FEATURES}) features
LEFT JOIN shared h ON h.match_id = features.match_id AND h.side = 0
LEFT JOIN shared a ON a.match_id = features.match_id AND a.side = 1
"""
