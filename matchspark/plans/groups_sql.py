"""DuckDB reference SQL for the group stage queries."""

from matchspark.plans.common_sql import IS_PLAYED, final_name
from matchspark.plans.forecasts_sql import NORMALIZED_FORECASTS

_MEMBERS = f"SELECT DISTINCT group_name, {final_name('team')} AS team FROM team_groups"


def _fixtures_sql(results_table: str) -> str:
    return f"""
    WITH members AS ({_MEMBERS}),
    tournament AS (
        SELECT match_id, date, {final_name("home_team")} AS home_team, {final_name("away_team")} AS away_team,
            home_score, away_score
        FROM {results_table}
        WHERE date >= DATE '2026-05-01'
    ),
    latest AS (
        SELECT h.group_name, tournament.*
        FROM tournament
        JOIN members h ON h.team = home_team
        JOIN members a ON a.team = away_team AND a.group_name = h.group_name
        WHERE home_team <> away_team
        QUALIFY row_number() OVER (
            PARTITION BY h.group_name, least(home_team, away_team), greatest(home_team, away_team)
            ORDER BY date DESC, match_id DESC
        ) = 1
    )
    SELECT group_name, match_id, row_number() OVER (PARTITION BY group_name ORDER BY date, match_id)::INT AS fixture_no,
        date, home_team, away_team, home_score, away_score
    FROM latest
    """


def standings(results_table: str) -> str:
    """Return SQL that computes the group standings from ``results_table``."""
    return f"""
    WITH sides AS (
        SELECT group_name, unnest([home_team, away_team]) AS team, unnest([0, 1]) AS side, fixture_no,
            unnest([1, -1]) * (home_score - away_score) AS lead
        FROM ({_fixtures_sql(results_table)})
    ),
    records AS (
        SELECT group_name, team, count(lead)::INT AS played, (count(*) FILTER (lead > 0))::INT AS wins,
            (count(*) FILTER (lead = 0))::INT AS draws, (count(*) FILTER (lead < 0))::INT AS losses,
            3 * wins + draws AS points,
            row_number() OVER (
                PARTITION BY group_name ORDER BY min([side, fixture_no]) FILTER (side IS NOT NULL) NULLS LAST, team
            )::INT AS tie_order
        FROM ({_MEMBERS}) LEFT JOIN sides USING (group_name, team)
        GROUP BY group_name, team
    )
    SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY points DESC, tie_order)::INT AS position,
        position <= 2 AS qualified
    FROM records
    """


GROUP_FIXTURES = _fixtures_sql("match_results")
GROUP_STANDINGS = standings("match_results")


def _qualification_chances_sql(forecasts_query: str) -> str:
    """Return SQL that computes qualification probabilities by enumerating all outcome combinations per group.

    Each base-3 digit of ``ending`` encodes the outcome of one fixture.
    ``forecasts_query`` must return one row per model and group, with a list of its fixtures and their probabilities.
    """
    return f"""
    WITH endings AS (
        SELECT *, unnest(range((3 ** len(fixtures))::BIGINT)) AS ending FROM ({forecasts_query})
    ),
    played AS (
        SELECT model, group_name, ending,
            list_transform(
                fixtures, lambda f, i: struct_insert(f, result := ending // (3 ** (i - 1))::BIGINT % 3)
            ) AS games
        FROM endings
    ),
    tables AS (
        SELECT model, group_name, team, points,
            coalesce(list_product(list_transform(games, lambda g: g.chances[g.result + 1])), 1) AS chance,
            coalesce(list_sum(list_transform(games, lambda g: CASE
                WHEN g.result = 0 AND team IN (g.home, g.away) THEN 1
                WHEN team = [g.home, g.away][g.result] THEN 3
                ELSE 0
            END)), 0) AS final_points,
            row_number() OVER (PARTITION BY model, group_name, ending ORDER BY final_points DESC, tie_order) AS place
        FROM played JOIN ({GROUP_STANDINGS}) USING (group_name)
    )
    SELECT model, group_name, team, points, sum(chance * final_points) AS expected_points,
        100 * sum(CASE WHEN place <= 2 THEN chance ELSE 0 END) AS qualify_pct
    FROM tables
    GROUP BY ALL
    """


_PER_MODEL_FORECASTS = f"""
SELECT model, group_name,
    list({{'home': home_team, 'away': away_team, 'chances': [p_draw, p_local, p_away]}}) AS fixtures
FROM (SELECT *, count(*) OVER (PARTITION BY group_name) AS needed FROM ({GROUP_FIXTURES}))
JOIN ({NORMALIZED_FORECASTS}) USING (match_id)
GROUP BY model, group_name, needed
HAVING count(*) = needed
"""

_LIVE_FORECASTS = f"""
WITH consensus AS (
    SELECT match_id, [avg(p_draw), avg(p_local), avg(p_away)] AS mean FROM ({NORMALIZED_FORECASTS}) GROUP BY match_id
),
listed AS (
    SELECT group_name, list({{'home': home_team, 'away': away_team, 'chances': CASE
        WHEN {IS_PLAYED} THEN [home_score = away_score, home_score > away_score, home_score < away_score]::DOUBLE[]
        ELSE coalesce(mean, [1 / 3, 1 / 3, 1 / 3])
    END}}) AS fixtures
    FROM ({GROUP_FIXTURES}) LEFT JOIN consensus USING (match_id)
    GROUP BY group_name
)
SELECT 'consensus' AS model, group_name, coalesce(fixtures, []) AS fixtures
FROM (SELECT DISTINCT group_name FROM team_groups) LEFT JOIN listed USING (group_name)
"""

QUALIFICATION_PROBABILITIES = f"SELECT * EXCLUDE (points) FROM ({_qualification_chances_sql(_PER_MODEL_FORECASTS)})"
LIVE_QUALIFICATION_PROBABILITIES = (
    f"SELECT * EXCLUDE (model) FROM ({_qualification_chances_sql(_LIVE_FORECASTS)})"
)
