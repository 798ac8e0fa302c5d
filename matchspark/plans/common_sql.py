"""DuckDB SQL fragments shared by the reference queries."""

WHITE_SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"


def clean_text_sql(text: str) -> str:
    """Return SQL that removes all whitespace from ``text``."""
    return f"regexp_replace({text}, '{WHITE_SPACE}', '', 'g')"


def ranking_name(text: str) -> str:
    """Return SQL that cleans a raw team name and applies the ranking aliases."""
    return _apply_alias_sql(clean_text_sql(text), "ranking")


def final_name(text: str) -> str:
    """Return SQL that cleans a raw team name and applies the ranking aliases, then the Elo aliases."""
    return _apply_alias_sql(ranking_name(text), "elo")


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def iso_date_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a yyyy-MM-dd date, yielding null if it is invalid."""
    well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END"


def outcome_sql(home: str = "home_score", away: str = "away_score") -> str:
    """Return SQL that maps a scoreline to its outcome class."""
    return f"CASE WHEN {home} > {away} THEN 1 WHEN {home} < {away} THEN 2 ELSE 0 END"


def _apply_alias_sql(name: str, stage: str) -> str:
    alias_map = f"(SELECT map(list(name), list(replacement)) FROM team_aliases WHERE stage = '{stage}')"
    return f"coalesce({alias_map}[{name}], {name})"


IS_PLAYED = "home_score IS NOT NULL AND away_score IS NOT NULL"

MODERN_RESULTS = f"""
SELECT * REPLACE ({final_name("home_team")} AS home_team, {final_name("away_team")} AS away_team)
FROM match_results
WHERE date >= DATE '1993-01-01'
"""


def appearances_sql(matches_table: str) -> str:
    """Return SQL that unpivots ``matches_table`` to one row per match and side, excluding null teams."""
    return f"""
    SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for < goals_against THEN 0 ELSE 1 END AS points
    FROM (
        SELECT match_id, 0 AS side, date, home_team AS team, away_team AS opponent,
               home_score AS goals_for, away_score AS goals_against
        FROM {matches_table}
        UNION ALL
        SELECT match_id, 1, date, away_team, home_team, away_score, home_score FROM {matches_table}
    )
    WHERE team IS NOT NULL
    """


VALID_PROBABILITIES = (
    "p_draw BETWEEN 0 AND 1 AND p_local BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1"
)
VALID_LAMBDAS = "lambda_local > 0 AND lambda_away > 0 AND isfinite(lambda_local) AND isfinite(lambda_away)"

RESOLVED_PAIRINGS = f"""
SELECT pair_id, {final_name("team_a")} AS team_a, {final_name("team_b")} AS team_b FROM pairings
"""
