"""DuckDB reference SQL for the ingest queries."""

from matchspark.plans.common_sql import (
    WHITE_SPACE,
    clean_text_sql,
    finite_or_null_sql,
    iso_date_sql,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_COUNT_PATTERN = r"[0-9]{1,9}(\.0)?"


def _split_fields_sql(lines_table: str) -> str:
    """Return SQL that splits CSV lines into unquoted ``fields`` (null if malformed) and ``cells`` (empty or NA as null)."""
    return f"""
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN list_transform(
            regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) END AS fields,
        list_transform(fields, lambda field: nullif(nullif(field, ''), 'NA')) AS cells
    FROM {lines_table}
    """


PARSED_RESULT_LINES = f"""
WITH checked AS (
    SELECT file_name, line_no,
        CASE
            WHEN len(cells) IS DISTINCT FROM 8 THEN 'bad_fields'
            WHEN {iso_date_sql("cells[1]")} IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(cells[4], '{_COUNT_PATTERN}') OR NOT regexp_full_match(cells[5], '{_COUNT_PATTERN}')
                THEN 'bad_score'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN cells END AS kept
    FROM ({_split_fields_sql("result_lines")})
    WHERE line_no <> 1 AND line <> ''
)
SELECT file_name, line_no, status, kept[1]::DATE AS date, kept[2] AS home_team, kept[3] AS away_team,
    kept[4]::DOUBLE::INT AS home_score, kept[5]::DOUBLE::INT AS away_score, kept[6] AS tournament, kept[7] AS venue,
    CASE lower(kept[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS neutral
FROM checked
"""

PARSED_RANKING_LINES = rf"""
WITH split AS ({_split_fields_sql("ranking_lines")}),
headers AS (
    SELECT file_name,
        list_transform(fields, lambda name: regexp_replace(name, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS names
    FROM split
    WHERE line_no = 1
),
checked AS (
    SELECT file_name, line_no,
        cells[list_position(names, 'rank_date')] AS day,
        cells[list_position(names, 'country_full')] AS country,
        cells[list_position(names, 'total_points')] AS points,
        cells[list_position(names, 'rank')] AS place,
        CASE
            WHEN NOT coalesce(len(cells) = len(names), false) THEN 'bad_fields'
            WHEN {iso_date_sql("day")} IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(place, '{_COUNT_PATTERN}') OR NOT regexp_full_match(points, '[0-9]+(\.[0-9]+)?')
                THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line <> ''
)
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok' THEN day END::DATE AS rank_date,
    CASE WHEN status = 'ok' THEN {clean_text_sql("country")} END AS country_full,
    CASE WHEN status = 'ok' THEN points END::DOUBLE AS total_points,
    CASE WHEN status = 'ok' THEN place END::DOUBLE::INT AS rank
FROM checked
"""

TYPED_ELO_RATINGS = f"""
WITH readings AS (
    SELECT DISTINCT *, {clean_text_sql("date")} AS text,
        CASE WHEN regexp_full_match(text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND text NOT LIKE '%/0000'
            THEN text END AS slashed,
        {iso_date_sql("text")} AS iso,
        try_strptime(slashed, '%m/%d/%Y')::DATE AS month_first,
        try_strptime(slashed, '%d/%m/%Y')::DATE AS day_first
    FROM elo_ratings
)
SELECT rating_id, coalesce(iso, month_first, day_first) AS elo_date,
    CASE
        WHEN iso IS NOT NULL THEN 'iso'
        WHEN month_first IS NOT NULL THEN 'month_first'
        WHEN day_first IS NOT NULL THEN 'day_first'
        ELSE 'unreadable'
    END AS date_format,
    {clean_text_sql("team")} AS team, {finite_or_null_sql("rating")} AS rating, {finite_or_null_sql("change")} AS change
FROM readings
"""

EXPORTED_RESULTS = """
SELECT * REPLACE (
    nullif(nullif(home_team, ''), 'NA') AS home_team,
    nullif(nullif(away_team, ''), 'NA') AS away_team,
    nullif(nullif(tournament, ''), 'NA') AS tournament,
    nullif(nullif(venue, ''), 'NA') AS venue
)
FROM match_results
"""

MERGED_RANKINGS = f"""
WITH cleaned AS (
    SELECT {clean_text_sql("country_full")} AS team, rank_date, {finite_or_null_sql("total_points")} AS total_points, rank, file_no,
        ranking_id
    FROM team_rankings
    WHERE country_full IS NOT NULL
)
SELECT * EXCLUDE (ranking_id),
    count(*) OVER release AS copies,
    count(DISTINCT (total_points, rank)) OVER release > 1 AS revised
FROM cleaned
WINDOW release AS (PARTITION BY team, rank_date)
QUALIFY row_number() OVER (release ORDER BY file_no DESC, ranking_id DESC) = 1
"""

WINNING_UPDATES = """
SELECT * FROM result_updates
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

UPDATED_RESULTS = f"""
SELECT *, 'kept' AS origin FROM match_results ANTI JOIN result_updates USING (match_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, withdrawn),
    CASE WHEN match_id IN (SELECT match_id FROM match_results) THEN 'updated' ELSE 'inserted' END AS origin
FROM ({WINNING_UPDATES})
WHERE NOT withdrawn
"""
