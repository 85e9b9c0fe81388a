"""DuckDB SQL queries for the games feed."""

from formcast.plans import season
from formcast.plans.cleaning_sql import format_each, parse_date_sql
from formcast.plans.form_sql import TEAM_GAME_STATS

_RESPONSES = """
SELECT response_id, fetched_at,
       CASE WHEN json_valid(body) THEN body END AS document,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN json_array_length(document, '$.data') > 0 THEN 'ok'
            ELSE 'empty' END AS outcome,
       CASE WHEN outcome = 'ok' THEN json_extract(document, '$.data[*]') END AS items
FROM feed_responses
"""

_TEAM_TEMPLATE = (
    "CASE WHEN json_type(item, '$.{0}') = 'OBJECT' THEN item ->> '$.{0}.code'"
    " ELSE item ->> '$.{0}' END AS {0}"
)

RECORDS = f"""
SELECT response_id, record_no::INT AS record_no, fetched_at, (item ->> 'id')::BIGINT AS game_id,
       item ->> 'league' AS league, item ->> 'date' AS date_text,
       (item ->> 'season')::INT AS season, item ->> 'status' AS status,
       {format_each(_TEAM_TEMPLATE, ["home_team", "visitor_team"])}, item ->> 'score' AS score
FROM (
    SELECT response_id, fetched_at, unnest(items) AS item,
           generate_subscripts(items, 1) AS record_no
    FROM ({_RESPONSES})
)
"""

RESPONSE_HEALTH = f"""
SELECT fetched_at::DATE AS fetch_date, outcome, count(*) AS n_responses,
       coalesce(sum(len(items)), 0)::BIGINT AS n_records
FROM ({_RESPONSES}) GROUP BY fetch_date, outcome
"""

CLEAN_GAMES = f"""
SELECT coalesce(game_id, 0) AS game_id,
       {format_each("coalesce({0}, '0') AS {0}", ["home_team", "visitor_team", "score"])},
       {parse_date_sql("date_text")} AS game_date, coalesce(season, 0) AS season,
       DATE '{season.RUN_DATE}' AS run_date
FROM (SELECT DISTINCT * EXCLUDE (response_id, record_no, fetched_at) FROM ({RECORDS}))
"""

CLEANING_AUDIT = f"""
WITH records AS ({RECORDS}), games AS ({CLEAN_GAMES})
SELECT (SELECT count(*) FROM feed_responses) AS responses_read,
       (SELECT count(*) FROM feed_responses ANTI JOIN records USING (response_id))
           AS responses_without_records,
       (SELECT count(*) FROM records) AS records_read,
       (SELECT count(*) FROM records) - (SELECT count(*) FROM games) AS records_deduplicated,
       (SELECT count(*) FROM games) AS records_out,
       (SELECT count(*) FROM games) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games))
           AS duplicates_left,
       (SELECT count(*) FROM games WHERE game_date IS NULL) AS null_cells_after
"""

_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC, record_no DESC"

CURRENT_GAMES = f"""
SELECT game_id, league, {parse_date_sql("date_text")} AS game_date, season, status,
       home_team, visitor_team, score, fetched_at, response_id
FROM ({RECORDS}) WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id {_ORDER_BY_LATEST}) = 1
"""

GAME_STATUS = f"""
SELECT game_id, count(*) AS n_records,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       min(fetched_at) FILTER (status = 'Final') AS first_final_at,
       first(status {_ORDER_BY_LATEST}) AS status, first(score {_ORDER_BY_LATEST}) AS score
FROM ({RECORDS}) WHERE game_id IS NOT NULL GROUP BY game_id
"""

RECONCILED_SCORES = f"""
WITH stats AS ({TEAM_GAME_STATS}),
finals AS (
    SELECT *, CASE WHEN regexp_full_match(score, '[0-9]{{1,9}}-[0-9]{{1,9}}')
                   THEN string_split(score, '-') END AS points
    FROM ({CURRENT_GAMES}) WHERE status = 'Final'
)
SELECT g.game_id, g.league, g.game_date, home_team, visitor_team,
       points[1]::BIGINT AS feed_home_pts, points[2]::BIGINT AS feed_visitor_pts,
       h.pts AS box_home_pts, v.pts AS box_visitor_pts,
       CASE WHEN points IS NULL THEN 'no_score'
            WHEN h.pts IS NULL OR v.pts IS NULL THEN 'no_lines'
            WHEN feed_home_pts = h.pts AND feed_visitor_pts = v.pts THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM finals g
LEFT JOIN stats h ON h.league = g.league AND h.game_date = g.game_date AND h.team = home_team
LEFT JOIN stats v ON v.league = g.league AND v.game_date = g.game_date AND v.team = visitor_team
"""
