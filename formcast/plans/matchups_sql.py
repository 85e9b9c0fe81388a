"""DuckDB SQL queries for the matchup and fixture tables."""

from formcast.plans.cleaning_sql import CLEAN_LINES, PARSED_LINES, format_each
from formcast.plans.form_sql import (
    RECENT_LINES,
    recursive_form_sql,
    team_days_sql,
    weighted_form_sql,
    weighted_ema_sql,
)
from formcast.schemas import TEAM_STATS

INPUT_COLUMNS = """
    a.pts_ema_5 AS pts_ema_5_a, a.pts_ema_10 AS pts_ema_10_a,
    b.pts_ema_5 AS pts_ema_5_b, b.pts_ema_10 AS pts_ema_10_b,
    a.days_rest AS days_rest_a, b.days_rest AS days_rest_b, a.home AS home_a, b.home AS home_b
"""
_SAME_DAY_JOIN_CONDITION = (
    "a.league = b.league AND a.game_date = b.game_date AND a.team < b.team"
)


def training_table_sql(lines_sql: str) -> str:
    return f"""
    WITH form AS MATERIALIZED ({weighted_form_sql(lines_sql)})
    SELECT a.league, a.game_date, a.team AS team_a, b.team AS team_b,
           {format_each("a.{0} AS {0}_a", TEAM_STATS)}, {format_each("b.{0} AS {0}_b", TEAM_STATS)},
           {INPUT_COLUMNS}, a.pts + b.pts AS total_points
    FROM form a JOIN form b ON {_SAME_DAY_JOIN_CONDITION}
    """


TRAINING_TABLE = training_table_sql(PARSED_LINES)

SEASON_TRAINING_TABLE = training_table_sql(CLEAN_LINES)

RECENT_FORM_TABLE = f"""
WITH form AS MATERIALIZED ({recursive_form_sql(RECENT_LINES)})
SELECT a.league, a.game_date, a.team AS team_a, b.team AS team_b, {INPUT_COLUMNS}
FROM form a JOIN form b ON {_SAME_DAY_JOIN_CONDITION}
"""

FIXTURES = f"""
WITH sides AS (
    SELECT league, game_id, game_date, team, coalesce(sum(pts), 0)::BIGINT AS pts
    FROM ({PARSED_LINES}) GROUP BY league, game_id, game_date, team
)
SELECT a.league, a.game_id, a.game_date, a.team AS team_a, b.team AS team_b,
       a.pts AS pts_a, b.pts AS pts_b, a.pts + b.pts AS total_points, a.pts - b.pts AS margin
FROM sides a JOIN sides b ON a.game_id = b.game_id AND {_SAME_DAY_JOIN_CONDITION}
"""

PREGAME_TABLE = f"""
WITH form AS MATERIALIZED ({weighted_form_sql(PARSED_LINES)}),
known AS MATERIALIZED (
    SELECT today.league, today.team, today.game_date, earlier.pts_ema_5, earlier.pts_ema_10,
           (today.game_date - earlier.game_date)::INT AS days_rest,
           (today.home_share > 0.5)::INT AS home
    FROM form today ASOF JOIN form earlier
      ON today.league = earlier.league AND today.team = earlier.team
     AND today.game_date > earlier.game_date
)
SELECT g.league, g.game_id, g.game_date, g.team_a, g.team_b, {INPUT_COLUMNS}, g.total_points
FROM ({FIXTURES}) g
JOIN known a ON a.league = g.league AND a.game_date = g.game_date AND a.team = g.team_a
JOIN known b ON b.league = g.league AND b.game_date = g.game_date AND b.team = g.team_b
"""

HEAD_TO_HEAD = f"""
SELECT league, team_a, team_b, team_a || '-' || team_b AS pair_key, count(*) AS n_games,
       count(*) FILTER (pts_a > pts_b) AS wins_a, count(*) FILTER (pts_a < pts_b) AS wins_b,
       avg(total_points) AS mean_total_points, max(game_date) AS last_date
FROM ({FIXTURES}) GROUP BY league, team_a, team_b
"""

HOURLY_FORM_TABLE = f"""
WITH latest AS (
    FROM box_scores WHERE player IS NOT NULL AND received_at < TIMESTAMP '2025-04-15 20:00:00'
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY received_at DESC, line_id) <= 10
), hours AS (
    SELECT league, team, date_trunc('hour', received_at) AS moment,
           coalesce(sum(pts), 0)::DOUBLE AS pts, count(*) FILTER (venue = 'Home') / count(*) AS home
    FROM latest WHERE team IS NOT NULL GROUP BY ALL
), histories AS (
    SELECT *, list(pts) OVER history AS so_far,
           coalesce(date_diff('hour', lag(moment) OVER history, moment) // 24, 0)::INT AS days_rest
    FROM hours WINDOW history AS (PARTITION BY league, team ORDER BY moment)
), sides AS (
    SELECT *, list_reduce(so_far, lambda y, x: y + (x - y) * 2 / 6) AS pts_ema_5,
              list_reduce(so_far, lambda y, x: y + (x - y) * 2 / 11) AS pts_ema_10
    FROM histories
)
SELECT league, moment, a.team AS team_a, b.team AS team_b, {INPUT_COLUMNS}
FROM sides a JOIN sides b USING (league, moment) WHERE a.team < b.team
"""

_HOURLY_LINES = (
    "SELECT * REPLACE (date_trunc('hour', received_at) AS game_date) FROM box_scores"
)

HOURLY_TRAINING_TABLE = f"""
WITH hours AS (SELECT * RENAME (game_date AS moment) FROM ({team_days_sql(_HOURLY_LINES)})),
histories AS (
    SELECT *, list(pts) OVER history AS so_far, (win_share > 0.5)::INT AS home,
           coalesce(date_diff('hour', lag(moment) OVER history, moment) // 24, 0)::INT AS days_rest
    FROM hours WINDOW history AS (PARTITION BY league, team ORDER BY moment)
), sides AS MATERIALIZED (
    SELECT * EXCLUDE (so_far),
           {weighted_ema_sql("so_far", 5)} AS pts_ema_5, {weighted_ema_sql("so_far", 10)} AS pts_ema_10
    FROM histories
)
SELECT league, moment, a.team AS team_a, b.team AS team_b,
       {format_each("a.{0} AS {0}_a", TEAM_STATS)}, {format_each("b.{0} AS {0}_b", TEAM_STATS)},
       {INPUT_COLUMNS}, a.pts + b.pts AS total_points
FROM sides a JOIN sides b USING (league, moment) WHERE a.team < b.team
"""
