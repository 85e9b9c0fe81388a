"""DuckDB SQL queries for team and player form. Weighted means are computed term by term."""

from formcast.plans import season
from formcast.plans.cleaning_sql import PARSED_LINES, format_each, number
from formcast.plans.form import CANDIDATE_SPANS
from formcast.schemas import PERCENTAGE_COLUMNS, TEAM_STATS


def weighted_ema_sql(values: str, span: int | str) -> str:
    """Build SQL for a list's EMA, weighting the last value most. Nulls only decay older weights."""
    weight_expr = f"pow(({span} - 1) / ({span} + 1), len({values}) - i)"
    mean_expr = (
        f"list_sum(list_transform({values}, lambda v, i: v * {weight_expr}))"
        f" / list_sum(list_transform({values}, lambda v, i: (v * 0 + 1) * {weight_expr}))"
    )
    return (
        f"if(list_min({values}) = list_max({values}), list_min({values}), {mean_expr})"
    )


def recursive_ema_sql(values: str, span: int) -> str:
    return f"list_reduce({values}::DOUBLE[], lambda y, x: y + (x - y) * 2 / {span + 1})"


def team_days_sql(lines_query: str) -> str:
    return f"""
    SELECT league, team, game_date, count(*) AS n_lines,
           {format_each("coalesce(sum({0}), 0)::BIGINT AS {0}", ["pts", "ast", "trb", "tov"])},
           {format_each(f"avg({number('{0}')}) AS {{0}}", PERCENTAGE_COLUMNS)},
           coalesce(sum(plus_minus), 0)::BIGINT AS plus_minus,
           count(*) FILTER (starts_with(result, 'W')) / count(*) AS win_share,
           count(*) FILTER (venue = 'Home') / count(*) AS home_share
    FROM ({lines_query}) WHERE team IS NOT NULL AND game_date IS NOT NULL
    GROUP BY league, team, game_date
    """


def _team_history_sql(lines_query: str) -> str:
    return f"""
    SELECT *, list(pts) OVER history AS so_far,
           coalesce(game_date - lag(game_date) OVER history, 0)::INT AS days_rest
    FROM ({team_days_sql(lines_query)})
    WINDOW history AS (PARTITION BY league, team ORDER BY game_date)
    """


def weighted_form_sql(lines_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (so_far), (win_share > 0.5)::INT AS home,
           {weighted_ema_sql("so_far", 5)} AS pts_ema_5, {weighted_ema_sql("so_far", 10)} AS pts_ema_10
    FROM ({_team_history_sql(lines_query)})
    """


def recursive_form_sql(lines_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (so_far), home_share AS home,
           {recursive_ema_sql("so_far", 5)} AS pts_ema_5, {recursive_ema_sql("so_far", 10)} AS pts_ema_10
    FROM ({_team_history_sql(lines_query)})
    """


TEAM_GAME_STATS = (
    f"SELECT * EXCLUDE (win_share, home_share) FROM ({team_days_sql(PARSED_LINES)})"
)

TEAM_FORM_WITH_COUNTS = f"""
SELECT league, team, game_date, n_lines, pts, pts_ema_5, pts_ema_10, days_rest, home
FROM ({weighted_form_sql(PARSED_LINES)})
"""

TEAM_FORM = f"SELECT * EXCLUDE (n_lines) FROM ({TEAM_FORM_WITH_COUNTS})"

RECURSIVE_TEAM_FORM = f"""
SELECT league, team, game_date, pts, pts_ema_5, pts_ema_10, home
FROM ({recursive_form_sql(PARSED_LINES)})
"""

SPAN_ERRORS = f"""
WITH days AS (SELECT pts, so_far[:-2] AS earlier FROM ({_team_history_sql(PARSED_LINES)})),
misses AS (
    SELECT span, {weighted_ema_sql("earlier", "span")} - pts AS miss
    FROM unnest({list(CANDIDATE_SPANS)}) AS spans(span) LEFT JOIN days ON true
)
SELECT span, count(miss) AS n_forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY span
"""

TEAM_COVERAGE = f"""
SELECT league, team, count(*) AS n_lines, count(DISTINCT player) AS n_players,
       count(DISTINCT game_date) AS n_dates,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM ({PARSED_LINES}) WHERE team IS NOT NULL GROUP BY league, team
"""

_PLAYER_LINES = (
    f"SELECT * FROM ({PARSED_LINES}) WHERE player IS NOT NULL AND game_date IS NOT NULL"
)
_RECENCY = (
    "(row_number() OVER (PARTITION BY player ORDER BY game_date DESC, line_id))::INT"
)

RECENT_LINES = f"""
SELECT *, {_RECENCY} AS recency FROM ({_PLAYER_LINES})
WHERE game_date <= DATE '{season.AS_OF}' QUALIFY recency <= 10
"""

LATEST_DISTINCT_LINES = f"""
SELECT player, {_RECENCY} AS recency, line_id, league, team, game_date, pts
FROM (SELECT DISTINCT * FROM ({_PLAYER_LINES})) QUALIFY recency <= 10
"""


def _ema_update_sql(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow({span - 1} / {span + 1}, gap)"
    updated_ema = f"({decay} * pts_ema_{span} + {alpha} * pts) / ({decay} + {alpha})"
    return f"coalesce({updated_ema}, pts_ema_{span}, pts)"


RECENT_PLAYER_FORM = f"""
WITH RECURSIVE recent AS MATERIALIZED ({RECENT_LINES}),
smoothed(player, recency, pts_ema_5, pts_ema_10, gap) AS (
    SELECT player, recency, pts::DOUBLE, pts::DOUBLE, 1 FROM recent WHERE recency = 1
    UNION ALL
    SELECT recent.player, recent.recency, {_ema_update_sql(5)}, {_ema_update_sql(10)},
           CASE WHEN pts IS NULL THEN gap + 1 ELSE 1 END
    FROM smoothed
    JOIN recent ON recent.player = smoothed.player AND recent.recency = smoothed.recency + 1
)
SELECT player, recency, line_id, league, team, game_date, pts, pts_ema_5, pts_ema_10,
       coalesce(game_date - lag(game_date) OVER newest_first, 0)::INT AS days_rest,
       coalesce(venue = 'Home', false)::INT AS home
FROM recent JOIN smoothed USING (player, recency)
WINDOW newest_first AS (PARTITION BY player ORDER BY recency)
"""

RECENT_TEAM_ROLLUP = f"""
SELECT league, team, game_date, count(*) AS n_lines, coalesce(sum(pts), 0)::BIGINT AS pts,
       {format_each("avg({0}) AS {0}", ["pts_ema_5", "pts_ema_10", "days_rest", "home"])}
FROM ({RECENT_PLAYER_FORM}) WHERE team IS NOT NULL GROUP BY league, team, game_date
"""

# The window is capped at 250 preceding rows, whose weight decays below 1e-21 of a non-null current row.
PLAYER_HISTORY = f"""
WITH listed AS (
    SELECT line_id, player, game_date, pts,
           list(pts) OVER (PARTITION BY player ORDER BY game_date, line_id ROWS 250 PRECEDING) AS xs
    FROM (SELECT DISTINCT * FROM ({_PLAYER_LINES}))
),
at_known AS (
    SELECT * EXCLUDE (xs),
           CASE WHEN pts IS NOT NULL THEN {weighted_ema_sql("xs", 5)} END AS mean_5,
           CASE WHEN pts IS NOT NULL THEN {weighted_ema_sql("xs", 10)} END AS mean_10
    FROM listed
)
SELECT line_id, player, game_date, pts,
       last_value(mean_5 IGNORE NULLS) OVER history AS pts_ema_5,
       last_value(mean_10 IGNORE NULLS) OVER history AS pts_ema_10,
       coalesce(game_date - lag(game_date) OVER history, 0)::INT AS days_rest
FROM at_known WINDOW history AS (PARTITION BY player ORDER BY game_date, line_id)
"""

FIRST_ENTRIES = f"""
SELECT league, team, game_date, player, min(line_id) AS line_id,
       {format_each("first({0} ORDER BY line_id) AS {0}", TEAM_STATS)},
       count(*) AS n_rows, count(DISTINCT line_id) AS n_entries,
       count(DISTINCT pts) > 1 AS pts_conflict
FROM ({_PLAYER_LINES}) WHERE team IS NOT NULL GROUP BY league, team, game_date, player
"""

NUMBERED_LINES = f"""
SELECT row_number() OVER (ORDER BY player NULLS LAST, game_date DESC NULLS LAST, line_id) AS row_no,
       player, game_date, line_id, league, team, pts
FROM ({PARSED_LINES})
"""

SCORING_TABLE = f"""
SELECT row_number() OVER (
           ORDER BY league DESC, avg(pts) DESC NULLS LAST, player, team DESC NULLS LAST) AS row_no,
       league, team, player, count(*) AS n_lines, coalesce(sum(pts), 0)::BIGINT AS pts,
       avg(pts) AS mean_pts
FROM (SELECT DISTINCT * FROM ({_PLAYER_LINES})) WHERE year(game_date) >= {season.YEAR}
GROUP BY league, team, player
"""

POINT_IN_TIME_FORM = f"""
WITH forecasts AS (
    SELECT DISTINCT forecast_id, league, team, game_date, issued_at FROM forecast_log
), days AS (
    SELECT forecast_id, line.game_date AS day, count(*) AS n_lines,
           count(*) FILTER (received_at < issued_at) AS n,
           coalesce(sum(pts) FILTER (received_at < issued_at), 0) AS pts
    FROM forecasts JOIN ({PARSED_LINES}) line USING (league, team)
    WHERE line.game_date < forecasts.game_date GROUP BY forecast_id, day
), histories AS (
    SELECT forecast_id, sum(n) AS known, sum(n_lines - n) AS late,
           max(day) FILTER (n > 0) AS last_game_date, list(pts ORDER BY day) FILTER (n > 0) AS xs
    FROM days GROUP BY forecast_id
)
SELECT forecasts.*, coalesce(known, 0)::BIGINT AS n_known, coalesce(late, 0)::BIGINT AS n_late,
       last_game_date, {weighted_ema_sql("xs", 5)} AS pts_ema_5,
       {weighted_ema_sql("xs", 10)} AS pts_ema_10, (game_date - last_game_date)::INT AS days_rest
FROM forecasts LEFT JOIN histories USING (forecast_id)
"""
