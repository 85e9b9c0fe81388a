"""DuckDB SQL for prediction intervals on logged forecasts, computed from sorted absolute errors."""

from formcast.plans.baselines import TEST_GAMES_FROM
from formcast.plans.cleaning_sql import number
from formcast.plans.form_sql import TEAM_GAME_STATS

_RADIUS = "list(miss ORDER BY miss)[((count(*) + 1) * 90 + 99) // 100] AS radius"

LOGGED_INTERVALS = f"""
WITH outcomes AS MATERIALIZED (
    SELECT forecast_id, model_name, league, team, game_date,
           {number("predicted_pts")} AS centre, pts
    FROM (SELECT DISTINCT * FROM forecast_log)
    LEFT JOIN ({TEAM_GAME_STATS}) USING (league, team, game_date)
), misses AS (
    SELECT model_name, league, abs(centre - pts) AS miss FROM outcomes
    WHERE game_date < DATE '{TEST_GAMES_FROM}' AND miss IS NOT NULL
), overall AS (SELECT {_RADIUS} FROM misses),
by_model AS (SELECT model_name, {_RADIUS} FROM misses GROUP BY model_name),
by_league AS (SELECT model_name, league, {_RADIUS} FROM misses GROUP BY model_name, league),
later AS (
    SELECT outcomes.*, coalesce(by_league.radius, by_model.radius, (FROM overall)) AS reach
    FROM outcomes LEFT JOIN by_league USING (model_name, league)
    LEFT JOIN by_model USING (model_name) WHERE game_date >= DATE '{TEST_GAMES_FROM}'
)
SELECT forecast_id, model_name, league, team, game_date, centre AS predicted_pts,
       centre - reach AS low, centre + reach AS high, pts, pts BETWEEN low AND high AS covered
FROM later
"""
