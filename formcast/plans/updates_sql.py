"""DuckDB SQL queries for the expected table contents after incremental updates."""

from formcast.plans.cleaning_sql import PARSED_LINES, format_each, parse_date_sql
from formcast.plans.matchups_sql import TRAINING_TABLE, training_table_sql
from formcast.plans.updates import NEW_LINES_FROM
from formcast.schemas import MATCHUP_KEY, MATCHUP_INPUTS

CURRENT_LINES = f"""
SELECT league, team, game_date, player, * EXCLUDE (league, team, game_date, player)
FROM ({PARSED_LINES})
WHERE player IS NOT NULL AND team IS NOT NULL AND game_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY league, team, game_date, player ORDER BY received_at DESC, line_id DESC
) = 1
"""

MISSING_KEY_LINES = f"""
SELECT DISTINCT * FROM box_scores
WHERE player IS NULL OR team IS NULL OR {parse_date_sql("game_date")} IS NULL
"""

_OLD_LINES = f"{PARSED_LINES} WHERE received_at < DATE '{NEW_LINES_FROM}'"

REFRESHED_MATCHUPS = f"""
WITH first_news AS (
    SELECT league, team, min(game_date) AS since FROM ({PARSED_LINES})
    WHERE received_at >= DATE '{NEW_LINES_FROM}' GROUP BY league, team
)
SELECT {format_each("m.{0}", [*MATCHUP_KEY, *MATCHUP_INPUTS, "total_points"])},
       CASE WHEN stored.total_points IS NULL THEN 'inserted'
            WHEN a.since <= m.game_date OR b.since <= m.game_date THEN 'revised'
            ELSE 'kept' END AS change_kind
FROM ({TRAINING_TABLE}) m
LEFT JOIN ({training_table_sql(_OLD_LINES)}) stored USING (league, game_date, team_a, team_b)
LEFT JOIN first_news a ON a.league = m.league AND a.team = m.team_a
LEFT JOIN first_news b ON b.league = m.league AND b.team = m.team_b
"""
