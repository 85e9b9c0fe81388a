"""DuckDB reference SQL for the model-independent part of the daily forecasts."""

from formcast.plans import season
from formcast.plans.cleaning_sql import CLEAN_LINES
from formcast.plans.exports_sql import ROWS_CLEANED_BY_RULES, VALIDATION_REPORT

REQUESTED_SEASON_POINTS = f"""
SELECT request_id, league, team, count(*) AS n_lines, sum(pts)::BIGINT AS actual_pts
FROM (SELECT DISTINCT request_id, league, unnest(teams) AS team FROM forecast_requests)
JOIN ({CLEAN_LINES}) USING (league, team)
GROUP BY request_id, league, team
"""

LATEST_EXPORT_POINTS = f"""
WITH chosen AS (
    SELECT export_id, box_exports.dataset
    FROM box_exports JOIN ({VALIDATION_REPORT}) USING (export_id)
    WHERE accepted AND exported_at::DATE <= DATE '{season.RUN_DATE}'
    QUALIFY row_number() OVER (
        PARTITION BY box_exports.dataset ORDER BY exported_at DESC, export_id DESC
    ) = 1
)
SELECT dataset, team, export_id, count(*) AS n_lines, sum(pts)::BIGINT AS actual_pts
FROM ({ROWS_CLEANED_BY_RULES}) JOIN chosen USING (export_id) GROUP BY ALL
"""
