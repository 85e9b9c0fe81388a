"""DuckDB reference SQL for box-score cleaning, and fragments shared by the other SQL modules."""

from formcast.plans import season
from formcast.schemas import BOX_SCORES, PLAYER_STATS


def parse_date_sql(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def number(column: str) -> str:
    """Return a SQL expression that converts NaN in the column to null."""
    return f"CASE WHEN NOT isnan({column}::DOUBLE) THEN {column} END"


def format_each(template: str, names) -> str:
    return ", ".join(template.format(name) for name in names)


ZERO_FILL_TEMPLATE = f"coalesce({number('{0}')}, 0)"

PARSED_LINES = (
    f"SELECT * REPLACE ({parse_date_sql('game_date')} AS game_date) FROM box_scores"
)

CLEAN_LINES = f"""
SELECT line_id, league, coalesce(game_id, 0) AS game_id, game_date,
       {format_each("coalesce({0}, '0') AS {0}", ["player", "team", "result", "venue"])},
       {format_each(ZERO_FILL_TEMPLATE + " AS {0}", PLAYER_STATS)},
       received_at
FROM (SELECT DISTINCT * FROM ({PARSED_LINES}) WHERE year(game_date) >= {season.YEAR})
"""

SEASON_SNAPSHOT = f"""
SELECT * EXCLUDE (line_id), DATE '{season.RUN_DATE}' AS run_date FROM ({CLEAN_LINES})
"""

_MISSING_CELL_COUNT = " + ".join(
    f"({number(name) if name in PLAYER_STATS else name} IS NULL)::INT"
    for name in BOX_SCORES.names
)

CLEANING_AUDIT = f"""
WITH parsed AS ({PARSED_LINES}),
season AS (SELECT * FROM parsed WHERE year(game_date) >= {season.YEAR}),
kept AS (SELECT DISTINCT * FROM season)
SELECT (SELECT count(*) FROM parsed) AS rows_read,
       (SELECT count(*) FROM parsed WHERE game_date IS NULL) AS rows_bad_date,
       (SELECT count(*) FROM parsed WHERE year(game_date) < {season.YEAR}) AS rows_too_old,
       (SELECT count(*) FROM season) - (SELECT count(*) FROM kept) AS rows_deduplicated,
       (SELECT count(*) FROM kept) AS rows_out,
       (SELECT count(*) FROM box_scores)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM box_scores)) AS raw_duplicates,
       'line_id' AS columns_removed,
       (SELECT coalesce(sum({_MISSING_CELL_COUNT}), 0)::BIGINT FROM kept) AS null_cells_before,
       (SELECT coalesce(sum({_MISSING_CELL_COUNT}), 0)::BIGINT FROM ({CLEAN_LINES})) AS null_cells_after
"""

DATE_REPORT = f"""
WITH judged AS (
    SELECT league, line_id, game_date AS written, {parse_date_sql("game_date")} AS parsed,
           written IS NOT NULL AND parsed IS NULL AS malformed
    FROM box_scores
)
SELECT league, count(*) AS n_lines,
       count(*) FILTER (written IS NULL) AS n_missing,
       count(*) FILTER (malformed) AS n_malformed,
       min(line_id) FILTER (malformed) AS first_bad_line_id,
       first(written ORDER BY line_id) FILTER (malformed) AS first_bad_text,
       year(min(parsed))::INT AS first_year, year(max(parsed))::INT AS last_year,
       NOT bool_or(malformed) AS passes
FROM judged GROUP BY league
"""
