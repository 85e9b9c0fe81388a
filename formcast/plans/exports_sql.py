"""DuckDB SQL queries for CSV exports and their snapshots."""

from formcast.plans import season
from formcast.plans.cleaning_sql import format_each, parse_date_sql
from formcast.sources.exports import REQUIRED_HEADERS, EXPORT_ROW_SCHEMA

_CELL_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null')"
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"

_FILES_AND_LINES_CTES = f"""
texts AS (
    SELECT export_id,
           list_filter(
               regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n'),
               lambda line: line <> ''
           ) AS all_lines
    FROM box_exports
),
split AS MATERIALIZED (
    SELECT export_id, line_no, line,
           CASE WHEN regexp_full_match(line || ',', '(?:{_CELL_PATTERN})+') THEN list_transform(
               regexp_extract_all(line || ',', '{_CELL_PATTERN}', 1),
               lambda c: CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END
           ) END AS cells
    FROM (
        SELECT export_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
        FROM texts
    )
),
files AS MATERIALIZED (
    SELECT export_id, dataset, exported_at,
           coalesce(list_transform(cells, lambda c: if(c = '', 'Unnamed: 0', c)), []) AS headers
    FROM box_exports LEFT JOIN (SELECT * FROM split WHERE line_no = 1) USING (export_id)
),
lines AS MATERIALIZED (
    SELECT split.*, headers, coalesce(len(cells) = len(headers), false) AS unbroken
    FROM split JOIN files USING (export_id) WHERE line_no > 1
)
"""


def _cell_sql(header: str) -> str:
    return f"cells[list_position(headers, '{header}')]"


def _text_cell_sql(header: str) -> str:
    return f"CASE WHEN {_cell_sql(header)} NOT IN {_NULL_MARKERS} THEN {_cell_sql(header)} END"


def _numeric_cell_sql(header: str, sql_type: str = "BIGINT") -> str:
    cell_expr = _cell_sql(header)
    pattern = _INTEGER if sql_type == "BIGINT" else _DECIMAL
    return f"CASE WHEN regexp_full_match({cell_expr}, '{pattern}') THEN try_cast({cell_expr} AS {sql_type}) END"


TYPED_ROWS = f"""
WITH {_FILES_AND_LINES_CTES}
SELECT export_id, {_numeric_cell_sql("Unnamed: 0")} AS row_index, {parse_date_sql(_cell_sql("Date"))} AS game_date,
       {_text_cell_sql("Player")} AS player, {_text_cell_sql("Team")} AS team, {_text_cell_sql("Result")} AS result,
       {_text_cell_sql("Home/Away")} AS venue, {_numeric_cell_sql("PTS")} AS pts, {_numeric_cell_sql("AST")} AS ast,
       {_numeric_cell_sql("TRB")} AS trb, {_numeric_cell_sql("TOV")} AS tov, {_numeric_cell_sql("FG%", "DOUBLE")} AS fg_pct,
       {_numeric_cell_sql("3P%", "DOUBLE")} AS tp_pct, {_numeric_cell_sql("FT%", "DOUBLE")} AS ft_pct,
       {_numeric_cell_sql("+/-")} AS plus_minus
FROM lines WHERE unbroken
"""


def _zero_filled_cell_sql(header: str, sql_type: str) -> str:
    value_expr = (
        _text_cell_sql(header)
        if sql_type == "VARCHAR"
        else _numeric_cell_sql(header, sql_type)
    )
    return f"if(list_contains(headers, '{header}'), coalesce({value_expr}, '0'::{sql_type}), NULL)"


ROWS_CLEANED_BY_RULES = f"""
WITH {_FILES_AND_LINES_CTES},
respelled AS (
    SELECT DISTINCT export_id, headers, cells, regexp_replace(
        regexp_replace({_cell_sql("Date")},
                       '^(.{{4}}-..-..) ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}$', '\\1'),
        '^(..)/(..)/(.{{4}})$', '\\3-\\2-\\1') AS day
    FROM lines WHERE unbroken
)
SELECT export_id, {parse_date_sql("day")} AS game_date,
       {_zero_filled_cell_sql("Player", "VARCHAR")} AS player, {_zero_filled_cell_sql("Team", "VARCHAR")} AS team,
       {_zero_filled_cell_sql("Result", "VARCHAR")} AS result, {_zero_filled_cell_sql("Home/Away", "VARCHAR")} AS venue,
       {_zero_filled_cell_sql("PTS", "BIGINT")} AS pts, {_zero_filled_cell_sql("AST", "BIGINT")} AS ast,
       {_zero_filled_cell_sql("TRB", "BIGINT")} AS trb, {_zero_filled_cell_sql("TOV", "BIGINT")} AS tov,
       {_zero_filled_cell_sql("FG%", "DOUBLE")} AS fg_pct, {_zero_filled_cell_sql("3P%", "DOUBLE")} AS tp_pct,
       {_zero_filled_cell_sql("FT%", "DOUBLE")} AS ft_pct, {_zero_filled_cell_sql("MP", "DOUBLE")} AS mp,
       coalesce(array_to_string(list_filter(
           ['Unnamed: 0', 'Notes', '+/-', 'Rk'], lambda junk: list_contains(headers, junk)
       ), ','), '') AS columns_removed
FROM respelled WHERE year(game_date) >= {season.YEAR}
"""

BROKEN_LINES = f"""
WITH {_FILES_AND_LINES_CTES}
SELECT export_id, (line_no - 1)::INT AS line_no, line,
       if(cells IS NULL, 'open_quote', 'cell_count') AS reason
FROM lines WHERE NOT unbroken
"""

COLUMN_TYPES = f"""
WITH {_FILES_AND_LINES_CTES},
named AS (
    SELECT export_id, generate_subscripts(headers, 1)::INT AS column_no,
           unnest(headers) AS column_name
    FROM files
),
found AS (
    SELECT * FROM (
        SELECT export_id, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
        FROM lines WHERE unbroken
    ) WHERE cell NOT IN {_NULL_MARKERS}
)
SELECT export_id, named.column_no, column_name, count(cell) AS n_values,
       CASE WHEN bool_and(regexp_full_match(cell, '{_INTEGER}')) THEN 'bigint'
            WHEN NOT bool_and(regexp_full_match(cell, '{_DECIMAL}')) THEN 'string'
            ELSE 'double' END AS inferred_type,
       inferred_type <> 'string' AND column_name NOT IN ('PTS', 'Unnamed: 0') AS is_input
FROM named LEFT JOIN found USING (export_id, column_no)
GROUP BY export_id, named.column_no, column_name
"""

VALIDATION_REPORT = f"""
WITH {_FILES_AND_LINES_CTES},
counts AS (
    SELECT export_id, count(*) AS seen, count(*) FILTER (NOT unbroken) AS broken,
           count(*) FILTER (unbroken AND {parse_date_sql(_cell_sql("Date"))} IS NULL) AS undated
    FROM lines GROUP BY export_id
)
SELECT export_id, dataset, coalesce(seen, 0) AS n_lines, coalesce(broken, 0) AS n_broken,
       coalesce(undated, 0) AS n_bad_dates,
       coalesce(list_aggregate(
           list_filter({list(REQUIRED_HEADERS)}, lambda h: NOT list_contains(headers, h)),
           'string_agg', ','
       ), '') AS missing_columns,
       missing_columns = '' AND n_lines > n_broken AS accepted
FROM files LEFT JOIN counts USING (export_id)
"""

SNAPSHOT_ROWS = f"""
WITH chosen AS (
    SELECT export_id, box_exports.dataset, exported_at::DATE AS run_date
    FROM box_exports JOIN ({VALIDATION_REPORT}) USING (export_id) WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY box_exports.dataset, run_date ORDER BY exported_at DESC, export_id DESC
    ) = 1
)
SELECT dataset, run_date, game_date,
       {format_each("coalesce({0}, '0') AS {0}", EXPORT_ROW_SCHEMA.names[1:])}
FROM (SELECT DISTINCT * FROM ({TYPED_ROWS}) WHERE year(game_date) >= {season.YEAR})
JOIN chosen USING (export_id)
"""

LATEST_SNAPSHOT_ROWS = f"""
SELECT * FROM ({SNAPSHOT_ROWS}) WHERE run_date <= DATE '{season.AS_OF}'
QUALIFY run_date = max(run_date) OVER (PARTITION BY dataset)
"""

SNAPSHOT_CHANGES = f"""
WITH held AS MATERIALIZED ({SNAPSHOT_ROWS}),
listed AS (
    SELECT dataset, run_date, count(*) AS n_rows,
           lag(run_date) OVER (PARTITION BY dataset ORDER BY run_date) AS previous_run_date
    FROM held GROUP BY dataset, run_date
),
balances AS (
    SELECT dataset, run_date, sum(sign) AS excess
    FROM (
        SELECT *, 1 AS sign FROM held
        UNION ALL
        SELECT held.* REPLACE (listed.run_date AS run_date), -1
        FROM held JOIN listed
          ON held.dataset = listed.dataset AND held.run_date = listed.previous_run_date
    )
    GROUP BY dataset, run_date, {", ".join(EXPORT_ROW_SCHEMA.names)}
)
SELECT dataset, run_date, previous_run_date, n_rows,
       sum(greatest(excess, 0))::BIGINT AS n_added, sum(greatest(-excess, 0))::BIGINT AS n_removed
FROM listed JOIN balances USING (dataset, run_date) GROUP BY ALL
"""
