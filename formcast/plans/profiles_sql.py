"""DuckDB SQL queries for exploratory statistics."""

from formcast.features.matchups import TRAINING_COLUMNS
from formcast.plans.cleaning_sql import format_each, number
from formcast.plans.matchups_sql import TRAINING_TABLE
from formcast.plans.profiles import CHARTED
from formcast.schemas import BOX_SCORES, MATCHUP_KEY, PLAYER_STATS


def bin_number_sql(column: str, partition_by: str) -> str:
    low, high = (
        f"{agg}({column}) OVER (PARTITION BY {partition_by})" for agg in ("min", "max")
    )
    bin_expr = f"least(floor(({column} - {low}) * 20 / ({high} - {low})) + 1, 20)"
    return f"(CASE WHEN {high} > {low} THEN {bin_expr} ELSE 1 END)::INT"


_CHARTED_VALUES = f"""
SELECT unnest({list(CHARTED)}) AS feature, unnest([{format_each("{0}::DOUBLE", CHARTED)}]) AS v
FROM ({TRAINING_TABLE})
"""

HISTOGRAMS = f"""
WITH charted AS MATERIALIZED ({_CHARTED_VALUES}),
ranges AS (
    SELECT feature, if(min(v) = max(v), 0.5, 0) AS margin,
           min(v) - margin AS low, max(v) + margin AS high
    FROM charted GROUP BY feature
),
bins AS (
    SELECT feature, bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 20 AS lower_edge,
           low + (high - low) * bin_no / 20 AS upper_edge
    FROM ranges, range(1, 21) AS numbers(bin_no)
)
SELECT feature, bin_no, lower_edge, upper_edge,
       count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 20)) AS n_rows
FROM bins JOIN charted USING (feature) GROUP BY ALL
"""

EXACT_DENSITIES = f"""
WITH charted AS MATERIALIZED ({_CHARTED_VALUES}),
curves AS (
    SELECT feature, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
    FROM charted GROUP BY feature HAVING low < high
),
points AS (
    SELECT feature, point_no::INT AS point_no, low + (high - low) * (point_no - 1) / 199 AS x,
           bandwidth
    FROM curves, range(1, 201) AS numbers(point_no)
)
SELECT feature, point_no, x, bandwidth,
       avg(exp(-0.5 * pow((x - v) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN charted USING (feature) GROUP BY ALL
"""

HOME_FLAG_BALANCE = f"""
SELECT home_a, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({TRAINING_TABLE}) GROUP BY home_a
"""


def _correlations_sql(
    source_sql: str, columns, group_keys_sql: str, comparison_op: str
) -> str:
    return f"""
    WITH names AS (
        SELECT unnest({list(columns)}) AS name, unnest(range(1, {len(columns) + 1})) AS place
    ),
    cells AS MATERIALIZED (
        SELECT {group_keys_sql} [{format_each(number("{0}"), columns)}]::DOUBLE[] AS v FROM ({source_sql})
    ),
    pairs AS (
        SELECT {group_keys_sql} a.name AS column_a, b.name AS column_b,
               v[a.place] + 0 * v[b.place] AS x, v[b.place] + 0 * v[a.place] AS y
        FROM names a JOIN names b ON a.name {comparison_op} b.name
        {"" if group_keys_sql else "LEFT"} JOIN cells ON true
    )
    SELECT {group_keys_sql} column_a, column_b, count(x) AS n_rows,
           CASE WHEN stddev_pop(x) > 1e-13 * abs(avg(x)) AND stddev_pop(y) > 1e-13 * abs(avg(y))
                THEN corr(x, y) END AS r
    FROM pairs GROUP BY ALL
    """


MATCHUP_CORRELATIONS = _correlations_sql(
    TRAINING_TABLE, TRAINING_COLUMNS[len(MATCHUP_KEY) :], "", "<="
)

PLAYER_STAT_CORRELATIONS = _correlations_sql(
    "FROM box_scores", PLAYER_STATS, "league,", "<"
)

_QUARTILES = """
    quantile_cont(total_points, 0.25) AS q1, quantile_cont(total_points, 0.5) AS median,
    quantile_cont(total_points, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
"""

BOX_PLOT = f"""
WITH totals AS MATERIALIZED (SELECT total_points FROM ({TRAINING_TABLE}))
SELECT count(*) AS n_rows, q1, median, q3,
       min(total_points) FILTER (total_points >= lower_fence) AS lower_whisker,
       max(total_points) FILTER (total_points <= upper_fence) AS upper_whisker,
       count(*) FILTER (total_points < lower_fence) AS n_low,
       count(*) FILTER (total_points > upper_fence) AS n_high
FROM totals, (SELECT {_QUARTILES} FROM totals) GROUP BY q1, median, q3
"""

LEAGUE_OUTLIERS = f"""
WITH totals AS MATERIALIZED (SELECT {", ".join(MATCHUP_KEY)}, total_points FROM ({TRAINING_TABLE}))
SELECT totals.*, lower_fence, upper_fence,
       if(total_points < lower_fence, 'low', 'high') AS direction
FROM totals JOIN (SELECT league, {_QUARTILES} FROM totals GROUP BY league) USING (league)
WHERE total_points NOT BETWEEN lower_fence AND upper_fence
"""


def _missing_counts_sql(table_name: str, source_sql: str, columns) -> str:
    column_exprs = [number(name) if name in PLAYER_STATS else name for name in columns]
    return f"""
    SELECT '{table_name}' AS table_name, unnest({list(columns)}) AS column_name, count(*) AS n_rows,
           unnest([{format_each("count(*) - count({0})", column_exprs)}]) AS n_missing
    FROM ({source_sql})
    """


MISSING_COUNTS = f"""
{_missing_counts_sql("box_scores", "FROM box_scores", BOX_SCORES.names)}
UNION ALL
{_missing_counts_sql("matchup_features", TRAINING_TABLE, TRAINING_COLUMNS)}
"""

GRID_COUNTS = f"""
WITH points AS (
    SELECT unnest(['ema_5', 'days_rest']) AS feature,
           unnest([pts_ema_5_a + pts_ema_5_b, days_rest_a + days_rest_b]) AS x, total_points AS y
    FROM ({TRAINING_TABLE})
)
SELECT feature, x_bin, y_bin, count(*) AS n_rows, avg(x) AS mean_x, avg(y) AS mean_y
FROM (
    SELECT *, {bin_number_sql("x", "feature")} AS x_bin, {bin_number_sql("y", "feature")} AS y_bin
    FROM points
)
GROUP BY ALL
"""

_NUMERIC_COLUMNS = list(TRAINING_COLUMNS[len(MATCHUP_KEY) :])

COLUMN_SUMMARIES = f"""
WITH cells AS MATERIALIZED (
    SELECT unnest({_NUMERIC_COLUMNS}) AS column_name, unnest([{format_each("{0}::DOUBLE", _NUMERIC_COLUMNS)}]) AS x
    FROM ({TRAINING_TABLE})
), fences AS (
    SELECT column_name, {_QUARTILES.replace("total_points", "x")}
    FROM unnest({_NUMERIC_COLUMNS}) AS names(column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS min_value,
       min(x) FILTER (x >= lower_fence - 1e-9) AS lower_whisker, q1, median, q3,
       max(x) FILTER (x <= upper_fence + 1e-9) AS upper_whisker, max(x) AS max_value,
       count(*) FILTER (x < lower_fence - 1e-9) AS n_low,
       count(*) FILTER (x > upper_fence + 1e-9) AS n_high
FROM fences LEFT JOIN cells USING (column_name) GROUP BY column_name, q1, median, q3
"""
