"""DuckDB SQL queries for scoring with saved models and evaluating logged forecasts."""

from formcast.plans import season
from formcast.plans.cleaning_sql import (
    PARSED_LINES,
    ZERO_FILL_TEMPLATE,
    format_each,
    number,
)
from formcast.plans.feed_sql import CURRENT_GAMES
from formcast.plans.form_sql import TEAM_FORM, TEAM_GAME_STATS
from formcast.plans.matchups_sql import INPUT_COLUMNS, RECENT_FORM_TABLE
from formcast.plans.profiles_sql import bin_number_sql
from formcast.schemas import MATCHUP_INPUTS, PLAYER_INPUTS


def _predictions_sql(
    source_sql: str, columns, model_name: str, hidden_layers: int
) -> str:
    """Return SQL that adds a saved model's ``prediction``; its features must be in ``columns``."""
    raw_value = f"([{format_each(ZERO_FILL_TEMPLATE, columns)}]::DOUBLE[])[list_position({list(columns)}, feature)]"
    input_layer_sql = f"""
    SELECT r.*, list_transform(features, lambda feature, i: ({raw_value} - means[i]) / scales[i]) AS units
    FROM ({source_sql}) r, saved_scalers WHERE model_name = '{model_name}'
    """
    ctes = [
        f"step_0 AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({input_layer_sql}))"
    ]
    for layer_no in range(1, hidden_layers + 2):
        pre_activation = "bias + list_dot_product(weights, units)"
        activation = (
            f"greatest({pre_activation}, 0)"
            if layer_no <= hidden_layers
            else pre_activation
        )
        ctes.append(f"""
        step_{layer_no} AS (
            SELECT row_id, list({activation} ORDER BY unit) AS units
            FROM step_{layer_no - 1}, (
                SELECT unnest(layers[{layer_no}].weights::DOUBLE[][]) AS weights,
                       unnest(layers[{layer_no}].biases::DOUBLE[]) AS bias,
                       generate_subscripts(layers[{layer_no}].biases, 1) AS unit
                FROM saved_networks WHERE model_name = '{model_name}'
            )
            GROUP BY row_id
        )""")
    return f"""
    WITH {", ".join(ctes)}
    SELECT step_0.* EXCLUDE (units, row_id), answer.units[1] AS prediction
    FROM step_0 JOIN step_{hidden_layers + 1} answer USING (row_id)
    """


_DISTINCT_LINES = "SELECT DISTINCT * FROM box_scores"
_FEATURE_INDEX_TEMPLATE = "[list_position(features, '{0}')]"
_DEEP_FEATURE_ORDER = (
    "mp fga tpa fta fg_pct tp_pct ft_pct trb ast tov plus_minus".split()
)

SCALED_LINES = f"""
SELECT line_id, coalesce(pts, 0)::FLOAT AS label,
       {format_each(f"(({ZERO_FILL_TEMPLATE} - means{_FEATURE_INDEX_TEMPLATE}) / scales{_FEATURE_INDEX_TEMPLATE})::FLOAT AS {{0}}", _DEEP_FEATURE_ORDER)}
FROM ({_DISTINCT_LINES}), saved_scalers WHERE model_name = 'player_deep'
"""

SCORED_LINES = f"""
SELECT line_id, league, team, player, pts, prediction AS predicted_pts
FROM ({_predictions_sql(_DISTINCT_LINES, PLAYER_INPUTS, "player_deep", 3)})
"""

SCORED_LINE_ERRORS = f"""
SELECT league, count(*) AS n_rows, count(pts) AS n_scored, avg(abs(predicted_pts - pts)) AS mae,
       avg(pow(predicted_pts - pts, 2)) AS mse, sqrt(mse) AS rmse, avg(predicted_pts - pts) AS bias,
       if(min(pts) < max(pts), 1 - mse / var_pop(pts), (mse = 0)::DOUBLE) AS r2
FROM ({SCORED_LINES}) GROUP BY league
"""

SCORED_LINE_CALIBRATION = f"""
SELECT bin_no, count(*) AS n_rows, min(pts) AS min_actual, max(pts) AS max_actual,
       avg(pts) AS mean_actual, avg(predicted_pts) AS mean_predicted,
       avg(pts - predicted_pts) AS mean_residual
FROM (SELECT *, {bin_number_sql("pts", "true")} AS bin_no FROM ({SCORED_LINES}) WHERE pts IS NOT NULL)
GROUP BY bin_no
"""

SCORED_MATCHUPS = f"""
SELECT league, game_date, team_a, team_b, prediction AS predicted_total
FROM ({_predictions_sql(RECENT_FORM_TABLE, MATCHUP_INPUTS, "matchup_compact", 2)})
"""

_COMPACT_MODEL_SCORED_LINES = _predictions_sql(
    PARSED_LINES, PLAYER_INPUTS, "player_compact", 2
)

REQUESTED_FORECASTS = f"""
SELECT request_id, league, team, n_lines, predicted_points
FROM (SELECT DISTINCT request_id, league, unnest(teams) AS team FROM forecast_requests)
JOIN (
    SELECT league, team, count(*) AS n_lines, round(sum(prediction), 2) AS predicted_points
    FROM ({_COMPACT_MODEL_SCORED_LINES}) GROUP BY league, team
) USING (league, team)
"""

_ROSTER_MEANS = f"""
SELECT league, team, player, max(game_date) AS last_game_date, count(*) AS n_lines,
       {format_each(f"avg({ZERO_FILL_TEMPLATE}) AS {{0}}", PLAYER_INPUTS)}
FROM (
    FROM (SELECT DISTINCT * FROM ({PARSED_LINES}))
    WHERE player IS NOT NULL AND team IS NOT NULL AND game_date <= DATE '{season.AS_OF}'
    QUALIFY row_number() OVER (
        PARTITION BY league, team, player ORDER BY game_date DESC, line_id) <= 10
)
GROUP BY league, team, player
QUALIFY max(game_date) = max(max(game_date)) OVER (PARTITION BY league, team)
"""

ROSTER_FORECASTS = f"""
SELECT league, team, player, last_game_date, n_lines, prediction AS predicted_pts,
       sum(prediction) OVER (PARTITION BY league, team) AS team_predicted_pts
FROM ({_predictions_sql(_ROSTER_MEANS, PLAYER_INPUTS, "player_compact", 2)})
"""

DAILY_TEAM_FORECASTS = f"""
SELECT league, team, game_date, count(*) AS n_lines, coalesce(sum(pts), 0)::BIGINT AS actual_pts,
       sum(prediction) AS predicted_points
FROM ({_COMPACT_MODEL_SCORED_LINES}) WHERE team IS NOT NULL AND game_date IS NOT NULL
GROUP BY league, team, game_date
"""

_UPCOMING_INPUTS = f"""
WITH slots AS (
    SELECT game_id, league, game_date, unnest([home_team, visitor_team]) AS team,
           unnest([1, 0]) AS home
    FROM ({CURRENT_GAMES}) WHERE status = 'Pre' AND league IS NOT NULL AND game_date IS NOT NULL
),
sides AS MATERIALIZED (
    SELECT slots.*, pts_ema_5, pts_ema_10, (slots.game_date - form.game_date)::INT AS days_rest
    FROM slots ASOF LEFT JOIN ({TEAM_FORM}) form
      ON slots.league = form.league AND slots.team = form.team AND slots.game_date > form.game_date
)
SELECT a.game_id, a.league, a.game_date, a.team AS team_a, b.team AS team_b, {INPUT_COLUMNS}
FROM sides a JOIN sides b ON a.game_id = b.game_id AND a.team < b.team
"""

UPCOMING_FORECASTS = f"""
SELECT * EXCLUDE (prediction),
       CASE WHEN days_rest_a + days_rest_b IS NOT NULL THEN prediction END AS predicted_total
FROM ({_predictions_sql(_UPCOMING_INPUTS, MATCHUP_INPUTS, "matchup_compact", 2)})
"""

_FORECAST_OUTCOMES = f"""
SELECT model_name, league, game_date, predicted_pts, {number("predicted_pts")} - pts AS miss,
       CASE WHEN miss IS NOT NULL THEN pts END AS actual
FROM (SELECT DISTINCT * FROM forecast_log)
LEFT JOIN ({TEAM_GAME_STATS}) USING (league, team, game_date)
"""

FORECAST_ERRORS = f"""
SELECT model_name, league, count(*) AS n_forecasts, count(miss) AS n_scored,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
       if(min(actual) < max(actual), 1 - mse / var_pop(actual), (mse = 0)::DOUBLE) AS r2
FROM ({_FORECAST_OUTCOMES}) GROUP BY model_name, league
"""

WEEKLY_FORECAST_ERRORS = f"""
SELECT model_name, date_trunc('week', game_date)::DATE AS week_start, count(*) AS n_forecasts,
       count(miss) AS n_scored, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(miss) AS bias
FROM ({_FORECAST_OUTCOMES}) GROUP BY ALL
"""

CALIBRATION = f"""
SELECT model_name, bin_no, count(*) AS n_rows, min(actual) AS min_actual, max(actual) AS max_actual,
       avg(actual) AS mean_actual, avg(predicted_pts) AS mean_predicted, avg(-miss) AS mean_residual
FROM (
    SELECT *, {bin_number_sql("actual", "model_name")} AS bin_no
    FROM ({_FORECAST_OUTCOMES}) WHERE miss IS NOT NULL
)
GROUP BY ALL
"""

SCALER_DRIFT = f"""
WITH figures AS (
    SELECT unnest(features) AS feature, unnest(means) AS centre, unnest(scales) AS spread
    FROM saved_scalers WHERE model_name = 'player_deep'
),
cells AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start,
           unnest({list(PLAYER_INPUTS)}) AS feature,
           unnest([{format_each(number("{0}"), PLAYER_INPUTS)}]::DOUBLE[]) AS x
    FROM box_scores
)
SELECT month_start, feature, count(*) AS n_lines, count(*) - count(x) AS n_missing,
       avg((coalesce(x, 0) - centre) / spread) AS mean_z,
       stddev_pop((coalesce(x, 0) - centre) / spread) AS sd_z
FROM cells JOIN figures USING (feature) GROUP BY month_start, feature
"""

MODEL_BUNDLES = f"""
WITH models AS (
    SELECT *, list_transform(layers, lambda l: len(l.weights[1])) AS inputs,
           list_transform(layers, lambda l: len(l.biases)) AS units,
           flatten(list_transform(layers, lambda l: flatten(l.weights) || l.biases)) AS numbers,
           CASE WHEN features IS NULL THEN 'no_scaler'
                WHEN layers IS NULL THEN 'no_network'
                WHEN inputs <> [len(features)] || units[:-2] OR units[-1] <> 1 THEN 'bad_shape'
                WHEN list_has_all({list(PLAYER_INPUTS)}, features) THEN 'ok'
                WHEN list_has_all({list(MATCHUP_INPUTS)}, features) THEN 'ok'
                ELSE 'unknown_features' END AS verdict
    FROM saved_scalers FULL JOIN saved_networks USING (model_name)
),
usable AS (
    SELECT model_name, array_to_string(features, ',') AS feature_list,
           array_to_string([len(features)] || units, '-') AS layer_sizes,
           len(numbers) AS n_parameters,
           list_sum(list_transform(numbers, lambda v: abs(v::DOUBLE))) AS parameter_mass,
           list_sum(list_transform(means || scales, lambda v: abs(v))) AS scaler_mass
    FROM models WHERE verdict = 'ok'
)
SELECT model_name, verdict, usable.* EXCLUDE (model_name)
FROM models LEFT JOIN usable USING (model_name)
"""
