"""DuckDB SQL queries for scaler statistics and early stopping."""

from formcast.ml.stopping import PATIENCE
from formcast.plans.cleaning_sql import ZERO_FILL_TEMPLATE, format_each, number
from formcast.plans.matchups_sql import RECENT_FORM_TABLE
from formcast.schemas import MATCHUP_INPUTS, PLAYER_INPUTS


def _scaler_sql(source_sql: str, features) -> str:
    return f"""
    SELECT feature, list_position({list(features)}, feature) AS feature_no, count(*) AS n_rows,
           avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS scale
    FROM (
        SELECT unnest({list(features)}) AS feature,
               unnest([{format_each(ZERO_FILL_TEMPLATE, features)}]::DOUBLE[]) AS x
        FROM ({source_sql})
    )
    GROUP BY feature
    """


PLAYER_SCALER = _scaler_sql("SELECT DISTINCT * FROM box_scores", PLAYER_INPUTS)

MATCHUP_SCALER = _scaler_sql(RECENT_FORM_TABLE, MATCHUP_INPUTS)

EARLY_STOPPING_EPOCHS = f"""
WITH epochs AS (
    SELECT run_id, epoch, first({number("val_loss")} ORDER BY entry_id DESC) AS loss
    FROM loss_history GROUP BY run_id, epoch
),
judged AS MATERIALIZED (
    SELECT *, loss IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM epochs earlier
        WHERE earlier.run_id = e.run_id AND earlier.epoch < e.epoch AND earlier.loss <= e.loss
    ) AS improves
    FROM epochs e
),
stops AS (
    SELECT run_id, bool_or(idle = {PATIENCE}) AS stopped,
           coalesce(min(epoch) FILTER (idle = {PATIENCE}), max(epoch)) AS stop_epoch
    FROM (
        SELECT *, count(*) FILTER (NOT improves) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS {PATIENCE - 1} PRECEDING
        ) AS idle
        FROM judged
    )
    GROUP BY run_id
)
SELECT run_id, stopped, stop_epoch,
       max(epoch) FILTER (improves AND epoch <= stop_epoch) AS best_epoch,
       min(loss) FILTER (epoch <= stop_epoch) AS best_val_loss,
       count(*) FILTER (epoch > stop_epoch) AS epochs_after_stop
FROM judged JOIN stops USING (run_id) GROUP BY run_id, stopped, stop_epoch
"""
