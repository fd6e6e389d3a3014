"""DuckDB reference queries for the metric streams' output once all input has arrived."""

from metercast.plans.dashboards_sql import ALERT_TIMES
from metercast.plans.shared_sql import SAMPLES_CTE, resample_ctes, label

STREAM_METRIC_WINDOWS = f"""
WITH {SAMPLES_CTE},
monitored AS (
    SELECT {label("instance")} AS instance, metric_name, ts, max(v) AS v FROM points
    WHERE metric_name IN ('model_mae', 'model_mape', 'retrain_total') GROUP BY ALL
),
windowed AS (
    SELECT *, lag(v, 1, v) OVER (PARTITION BY instance, metric_name, window_start ORDER BY ts) AS u
    FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
          FROM monitored)
)
SELECT instance, window_start, count(*) AS n_samples,
       arg_max(v, ts) FILTER (metric_name = 'model_mae') AS last_mae,
       arg_max(v, ts) FILTER (metric_name = 'model_mape') AS last_mape,
       sum(if(v < u, v, v - u)) FILTER (metric_name = 'retrain_total') AS retrains
FROM windowed GROUP BY ALL
"""

STREAM_ERROR_ALERTS = f"""
WITH {resample_ctes(15)},
holding AS (
    SELECT instance, tick, sum(v) FILTER (metric_name = 'model_mape') AS mape,
           epoch(tick) - 15 * row_number() OVER (PARTITION BY instance ORDER BY tick) AS run
    FROM (SELECT *, {label("instance")} AS instance FROM held) GROUP BY instance, tick
    HAVING sum(v) FILTER (metric_name = 'model_mae') > 0.05 AND mape > 20
)
SELECT instance, {ALERT_TIMES}, max(mape) AS peak_mape FROM holding GROUP BY instance, run
"""
