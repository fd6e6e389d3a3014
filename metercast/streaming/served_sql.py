"""DuckDB reference query for the served-forecast monitor's gauges once all input has arrived."""

from metercast.streaming.forecasts_sql import STREAM_SERVE_FORECASTS
from metercast.streaming.monitor_sql import STREAM_MONITOR

MONITOR_SERVED_FORECASTS = f"""
WITH prediction_log AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY origin, request_id, step) AS seq,
           property_id, origin, ds, yhat
    FROM ({STREAM_SERVE_FORECASTS})
),
decisions AS MATERIALIZED (SELECT * FROM ({STREAM_MONITOR})),
levels AS (
    SELECT m.property_id::VARCHAR AS instance, ts,
           coalesce(arg_max(mae, origin), 0) AS last_mae,
           coalesce(arg_max(mape, origin), 0) AS last_mape,
           (count(*) FILTER (fired))::DOUBLE AS n_fired
    FROM (SELECT DISTINCT property_id, judged_at AS ts FROM decisions) m
    JOIN decisions d ON d.property_id = m.property_id AND judged_at <= ts
    GROUP BY m.property_id, ts
)
SELECT instance, unnest(['model_mae', 'model_mape', 'retrain_total']) AS metric_name, ts,
       unnest([last_mae, last_mape, n_fired]) AS sample_value
FROM levels
"""
