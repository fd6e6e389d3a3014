"""DuckDB SQL reference queries for the dashboards and alerts."""

from metercast.plans.shared_sql import IS_POD, SAMPLES_CTE, resample_ctes, label


def _sum_metric(metric: str) -> str:
    return f"sum(v) FILTER (metric_name = '{metric}')"


def _threshold_colour(expr: str, threshold: float) -> str:
    return f"CASE WHEN {expr} >= {threshold} THEN 'red' WHEN {expr} < {threshold} THEN 'green' END"


_PER_MINUTE = f"""{resample_ctes(60)},
charted AS (
    SELECT metric_name, labels, tick, v FROM held WHERE NOT ends_with(metric_name, '_total')
    UNION ALL
    SELECT metric_name, labels, tick, v FROM rates WHERE ends_with(metric_name, '_total')
)"""

_TRAFFIC = f"""{_sum_metric("container_network_receive_bytes_total")} AS received,
       -{_sum_metric("container_network_transmit_bytes_total")} AS sent"""

FORECAST_HEALTH_DASHBOARD = f"""
WITH {resample_ctes(15)}
SELECT tick, scope, if(scope = 'all', '', {label("instance")}) AS instance,
       {_sum_metric("model_mae")} AS mae, {_sum_metric("model_mape")} AS mape,
       {_sum_metric("retrain_total")} AS retrains,
       {_threshold_colour("mae", 0.05)} AS mae_band, {_threshold_colour("mape", 20)} AS mape_band
FROM (SELECT *, unnest(['all', 'instance']) AS scope FROM held)
GROUP BY 1, 2, 3 HAVING coalesce(mae, mape, retrains) IS NOT NULL
"""


def _usage_query(dimensions: str) -> str:
    return f"""
WITH {_PER_MINUTE},
feeds (metric_name, resource, is_use) AS (VALUES
    ('container_memory_working_set_bytes', 'memory', true),
    ('machine_memory_bytes', 'memory', false),
    ('container_cpu_usage_seconds_total', 'cpu', true),
    ('machine_cpu_cores', 'cpu', false),
    ('container_fs_usage_bytes', 'filesystem', true),
    ('container_fs_limit_bytes', 'filesystem', false)
)
SELECT {dimensions}, sum(v) FILTER (is_use) AS used, sum(v) FILTER (NOT is_use) AS total,
       100 * used / nullif(total, 0) AS pct,
       CASE WHEN pct < 65 THEN 'green' WHEN pct < 90 THEN 'orange'
            WHEN pct >= 90 THEN 'red' END AS band
FROM (SELECT *, {label("kubernetes_io_hostname")} AS node FROM charted)
JOIN feeds USING (metric_name)
WHERE starts_with(metric_name, 'machine_') OR {label("id")} = '/' GROUP BY {dimensions}
"""


CLUSTER_USAGE_DASHBOARD = _usage_query("tick, resource")

NODE_USAGE_DASHBOARD = _usage_query("tick, node, resource")

POD_USAGE_DASHBOARD = f"""
WITH {_PER_MINUTE}
SELECT tick, {label("pod_name")} AS pod_name,
       {_sum_metric("container_memory_working_set_bytes")} AS memory_bytes,
       {_sum_metric("container_cpu_usage_seconds_total")} AS cpu_cores, {_TRAFFIC}
FROM charted WHERE {IS_POD}
GROUP BY 1, 2 HAVING coalesce(memory_bytes, cpu_cores, received, sent) IS NOT NULL
"""

NETWORK_PRESSURE = f"""
WITH {_PER_MINUTE}
SELECT tick, scope, if(scope = 'all', '', {label("kubernetes_io_hostname")}) AS node, {_TRAFFIC}
FROM (SELECT *, unnest(['all', 'node']) AS scope FROM charted)
GROUP BY 1, 2, 3 HAVING coalesce(received, sent) IS NOT NULL
"""

RANK_PODS_BY_MEMORY = f"""
SELECT pod_name, row_number() OVER (ORDER BY arg_max(memory_bytes, tick) DESC, pod_name) AS place,
       avg(memory_bytes) AS avg_bytes, arg_max(memory_bytes, tick) AS last_bytes,
       max(tick) AS last_tick
FROM ({POD_USAGE_DASHBOARD}) WHERE memory_bytes IS NOT NULL GROUP BY pod_name
"""

DATA_DRIFT_DASHBOARD = f"""
WITH {resample_ctes(60)},
published AS (
    SELECT tick, {label("model_name")} AS model_name,
           if(metric_name = 'reference_dataset_hash', 'reference_hash', metric_name[12:]) AS panel,
           if(metric_name = 'data_drift:p_value', {label("feature")}, '') AS legend,
           sum(v) AS panel_value
    FROM held
    WHERE metric_name IN ('data_drift:dataset_drift', 'data_drift:share_drifted_features',
                          'data_drift:n_drifted_features', 'data_drift:p_value',
                          'reference_dataset_hash')
    GROUP BY ALL
),
derived AS (
    SELECT tick, model_name, 'n_features', '', n.panel_value / nullif(s.panel_value, 0)
    FROM published n JOIN published s USING (tick, model_name)
    WHERE n.panel = 'n_drifted_features' AND s.panel = 'share_drifted_features'
)
SELECT *, CASE panel WHEN 'dataset_drift' THEN {_threshold_colour("panel_value", 1)}
                     WHEN 'share_drifted_features' THEN {_threshold_colour("panel_value", 0.8)} END AS band
FROM (SELECT * FROM published UNION ALL SELECT * FROM derived)
"""


def _max_metric(metric: str, key: str, value: str) -> str:
    return f"max(v) FILTER (metric_name = 'num_target_drift:{metric}' AND {label(key)} = '{value}')"


TARGET_DRIFT_DASHBOARD = f"""
WITH {resample_ctes(60)}
SELECT tick, {label("model_name")} AS model_name,
       {_max_metric("count", "dataset", "reference")} AS reference_rows,
       {_max_metric("count", "dataset", "current")} AS current_rows,
       {_max_metric("drift", "kind", "target")} AS target_p,
       {_max_metric("drift", "kind", "prediction")} AS prediction_p
FROM held GROUP BY 1, 2
HAVING coalesce(reference_rows, current_rows, target_p, prediction_p) IS NOT NULL
"""

DRIFT_STATE_INTERVALS = f"""
WITH {SAMPLES_CTE},
states AS (
    SELECT {label("model_name")} AS model_name, ts, max(v) >= 1 AS drifted
    FROM points WHERE metric_name = 'data_drift:dataset_drift' GROUP BY ALL
),
runs AS (
    SELECT model_name, drifted, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS n_samples
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY ts)
                    - row_number() OVER (PARTITION BY model_name, drifted ORDER BY ts) AS run
          FROM states)
    GROUP BY model_name, drifted, run
)
SELECT model_name, start_ts,
       coalesce(lead(start_ts) OVER (PARTITION BY model_name ORDER BY start_ts), last_ts) AS end_ts,
       drifted, n_samples
FROM runs
"""

# Alert timestamps, aggregated over one run of consecutive ticks.
ALERT_TIMES = """min(tick) AS pending_at,
       CASE WHEN count(*) > 4 THEN min(tick) + INTERVAL 1 MINUTE END AS firing_at,
       max(tick) AS last_tick"""

MEMORY_ALERT = f"""
WITH {resample_ctes(15)},
holding AS (
    SELECT tick, {_sum_metric("container_memory_usage_bytes")} AS bytes,
           epoch(tick) - 15 * row_number() OVER (ORDER BY tick) AS run
    FROM held GROUP BY tick HAVING bytes > 1
)
SELECT {ALERT_TIMES}, max(bytes) AS peak_bytes,
       max(tick) + INTERVAL 15 SECOND > (SELECT max(ts) FROM samples) AS ongoing
FROM holding GROUP BY run
"""
