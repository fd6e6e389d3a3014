"""DuckDB SQL reference queries for the metric sample reports."""

from metercast.plans.shared_sql import (
    IS_POD,
    SAMPLES_CTE,
    SERIES_TEXT,
    resample_ctes,
    label,
)

_LABELS = f"""{SAMPLES_CTE},
labelled AS (
    SELECT * FROM (SELECT *, unnest(map_keys(labels)) AS label_name,
                          unnest(map_values(labels)) AS label_value FROM samples)
    WHERE label_value <> ''
)"""

SELECT_METRICS = f"""
WITH {SAMPLES_CTE}
SELECT selector, {SERIES_TEXT} AS series, ts, sample_value
FROM (SELECT *, unnest(['nodes', 'pods', 'no_image']) AS selector FROM samples)
WHERE metric_name = 'container_memory_working_set_bytes'
  AND CASE selector WHEN 'nodes' THEN {label("id")} = '/' WHEN 'pods' THEN {IS_POD}
                    ELSE {label("image")} = '' END
"""

LABEL_VALUES = f"""
WITH {_LABELS}
SELECT label_name, label_value, count(DISTINCT (metric_name, labels)) AS n_series,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM labelled GROUP BY ALL
"""

SERIES_CARDINALITY = f"""
WITH {_LABELS}
SELECT metric_name, label_name, count(*) AS n_samples, count(DISTINCT label_value) AS approx_values,
       count(DISTINCT labels) AS approx_series
FROM labelled GROUP BY ALL
"""

SAMPLE_AND_HOLD = f"""
WITH {resample_ctes(15)}
SELECT metric_name, {SERIES_TEXT} AS series, tick, v AS held_value, sample_ts FROM held
"""

COUNTER_RATES = f"""
WITH {resample_ctes(60, "1, 10, 60")}
SELECT metric_name, {SERIES_TEXT} AS series, window_minutes, tick, n_samples, increase, v AS rate
FROM rates WHERE ends_with(metric_name, '_total')
"""
