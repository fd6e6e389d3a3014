"""DuckDB reference queries for the accuracy reports."""

from metercast.plans.shared_sql import (
    ACTUALS_CTE,
    IDENTIFIED_CTE,
    MAE,
    MAPE,
    PAIRS_CTE,
    hours,
)

_BREACHED = "round(mae, 9) > 0.05 AND round(mape, 9) > 20 AS breached"
_RMSE = "sqrt(avg(pow(y - yhat, 2)))"
_DAY_BEFORE = (
    "(SELECT property_id, ds + INTERVAL 24 HOUR AS ds, y AS earlier FROM actuals)"
)

ALIGN_BY_TIME = f"""
WITH {PAIRS_CTE}
SELECT property_id, ds, origin, y, yhat, y - yhat AS residual, n_predictions FROM pairs
"""

FORECAST_ACCURACY = f"""
WITH {PAIRS_CTE}
SELECT property_id, count(y) AS n_pairs, {MAE} AS mae, avg(pow(y - yhat, 2)) AS mse,
       {_RMSE} AS rmse, 100 * avg(abs(y - yhat) / greatest(y, pow(2, -52))) AS mape,
       CASE WHEN count(DISTINCT y) > 1 THEN 1 - mse / var_pop(y) END AS r2
FROM (SELECT DISTINCT property_id FROM prediction_log) LEFT JOIN pairs USING (property_id)
GROUP BY property_id
"""

DAILY_ERROR_BREACHES = f"""
WITH {ACTUALS_CTE}
SELECT property_id, ds::DATE AS reading_date, count(*) AS n_pairs, {MAE} AS mae, {MAPE} AS mape,
       {_BREACHED}
FROM (SELECT *, earlier AS yhat FROM actuals JOIN {_DAY_BEFORE} USING (property_id, ds))
GROUP BY property_id, reading_date
"""

ACCURACY_BY_STEP = f"""
WITH {ACTUALS_CTE},
predictions AS (
    SELECT property_id, ds, {hours("origin", "ds")} AS ahead, arg_max(yhat, seq) AS yhat
    FROM prediction_log WHERE isfinite(yhat) GROUP BY property_id, origin, ds
)
SELECT ahead::INT AS step, count(*) AS n_pairs, count(DISTINCT property_id) AS n_properties,
       {MAE} AS mae, {_RMSE} AS rmse, {MAPE} AS mape, avg(yhat - y) AS bias
FROM predictions JOIN actuals USING (property_id, ds)
WHERE ahead = floor(ahead) AND ahead BETWEEN 1 AND 24 GROUP BY ahead
"""

ACCURACY_BY_MODEL_VERSION = f"""
WITH {PAIRS_CTE},
owned AS (
    SELECT run_id, y, yhat FROM pairs p JOIN forecast_models m
    ON m.property_id = p.property_id AND published_at <= origin
    QUALIFY row_number() OVER (PARTITION BY p.property_id, ds
                               ORDER BY published_at DESC, model_version DESC, run_id DESC) = 1
),
scored AS (
    SELECT property_id, model_version, published_at, run_id, count(y) AS n_pairs, {MAE} AS mae,
           {MAPE} AS mape
    FROM forecast_models LEFT JOIN owned USING (run_id) GROUP BY ALL
)
SELECT property_id, model_version, n_pairs, mae, mape,
       lag(mae) OVER (PARTITION BY property_id ORDER BY published_at, model_version, run_id)
           AS previous_mae,
       mae < previous_mae AS improved
FROM scored
"""

FORECAST_SKILL = f"""
WITH {PAIRS_CTE}
SELECT property_id, count(*) AS n_pairs, {MAE} AS model_mae, avg(abs(y - earlier)) AS baseline_mae,
       1 - model_mae / nullif(baseline_mae, 0) AS skill
FROM pairs JOIN {_DAY_BEFORE} USING (property_id, ds) GROUP BY property_id
"""

ROLLING_FORECAST_ERROR = f"""
WITH {PAIRS_CTE}
SELECT property_id, ds, min(ds) OVER w AS window_start, {MAE} OVER w AS mae, {MAPE} OVER w AS mape,
       {_BREACHED}
FROM pairs WINDOW w AS (PARTITION BY property_id ORDER BY ds ROWS 23 PRECEDING)
QUALIFY count(*) OVER w = 24
"""

WORST_PROPERTIES_PER_DAY = f"""
WITH {PAIRS_CTE}
SELECT reading_date,
       row_number() OVER (PARTITION BY reading_date ORDER BY round(mae, 9) DESC, property_id)::INT
           AS place,
       property_id, n_pairs, mae, mape
FROM (SELECT ds::DATE AS reading_date, property_id, count(*) AS n_pairs, {MAE} AS mae,
             {MAPE} AS mape
      FROM pairs GROUP BY ALL)
QUALIFY place <= 10
"""

OUTLOOK_ACCURACY = f"""
WITH {IDENTIFIED_CTE},
recorded AS (
    SELECT property_id, ds, arg_max(temp_outside, seq) AS y
    FROM identified WHERE isfinite(temp_outside) GROUP BY ALL
),
issued AS (
    SELECT DISTINCT property_id, issued_at, ds, temp_outside AS yhat
    FROM temp_outlooks WHERE isfinite(temp_outside) AND ds > issued_at
)
SELECT ceil({hours("issued_at", "ds")})::BIGINT AS lead_hours, count(*) AS n_pairs, {MAE} AS mae,
       {_RMSE} AS rmse, avg(yhat - y) AS bias
FROM issued JOIN recorded USING (property_id, ds) GROUP BY ALL
"""
