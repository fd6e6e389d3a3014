"""DuckDB reference queries for the forecast streams' output once all input has been processed."""

from metercast.plans.serving_sql import SERVED_CTE
from metercast.plans.shared_sql import ACTUALS_CTE, MAE, MAPE, last_finite

STREAM_SERVE_FORECASTS = f"WITH {SERVED_CTE} SELECT * FROM served"

STREAM_FORECAST_ERRORS = f"""
WITH {ACTUALS_CTE}
SELECT property_id, origin, count(yhat) AS n_points, count(y - yhat) AS n_pairs, {MAE} AS mae,
       {MAPE} AS mape, n_pairs >= 24 AS complete
FROM (SELECT property_id, origin, ds, {last_finite("yhat")} AS yhat
      FROM prediction_log GROUP BY ALL)
LEFT JOIN actuals USING (property_id, ds) GROUP BY property_id, origin
"""
