"""DuckDB SQL reference queries for scoring historical data with published models."""

from metercast.plans.shared_sql import (
    ACTUALS_CTE,
    MODEL_TERMS,
    MODEL_VALUE,
    floor_non_positive,
)

_HISTORIC = f"""{ACTUALS_CTE},
live AS (
    SELECT * FROM forecast_models
    QUALIFY row_number() OVER (PARTITION BY property_id
                               ORDER BY published_at DESC, model_version DESC, run_id DESC) = 1
),
lookbacks AS (
    SELECT property_id, ds AS origin,
           list_reverse(list(y) OVER (PARTITION BY property_id ORDER BY ds
                                      RANGE INTERVAL 23 HOUR PRECEDING)) AS recent
    FROM actuals QUALIFY len(recent) = 24
),
terms AS (
    SELECT property_id, ds, model_version, y, step, {MODEL_TERMS}
    FROM (SELECT *, ds - to_hours(step) AS origin
          FROM (SELECT *, unnest(range(1, 25)) AS step FROM hourly WHERE y IS NOT NULL))
    LEFT JOIN lookbacks USING (property_id, origin) JOIN live USING (property_id)
),
historic AS (
    SELECT property_id, ds, model_version, y, list({MODEL_VALUE} ORDER BY step) AS yhat
    FROM terms GROUP BY ALL
)"""

HISTORIC_PREDICTIONS = f"WITH {_HISTORIC} SELECT * FROM historic"

FORECAST_DIAGONAL = f"""
WITH {_HISTORIC}
SELECT property_id, step, ds, y, {floor_non_positive("wide.yhat[step]", "0.01")} AS yhat
FROM (SELECT *, (25 - row_number() OVER (PARTITION BY property_id ORDER BY ds DESC))::INT AS step
      FROM historic QUALIFY count(*) OVER (PARTITION BY property_id) >= 24) wide
WHERE step >= 1
"""
