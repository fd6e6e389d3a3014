"""DuckDB SQL equivalents of the forecast serving job and its stages."""

from metercast.plans.shared_sql import (
    ACTUALS_CTE,
    MODEL_TERMS,
    MODEL_VALUE,
    finite_or_null,
    floor_non_positive,
    hours,
)

_REQUESTS_CTE = r"""bodies AS (
    SELECT request_id, property_id,
           if(json_type(sent) = 'VARCHAR', try_cast(sent ->> '$' AS JSON), sent) AS body
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS sent FROM forecast_requests)
),
dates AS (
    SELECT request_id, arg_max(e.value ->> '$', e.id) AS given
    FROM bodies, json_each(body) e WHERE e.key = 'from_date' GROUP BY ALL
    HAVING arg_max(e.type, e.id) = 'VARCHAR'
),
requests AS (
    SELECT request_id, property_id,
           CASE WHEN given >= '0001' AND regexp_full_match(given,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{3}|\.\d{6})?)?)?')
                THEN try_cast(given AS TIMESTAMP) END AS from_date,
           date_trunc('hour', from_date) AS origin
    FROM bodies LEFT JOIN dates USING (request_id)
)"""

_FUTURE_FRAMES_CTE = f"""issues AS (
    SELECT DISTINCT property_id, issued_at, ds, {finite_or_null("temp_outside")} AS temp FROM temp_outlooks
),
frames AS (
    SELECT request_id, step, property_id, ds, issued_at, temp
    FROM (SELECT *, origin + to_hours(step) AS ds,
                 (SELECT max(issued_at) FROM issues i
                  WHERE i.property_id = r.property_id AND i.issued_at <= r.origin) AS issued_at
          FROM (SELECT *, unnest(range(1, 25))::INT AS step FROM requests
                WHERE property_id IS NOT NULL AND origin IS NOT NULL) r)
    LEFT JOIN issues USING (property_id, issued_at, ds)
)"""

_VALIDATED_CTE = f"""{ACTUALS_CTE}, {_REQUESTS_CTE}, {_FUTURE_FRAMES_CTE},
observed AS (
    SELECT request_id, a.ds FROM requests r JOIN actuals a
    ON a.property_id = r.property_id AND a.ds > origin - INTERVAL 24 HOUR AND a.ds <= origin
),
validated AS (
    SELECT *, CASE WHEN origin IS NULL OR property_id IS NULL THEN 'bad_request'
                   WHEN span_hours < 24 THEN 'no_history'
                   WHEN n_outlook < 24 THEN 'no_regressor' ELSE 'ok' END AS status
    FROM (SELECT request_id, property_id, origin, count(ds)::INT AS n_observed,
                 coalesce({hours("min(ds)", "max(ds)")} + 1, 0)::INT AS span_hours,
                 (SELECT count(temp)::INT FROM frames f WHERE f.request_id = r.request_id)
                     AS n_outlook
          FROM requests r LEFT JOIN observed USING (request_id)
          GROUP BY request_id, property_id, origin)
)"""

_LIVE_MODELS_CTE = """live AS (
    SELECT request_id, m.* EXCLUDE (property_id) FROM requests r JOIN forecast_models m
    ON m.property_id = r.property_id AND published_at <= origin
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY published_at DESC, model_version DESC, run_id DESC) = 1
)"""

SERVED_CTE = f"""{_VALIDATED_CTE}, {_LIVE_MODELS_CTE},
lookbacks AS (
    SELECT request_id,
           list(CASE WHEN a.ds = b.ds THEN a.y
                     ELSE a.y + (b.y - a.y) * {hours("a.ds", "h.ds")} / {hours("a.ds", "b.ds")} END
                ORDER BY h.ds DESC) AS recent
    FROM (SELECT *, origin - to_hours(unnest(range(24))) AS ds FROM validated WHERE status = 'ok') h
    ASOF JOIN actuals a ON h.property_id = a.property_id AND h.ds >= a.ds
    ASOF JOIN actuals b ON h.property_id = b.property_id AND h.ds <= b.ds
    GROUP BY request_id
),
terms AS (
    SELECT request_id, step, property_id, ds, model_version, {MODEL_TERMS}
    FROM frames JOIN lookbacks USING (request_id) JOIN live USING (request_id)
),
floors AS (
    SELECT request_id, origin, min(y) AS lowest FROM requests r JOIN actuals a
    ON a.property_id = r.property_id AND a.ds <= origin GROUP BY ALL
),
served AS (
    SELECT request_id, step, property_id, origin, ds, {floor_non_positive(MODEL_VALUE, "lowest")} AS yhat,
           model_version
    FROM terms JOIN floors USING (request_id)
)"""

REPLACE_OUTLOOK_SNAPSHOT = f"""
SELECT *, count(temp) OVER (PARTITION BY property_id) AS n_hours, n_hours >= 24 AS enough
FROM (SELECT DISTINCT property_id, ds, issued_at, {finite_or_null("temp_outside")} AS temp
      FROM temp_outlooks QUALIFY issued_at = max(issued_at) OVER (PARTITION BY property_id))
"""

SERVE_FORECASTS = f"""
WITH {SERVED_CTE}
SELECT request_id, coalesce(step, 0) AS step, v.property_id,
       CASE WHEN v.status = 'ok' AND ds IS NULL THEN 'no_model' ELSE v.status END AS status,
       ds, yhat, model_version
FROM validated v LEFT JOIN served USING (request_id)
"""

PARSE_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, property_id, origin IS NOT NULL AS valid, from_date, origin,
       origin - INTERVAL 24 HOUR AS lookback_start, origin + INTERVAL 24 HOUR AS horizon_end
FROM requests
"""

VALIDATE_REQUESTS = f"WITH {_VALIDATED_CTE} SELECT * FROM validated"

LOOKBACK_WINDOWS = f"""
WITH {ACTUALS_CTE}, {_REQUESTS_CTE},
spans AS (
    SELECT request_id, r.property_id, origin,
           unnest(generate_series(min(h.ds), max(h.ds), INTERVAL 1 HOUR)) AS ds
    FROM requests r JOIN hourly h
    ON h.property_id = r.property_id AND h.ds > origin - INTERVAL 24 HOUR AND h.ds <= origin
    GROUP BY request_id, r.property_id, origin
)
SELECT request_id, ds, property_id, {hours("ds", "origin")}::INT AS hours_back, y, temp
FROM spans LEFT JOIN hourly USING (property_id, ds)
"""

FUTURE_FRAMES = f"WITH {_REQUESTS_CTE}, {_FUTURE_FRAMES_CTE} SELECT * FROM frames"

MODEL_AS_OF = f"""
WITH {_REQUESTS_CTE}, {_LIVE_MODELS_CTE}
SELECT request_id, property_id, origin, run_id, model_version,
       {hours("trained_until", "origin")} AS age_hours
FROM requests LEFT JOIN live USING (request_id)
"""

FORECAST_COMPONENTS = f"""
WITH {SERVED_CTE} SELECT * EXCLUDE (model_version), {MODEL_VALUE} AS unfloored FROM terms
"""
