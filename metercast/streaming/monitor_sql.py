"""DuckDB reference queries for the streaming monitor's decisions once all input has arrived."""

from metercast.plans.ingest_sql import INGEST_READING_UPLOADS
from metercast.plans.shared_sql import IDENTIFIED_CTE, MAE, MAPE, floor_non_positive

STREAM_MONITOR = f"""
WITH RECURSIVE {IDENTIFIED_CTE},
usable AS (SELECT * FROM identified WHERE ds = date_trunc('hour', ds) AND isfinite(consumption)),
origins AS (
    SELECT o.property_id, origin, until_time, greatest(min(appended_at), until_time) AS judged_at,
           row_number() OVER (PARTITION BY o.property_id ORDER BY origin) AS turn
    FROM (SELECT DISTINCT property_id, origin, origin + INTERVAL 24 HOUR AS until_time
          FROM prediction_log) o
    JOIN usable u ON u.property_id = o.property_id AND ds >= until_time
    GROUP BY o.property_id, origin, until_time
),
measured AS (
    SELECT o.property_id, turn, ds, {floor_non_positive("arg_max(consumption, seq)")} AS y
    FROM origins o JOIN usable u
    ON u.property_id = o.property_id AND ds <= until_time AND appended_at <= judged_at GROUP BY ALL
),
predicted AS (
    SELECT o.property_id, turn, ds, arg_max(yhat, seq) AS yhat
    FROM origins o JOIN prediction_log l
    ON l.property_id = o.property_id AND l.origin <= o.origin AND isfinite(yhat) GROUP BY ALL
),
known AS (
    SELECT property_id, turn, list(ds) AS actual_hours, list(ds) FILTER (paired) AS pair_hours,
           {MAE} FILTER (from_end <= 24) AS mae, {MAPE} FILTER (from_end <= 24) AS mape
    FROM (SELECT *, yhat IS NOT NULL AS paired,
                 count(yhat) OVER (PARTITION BY property_id, turn ORDER BY ds DESC) AS from_end
          FROM measured LEFT JOIN predicted USING (property_id, turn, ds))
    GROUP BY ALL
),
walk AS (
    SELECT property_id, 0::BIGINT AS turn, 0::BIGINT AS n_pairs, false AS fired,
           origin + INTERVAL 1 HOUR AS cursor_time
    FROM origins WHERE origins.turn = 1
    UNION ALL
    SELECT property_id, turn, n_pairs,
           n_pairs >= 24 AND mae > 0.05 AND mape > 20 AND n_pairs >= 0.01 * n_actuals AS hit,
           if(hit, until_time, cursor_time)
    FROM (SELECT o.*, cursor_time,
                 coalesce(len([h FOR h IN pair_hours IF h > cursor_time]), 0) AS n_pairs,
                 len([h FOR h IN actual_hours IF h > cursor_time]) AS n_actuals
          FROM walk w JOIN (SELECT * FROM origins LEFT JOIN known USING (property_id, turn)) o
          ON o.property_id = w.property_id AND o.turn = w.turn + 1)
)
SELECT property_id, origin, until_time, judged_at, n_pairs, if(n_pairs >= 24, k.mae, NULL) AS mae,
       if(n_pairs >= 24, k.mape, NULL) AS mape, fired
FROM origins JOIN walk USING (property_id, turn) LEFT JOIN known k USING (property_id, turn)
"""

MONITOR_UPLOADED_READINGS = f"""
WITH uploaded AS MATERIALIZED (
    SELECT upload_id, line_no, property_id, ds AS reading_time, y AS consumption,
           uploaded_at AS appended_at
    FROM ({INGEST_READING_UPLOADS}) JOIN csv_uploads USING (upload_id) WHERE status = 'ok'
),
combined AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (
        ORDER BY appended_at, upload_id NULLS FIRST, line_no, seq) AS seq)
    FROM (FROM meter_readings UNION ALL BY NAME FROM uploaded)
)
SELECT property_id, origin, until_time, judged_at,
       (SELECT count(*) FROM uploaded u
        WHERE u.property_id = d.property_id AND appended_at <= judged_at) AS n_uploaded,
       n_pairs, mae, mape, fired
FROM (WITH meter_readings AS (FROM combined) FROM ({STREAM_MONITOR})) d
"""
