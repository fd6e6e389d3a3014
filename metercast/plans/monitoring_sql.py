"""DuckDB SQL reference queries for the monitor's jobs and reports."""

from metercast.plans.shared_sql import (
    CLEANED_CTE,
    MAE,
    MAPE,
    PAIRS_CTE,
    finite_or_null,
    hours,
)

_RANGES = """ranges AS (
    SELECT property_id,
           coalesce((SELECT arg_max(cursor_time, c.seq) FROM monitor_cursors c
                     WHERE c.property_id = l.property_id), arg_min(ds, seq)) AS cursor_time,
           arg_max(ds, seq) AS until_time
    FROM prediction_log l GROUP BY property_id
)"""

_IN_RANGE = "ds > cursor_time AND ds <= until_time"


def _rank_from_end(table: str, condition: str, order_by: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY {order_by})::INT AS from_end
    FROM {table} JOIN ranges USING (property_id) WHERE {condition}
)"""


def _verdict_sql(readings_table: str, pred_count_col: str) -> str:
    same_property = "x.property_id = r.property_id"
    return f"""facts AS (
    SELECT *, (SELECT count(*) FROM measured x WHERE {same_property}) AS n_actuals,
           (SELECT count(*) FROM predicted x WHERE {same_property}) AS {pred_count_col},
           EXISTS (SELECT 1 FROM {readings_table} x WHERE {same_property} AND ds >= until_time) AS ready,
           (SELECT {MAE} FROM latest x WHERE {same_property}) AS last_mae,
           (SELECT {MAPE} FROM latest x WHERE {same_property}) AS last_mape
    FROM ranges r
)
SELECT property_id, cursor_time, until_time, n_actuals, {pred_count_col},
       CASE WHEN NOT ready THEN 'waiting'
            WHEN n_actuals < 24 OR {pred_count_col} < 24 THEN 'too_few'
            WHEN {pred_count_col} < 0.01 * n_actuals THEN 'sparse'
            WHEN last_mae > 0.05 AND last_mape > 20 THEN 'retrain' ELSE 'ok' END AS status,
       CASE WHEN status NOT IN ('waiting', 'too_few') THEN last_mae END AS mae,
       CASE WHEN status NOT IN ('waiting', 'too_few') THEN last_mape END AS mape,
       CASE WHEN status = 'retrain' THEN until_time ELSE cursor_time END AS next_cursor
FROM facts"""


MONITOR_PASS = f"""
WITH {CLEANED_CTE}, {_RANGES},
measured AS {_rank_from_end("cleaned", _IN_RANGE, "ds DESC, seq DESC")},
predicted AS {_rank_from_end("prediction_log", "ds > cursor_time", "seq DESC")},
latest AS (
    SELECT property_id, y, {finite_or_null("yhat")} AS yhat
    FROM measured JOIN predicted USING (property_id, from_end) WHERE from_end <= 24
),
{_verdict_sql("cleaned", "n_preds")}
"""

RETRAIN_DECISION = f"""
WITH {PAIRS_CTE}, {_RANGES},
measured AS {_rank_from_end("actuals", _IN_RANGE, "ds DESC")},
predicted AS {_rank_from_end("pairs", _IN_RANGE, "ds DESC")},
latest AS (SELECT * FROM predicted WHERE from_end <= 24),
{_verdict_sql("actuals", "n_pairs")}
"""

TRUTH_READINESS = """
SELECT *, coalesce(newest_reading >= last_ds, false) AS ready
FROM (SELECT property_id, count(*) AS n_logged, arg_min(ds, seq) AS first_ds,
             arg_max(ds, seq) AS last_ds, min(ds) AS min_ds, max(ds) AS max_ds,
             (SELECT max(reading_time) FROM meter_readings r WHERE r.property_id = l.property_id)
                 AS newest_reading
      FROM prediction_log l GROUP BY property_id)
"""

ALIGNMENT_AUDIT = f"""
WITH {CLEANED_CTE}, {_RANGES}
SELECT property_id, from_end, a.ds AS actual_ds, y,
       p.ds AS predicted_ds, {finite_or_null("p.yhat")} AS yhat,
       {hours("a.ds", "p.ds")} AS shift_hours
FROM {_rank_from_end("cleaned", "ds <= until_time", "ds DESC, seq DESC")} a
JOIN {_rank_from_end("prediction_log", "true", "seq DESC")} p USING (property_id, from_end)
WHERE from_end <= 24
"""


def _replay_ctes(max_maes: str, max_mapes: str) -> str:
    def count_since_cursor(table):
        return f"""(SELECT count(*) FROM {table} x WHERE x.property_id = o.property_id
                    AND x.ds > w.next_cursor AND x.ds <= o.until_time)"""

    return f"""RECURSIVE {PAIRS_CTE},
limits AS (
    SELECT max_mae, unnest([{max_mapes}])::DOUBLE AS max_mape
    FROM (SELECT unnest([{max_maes}])::DOUBLE AS max_mae)
),
origins AS (
    SELECT *, origin + INTERVAL 24 HOUR AS until_time,
           row_number() OVER (PARTITION BY property_id ORDER BY origin) AS turn
    FROM (SELECT DISTINCT property_id, origin FROM prediction_log) l
    WHERE until_time <= (SELECT max(ds) FROM actuals a WHERE a.property_id = l.property_id)
),
gauged AS (
    SELECT property_id, origin, until_time, turn, {MAE} AS mae, {MAPE} AS mape
    FROM (SELECT o.*, y, yhat FROM origins o
          LEFT JOIN pairs p ON p.property_id = o.property_id AND ds <= until_time
          QUALIFY row_number() OVER (PARTITION BY o.property_id, turn ORDER BY ds DESC) <= 24)
    GROUP BY ALL
),
walk AS (
    SELECT max_mae, max_mape, property_id, 0::BIGINT AS turn, origin, origin AS cursor_time,
           until_time, 0::BIGINT AS n_pairs, NULL::DOUBLE AS mae, NULL::DOUBLE AS mape,
           false AS fired, 0::BIGINT AS retrains, origin + INTERVAL 1 HOUR AS next_cursor
    FROM origins, limits WHERE origins.turn = 1
    UNION ALL
    SELECT max_mae, max_mape, property_id, turn, origin, cursor_time, until_time, n_pairs,
           CASE WHEN n_pairs >= 24 THEN mae END, CASE WHEN n_pairs >= 24 THEN mape END,
           n_pairs >= greatest(24, 0.01 * n_actuals) AND mae > max_mae AND mape > max_mape AS hit,
           retrains + hit::INT, CASE WHEN hit THEN until_time ELSE cursor_time END
    FROM (SELECT o.*, max_mae, max_mape, retrains, next_cursor AS cursor_time,
                 {count_since_cursor("pairs")} AS n_pairs, {count_since_cursor("actuals")} AS n_actuals
          FROM walk w JOIN gauged o ON o.property_id = w.property_id AND o.turn = w.turn + 1)
)"""


RETRAIN_HISTORY = f"""
WITH {_replay_ctes("0.05", "20")}
SELECT property_id, origin, cursor_time, until_time, n_pairs, mae, mape, fired, retrains
FROM walk WHERE turn > 0
"""

RETRAIN_LIMIT_SWEEP = f"""
WITH {_replay_ctes("0.025, 0.05, 0.1", "10, 20, 30")}
SELECT max_mae, max_mape, count(turn) AS n_origins, count(mae) AS n_judged,
       count(*) FILTER (fired) AS n_fired,
       count(DISTINCT property_id) FILTER (fired) AS n_properties,
       coalesce(max(retrains), 0) AS max_retrains
FROM limits LEFT JOIN (SELECT * FROM walk WHERE turn > 0) USING (max_mae, max_mape) GROUP BY ALL
"""
