"""Common table expressions and SQL helpers shared by the DuckDB report queries."""


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def floor_non_positive(value: str, floor: str = "1e-5") -> str:
    """Return SQL that replaces non-positive values with ``floor``."""
    return f"CASE WHEN {value} <= 0 THEN {floor} ELSE {value} END"


def last_finite(value: str) -> str:
    """Return a SQL aggregate that selects the finite value with the highest ``seq``."""
    return f"arg_max({value}, seq) FILTER (isfinite({value}))"


def hours(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


MAE = "avg(abs(y - yhat))"
MAPE = "100 * avg(abs(y - yhat) / y)"

IDENTIFIED_CTE = """identified AS (
    SELECT * EXCLUDE (reading_time), reading_time AS ds FROM meter_readings
    WHERE property_id IS NOT NULL AND reading_time IS NOT NULL
)"""

CLEANED_CTE = f"""{IDENTIFIED_CTE},
cleaned AS (
    SELECT seq, property_id, ds, {floor_non_positive(finite_or_null("consumption"))} AS y,
           {finite_or_null("temp_outside")} AS temp
    FROM identified
    QUALIFY seq = min(seq) OVER (PARTITION BY property_id, ds, {finite_or_null("consumption")})
)"""

ACTUALS_CTE = f"""{IDENTIFIED_CTE},
hourly AS (
    SELECT property_id, ds, {floor_non_positive(last_finite("consumption"))} AS y,
           {last_finite("temp_outside")} AS temp, count(*) AS n_rows
    FROM identified WHERE ds = date_trunc('hour', ds) GROUP BY property_id, ds
),
actuals AS (SELECT property_id, ds, y FROM hourly WHERE y IS NOT NULL)"""

PAIRS_CTE = f"""{ACTUALS_CTE},
predictions AS (
    SELECT property_id, ds, arg_max(origin, seq) AS origin, arg_max(yhat, seq) AS yhat,
           count(*) AS n_predictions
    FROM prediction_log WHERE isfinite(yhat) GROUP BY property_id, ds
),
pairs AS (SELECT * FROM actuals JOIN predictions USING (property_id, ds))"""


def _seasonal_term(name: str, period_days: float) -> str:
    angle = f"2 * pi() * k * (epoch_us(ds) / 86400e6) / {period_days}"
    return f"""list_sum([{name}_weights[2 * k - 1] * sin({angle})
                         + {name}_weights[2 * k] * cos({angle})
                         FOR k IN range(1, len({name}_weights) // 2 + 1)])"""


# Forecast components for hour ``ds``, ``step`` hours ahead; ``recent`` is ordered newest first.
MODEL_TERMS = f"""base_level + trend_slope * {hours("trained_until", "ds")} / 24 AS trend,
    {_seasonal_term("yearly", 365.25)} AS yearly,
    {_seasonal_term("weekly", 7)} AS weekly,
    {_seasonal_term("daily", 1)} AS daily,
    CASE WHEN ds::DATE IN (SELECT holiday_date FROM holiday_calendar WHERE country = 'FI')
         THEN holiday_weight ELSE 0 END AS holiday,
    temp_weight * temp AS weather,
    list_sum([lag_weights[step][k] * recent[k] FOR k IN range(1, 25)]) AS lags"""
MODEL_VALUE = "(trend + yearly + weekly + daily + holiday + weather + lags)"


def label(name: str) -> str:
    """Return SQL for a metric label's value, defaulting to an empty string."""
    return f"coalesce(labels['{name}'], '')"


SAMPLES_CTE = """samples AS (
    SELECT * REPLACE (map_from_entries(list_sort(map_entries(labels))) AS labels)
    FROM metric_samples
),
points AS (
    SELECT metric_name, labels, ts, max(sample_value) AS v
    FROM samples WHERE isfinite(sample_value) GROUP BY ALL
)"""
SERIES_TEXT = """coalesce(
    array_to_string([e.key || '=' || e.value FOR e IN map_entries(labels)], ','), '')"""
IS_POD = f"{label('image')} <> '' AND starts_with({label('name')}, 'k8s_')"


def resample_ctes(step_seconds: int, window_minutes: str = "1") -> str:
    """Return CTEs that resample every series at ``step_seconds`` intervals.

    ``held`` contains forward-filled values and ``rates`` contains counter rates.
    """
    return f"""{SAMPLES_CTE},
reached AS (
    SELECT *, time_bucket(INTERVAL {step_seconds} SECOND, ts)
              + to_seconds(unnest(range(0, greatest(5, {window_minutes}) * 60 + 1, {step_seconds})))
              AS tick
    FROM points
),
seen AS (SELECT * FROM reached WHERE ts <= tick AND tick <= (SELECT max(ts) FROM samples)),
held AS (
    SELECT metric_name, labels, tick, arg_max(v, ts) AS v, max(ts) AS sample_ts
    FROM seen WHERE ts > tick - INTERVAL 5 MINUTE GROUP BY ALL
),
rises AS (
    SELECT *, CASE WHEN v < lag(v) OVER w THEN v ELSE v - lag(v) OVER w END AS rise
    FROM (SELECT *, unnest([{window_minutes}]) AS window_minutes FROM seen)
    WHERE ts > tick - to_minutes(window_minutes)
    WINDOW w AS (PARTITION BY metric_name, labels, window_minutes, tick ORDER BY ts)
),
rates AS (
    SELECT metric_name, labels, window_minutes, tick, count(*) AS n_samples, sum(rise) AS increase,
           sum(rise) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS v
    FROM rises GROUP BY ALL HAVING count(*) > 1
)"""
