"""DuckDB SQL equivalents of the time series reports."""

from metercast.plans.shared_sql import (
    ACTUALS_CTE,
    IDENTIFIED_CTE,
    finite_or_null,
    hours,
)

_GRID = f"""{ACTUALS_CTE},
grid AS (
    SELECT property_id, ds, y, temp, coalesce(n_rows, 0) AS n_rows
    FROM (SELECT property_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds
          FROM hourly GROUP BY property_id)
    LEFT JOIN hourly USING (property_id, ds)
)"""

_DAY_START = (
    "((ds - INTERVAL 15 HOUR - INTERVAL 1 MICROSECOND)::DATE + INTERVAL 15 HOUR)"
)

READING_QUALITY_REPORT = f"""
WITH {ACTUALS_CTE},
measured AS (SELECT *, {finite_or_null("consumption")} AS y FROM identified),
conflicts AS (SELECT property_id, ds FROM measured GROUP BY ALL HAVING count(DISTINCT y) > 1),
gaps AS (
    SELECT property_id,
           date_diff('hour', lag(ds) OVER (PARTITION BY property_id ORDER BY ds), ds) - 1 AS gap
    FROM actuals
)
SELECT property_id, count(*) AS n_rows, count(*) - count(DISTINCT (ds, y)) AS n_repeats,
       (SELECT count(*) FROM conflicts c WHERE c.property_id = m.property_id) AS n_conflicts,
       count(*) FILTER (ds <> date_trunc('hour', ds)) AS n_off_hour,
       count(*) FILTER (y <= 0) AS n_non_positive,
       count(*) - count(y) AS n_no_consumption,
       count(*) - count({finite_or_null("temp_outside")}) AS n_no_temp,
       max({hours("ds", "appended_at")}) AS max_delay_hours,
       (SELECT coalesce(sum(gap), 0)::BIGINT FROM gaps g WHERE g.property_id = m.property_id)
           AS missing_hours,
       (SELECT coalesce(max(gap), 0) FROM gaps g WHERE g.property_id = m.property_id) AS longest_gap
FROM measured m GROUP BY property_id
"""

DAILY_READING_SLICES = f"""
WITH {ACTUALS_CTE},
slices AS (
    SELECT property_id, day_start, count(*) AS n_closed,
           count(*) FILTER (ds > day_start) AS n_half_open
    FROM (SELECT *, ds::DATE + to_hours(unnest([-9, 15])) AS day_start FROM identified)
    WHERE ds BETWEEN day_start AND day_start + INTERVAL 24 HOUR GROUP BY ALL
)
SELECT property_id, day_start, n_closed, n_half_open, count(y) AS n_hours, sum(y) AS total_y
FROM slices
LEFT JOIN (SELECT *, {_DAY_START} AS day_start FROM actuals) USING (property_id, day_start)
GROUP BY ALL
"""

HOURLY_GRID = f"WITH {_GRID} SELECT * FROM grid"

FILL_GAPS_WITH_MEAN = f"""
WITH {_GRID}
SELECT property_id, ds, day_start,
       coalesce(g.y, avg(g.y) OVER slice) AS y, coalesce(g.temp, avg(g.temp) OVER slice) AS temp,
       g.y IS NULL AND count(g.y) OVER slice > 0 AS y_filled,
       g.temp IS NULL AND count(g.temp) OVER slice > 0 AS temp_filled
FROM (SELECT *, {_DAY_START} AS day_start FROM grid) g
WINDOW slice AS (PARTITION BY property_id, day_start)
"""


def _imputation_subquery(measure: str) -> str:
    observed = f"(SELECT property_id, ds, {measure} AS v FROM grid WHERE {measure} IS NOT NULL)"
    return f"""(
    SELECT g.property_id, g.ds,
           CASE WHEN g.v IS NOT NULL THEN 'observed'
                WHEN {hours("a.ds", "b.ds")} <= 11 THEN 'linear'
                WHEN {hours("a.ds", "b.ds")} <= 31 THEN 'rolling' ELSE 'missing' END AS method,
           CASE method WHEN 'observed' THEN g.v WHEN 'rolling' THEN g.nearby WHEN 'linear'
                THEN a.v + (b.v - a.v) * {hours("a.ds", "g.ds")} / {hours("a.ds", "b.ds")}
           END AS imputed
    FROM (SELECT property_id, ds, {measure} AS v,
                 avg({measure}) OVER (PARTITION BY property_id ORDER BY ds
                                      ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING) AS nearby
          FROM grid) g
    ASOF LEFT JOIN {observed} a ON g.property_id = a.property_id AND g.ds >= a.ds
    ASOF LEFT JOIN {observed} b ON g.property_id = b.property_id AND g.ds <= b.ds
)"""


IMPUTE_GAPS = f"""
WITH {_GRID}
SELECT property_id, ds, u.imputed AS y, t.imputed AS temp, u.method AS y_source,
       t.method AS temp_source
FROM {_imputation_subquery("y")} u JOIN {_imputation_subquery("temp")} t USING (property_id, ds)
"""

LAG_MATRIX = f"""
WITH {_GRID},
spans AS (SELECT property_id, min(ds) AS lo, max(ds) AS hi FROM actuals GROUP BY ALL),
samples AS (
    SELECT property_id, ds AS origin,
           list(y) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS lags,
           list(y) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS targets,
           count(y) OVER (w ROWS BETWEEN 23 PRECEDING AND 24 FOLLOWING) = 48 AS complete
    FROM grid WINDOW w AS (PARTITION BY property_id ORDER BY ds)
)
SELECT samples.* FROM samples JOIN spans USING (property_id)
WHERE origin BETWEEN lo + INTERVAL 23 HOUR AND hi - INTERVAL 24 HOUR
"""


def _fourier_terms(period_days: float, order: int) -> str:
    period = int(period_days * 86_400_000_000)
    angle = f"2 * pi() * k * (epoch_us(ds) % {period}) / {period}"
    return f"""[CASE WHEN abs(v) <= 1e-8 THEN 0 ELSE v END
        FOR v IN flatten([[sin({angle}), cos({angle})] FOR k IN range(1, {order} + 1)])]"""


SEASONAL_TERMS = f"""
WITH {IDENTIFIED_CTE}
SELECT *, {_fourier_terms(365.25, 6)} AS yearly, {_fourier_terms(7, 3)} AS weekly, {_fourier_terms(1, 6)} AS daily
FROM (SELECT DISTINCT property_id, ds FROM identified)
"""

HOLIDAY_FLAGS = """
SELECT seq, property_id, reading_time AS ds, coalesce(found, []) AS holidays,
       found IS NOT NULL AS is_holiday
FROM meter_readings
LEFT JOIN (SELECT holiday_date, list_sort(list(DISTINCT holiday_name)) AS found
           FROM holiday_calendar WHERE country = 'FI' GROUP BY ALL)
       ON holiday_date = reading_time::DATE
"""

TREND_BASIS = f"""
WITH {ACTUALS_CTE},
training AS (
    SELECT * FROM actuals QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY ds DESC) > 72
),
spans AS (
    SELECT property_id, min(ds) AS lo, max(ds) AS hi FROM training GROUP BY ALL HAVING count(*) > 1
)
SELECT *, [CASE WHEN t - j / 11 < 1e-12 THEN 0 ELSE t - j / 11 END FOR j IN range(1, 11)] AS hinges
FROM (SELECT property_id, ds, {hours("lo", "ds")} / {hours("lo", "hi")} AS t
      FROM actuals JOIN spans USING (property_id))
"""

OUTLOOK_FROM_ARCHIVE = f"""
WITH {ACTUALS_CTE},
slices AS (
    SELECT property_id, origin, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds
    FROM (SELECT *, {_DAY_START} AS origin FROM hourly) GROUP BY property_id, origin
)
SELECT property_id, origin, ds, {hours("origin", "ds")}::INT AS step,
       coalesce(h.temp, avg(h.temp) OVER slice) AS temp,
       h.temp IS NULL AND count(h.temp) OVER slice > 0 AS filled
FROM slices LEFT JOIN hourly h USING (property_id, ds)
WINDOW slice AS (PARTITION BY property_id, origin)
"""
