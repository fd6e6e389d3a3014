"""DuckDB SQL reference queries for the ingest jobs."""

from metercast.plans.shared_sql import CLEANED_CTE, finite_or_null

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _is_timestamp(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""(regexp_full_match({expr}, '{pattern}')
                AND coalesce(year(try_cast({expr} AS TIMESTAMP)) > 0, false))"""


_LINES = r"""split AS (
    SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM csv_uploads
),
lines AS (
    SELECT upload_id, folder, line_no::INT AS line_no, line,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || field_sep,
                '("(?:[^"]|"")*"|[^' || field_sep || ']*)' || field_sep, 1)] AS fields
    FROM (SELECT upload_id, folder, field_sep, unnest(texts) AS line,
                 generate_subscripts(texts, 1) AS line_no FROM split)
),
headers AS (SELECT upload_id, line AS header_line, fields AS header FROM lines WHERE line_no = 1),
data_lines AS (
    SELECT * FROM lines JOIN headers USING (upload_id) WHERE line_no > 1 AND line <> ''
)"""

PARSED_LINES = rf"""{_LINES},
bound AS (
    SELECT *, [trim(fields[list_position(header, n)], ' ') FOR n IN titles] AS v
    FROM (SELECT *, ['Time', 'Consumption', 'Temp_outside', 'Property_id',
                     'Year', 'Month', 'Day', 'Hour'] AS titles
          FROM data_lines WHERE folder = 'readings')
),
judged AS (
    SELECT *, CASE
        WHEN list_bool_or([len([h FOR h IN header IF h = n]) <> 1 FOR n IN titles])
        THEN 'bad_header'
        WHEN len(fields) <> len(header) THEN 'bad_shape'
        WHEN {_is_timestamp("v[1]")}
             AND list_bool_and([m IN ('', 'NA', 'NaN') OR regexp_full_match(m, '{_DECIMAL}')
                                AND coalesce(isfinite(try_cast(m AS DOUBLE)), false)
                                FOR m IN v[2:3]])
             AND list_bool_and([regexp_full_match(n, '[0-9]{{1,18}}(\.0)?') FOR n IN v[4:8]])
        THEN 'ok' ELSE 'bad_value' END AS status
    FROM bound
),
parsed_lines AS (
    SELECT upload_id, line_no, status,
           try_cast(split_part(ok[4], '.', 1) AS BIGINT) AS property_id,
           try_cast(ok[1] AS TIMESTAMP) AS ds,
           {finite_or_null("try_cast(ok[2] AS DOUBLE)")} AS y, {finite_or_null("try_cast(ok[3] AS DOUBLE)")} AS temp
    FROM (SELECT *, CASE WHEN status = 'ok' THEN v END AS ok FROM judged)
)"""

INGEST_READING_UPLOADS = f"WITH {PARSED_LINES} SELECT * FROM parsed_lines"

APPEND_DAILY_READINGS = f"""
WITH {PARSED_LINES},
stored AS (
    SELECT property_id, reading_time AS ds, {finite_or_null("consumption")} AS y FROM meter_readings
    WHERE property_id IS NOT NULL AND reading_time IS NOT NULL
),
appended AS (SELECT property_id, ds, y FROM parsed_lines WHERE status = 'ok'),
combined AS (SELECT *, false AS added FROM stored UNION ALL SELECT *, true FROM appended),
unseen AS (SELECT * FROM appended EXCEPT SELECT * FROM stored),
conflicts AS (
    SELECT property_id, ds FROM combined
    GROUP BY ALL HAVING bool_or(added) AND count(DISTINCT y) > 1
)
SELECT property_id, count(*) FILTER (NOT added) AS n_stored, count(*) FILTER (added) AS n_appended,
       (SELECT count(*) FROM unseen u WHERE u.property_id = c.property_id) AS n_new,
       (SELECT count(*) FROM conflicts x WHERE x.property_id = c.property_id) AS n_conflicts,
       max(ds) AS last_ds
FROM combined c GROUP BY property_id
"""

PREPROCESS_READINGS = f"""
WITH {CLEANED_CTE}
SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY ds, seq) AS pos,
       CASE WHEN row_number() OVER backwards <= 24 THEN 'test'
            WHEN row_number() OVER backwards <= 72 THEN 'valid' ELSE 'train' END AS split
FROM cleaned WINDOW backwards AS (PARTITION BY property_id ORDER BY ds DESC, seq DESC)
"""

READ_DELIMITED_UPLOADS = f"""
WITH {_LINES},
titles AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS pos, unnest(header) AS column_name
    FROM headers WHERE header_line <> ''
),
cells AS (
    SELECT upload_id, generate_subscripts(fields, 1)::INT AS pos, unnest(fields) AS f
    FROM data_lines WHERE len(fields) = len(header)
)
SELECT upload_id, pos, column_name,
       CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '{_DECIMAL}|NaN')) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and({_is_timestamp("v")}) FILTER (v IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS column_type,
       count(v) AS n_values, count(f) - count(v) AS n_empty
FROM titles LEFT JOIN (SELECT *, nullif(f, '') AS v FROM cells) USING (upload_id, pos)
GROUP BY upload_id, pos, column_name
"""
