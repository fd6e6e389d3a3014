"""DuckDB reference queries for the reading streams' output once all input has arrived."""

from metercast.plans.ingest_sql import PARSED_LINES
from metercast.plans.shared_sql import (
    CLEANED_CTE,
    IDENTIFIED_CTE,
    finite_or_null,
    floor_non_positive,
)

STREAM_INGEST_UPLOADS = f"""
WITH {PARSED_LINES}
SELECT upload_id, object_name, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'bad_header') AS n_bad_header,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       count(DISTINCT property_id) AS n_properties, min(ds) AS first_ds, max(ds) AS last_ds
FROM csv_uploads LEFT JOIN parsed_lines USING (upload_id) WHERE folder = 'readings' GROUP BY ALL
"""

STREAM_CLEAN_READINGS = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

STREAM_UPSERT_ACTUALS = f"""
WITH {IDENTIFIED_CTE}
SELECT property_id, ds, seq, {floor_non_positive("consumption")} AS y, {finite_or_null("temp_outside")} AS temp,
       count(*) OVER w AS n_received, min(appended_at) OVER w AS first_appended_at
FROM identified WHERE ds = date_trunc('hour', ds) AND isfinite(consumption)
WINDOW w AS (PARTITION BY property_id, ds) QUALIFY seq = max(seq) OVER w
"""
