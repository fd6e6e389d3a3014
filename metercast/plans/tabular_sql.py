"""DuckDB SQL equivalents of the feature scaling and scoring jobs."""

from metercast.plans.drift_sql import FEATURE_VALUES

STANDARDIZE_FEATURES = f"""
WITH {FEATURE_VALUES},
scalers AS (
    SELECT model_name, pos, if(min(v) = max(v), min(v), avg(v)) AS centre,
           if(min(v) = max(v), 1, stddev_pop(v)) AS spread
    FROM feature_values WHERE dataset_role = 'reference' GROUP BY ALL
)
SELECT sample_id, model_name, dataset_role, list((v - centre) / spread ORDER BY pos) AS scaled,
       quality
FROM feature_values LEFT JOIN scalers USING (model_name, pos) GROUP BY ALL
"""

_SCORED_CTE = """bodies AS (
    SELECT request_id, run_id, artifact, try_cast(payload AS JSON) -> '$.instances' AS sent
    FROM (SELECT DISTINCT * FROM scoring_requests) LEFT JOIN training_runs USING (run_id)
),
checked AS (
    SELECT *, CASE WHEN artifact IS NOT NULL AND json_type(sent) = 'ARRAY' AND list_bool_and([
        json_type(v) = 'ARRAY'
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(v, '$[*]'))
        FOR v IN json_extract(sent, '$[*]')]) THEN try_cast(sent AS DOUBLE[][]) END AS vectors
    FROM bodies
),
instances AS (
    SELECT request_id, run_id, artifact, generate_subscripts(vectors, 1)::INT AS pos,
           unnest(vectors) AS x FROM checked
    UNION ALL
    SELECT request_id, run_id, artifact, 0, NULL FROM checked WHERE vectors IS NULL
),
scored AS (
    SELECT request_id, pos, run_id, coalesce(len(artifact.weights) > 1, false) AS classifies,
           CASE WHEN artifact IS NULL THEN 'no_model' WHEN pos = 0 THEN 'bad_payload'
                WHEN len(x) = len(artifact.means) AND len([v FOR v IN x IF isfinite(v)]) = len(x)
                THEN 'ok' ELSE 'bad_instance' END AS status,
           CASE WHEN status = 'ok' THEN [
               artifact.intercepts[c] + list_sum([
                   artifact.weights[c][i] * (x[i] - artifact.means[i]) / artifact.scales[i]
                   FOR i IN range(1, len(x) + 1)])
               FOR c IN range(1, len(artifact.weights) + 1)] END AS scores
    FROM instances
)"""

SCORE_INSTANCES = f"""
WITH {_SCORED_CTE}
SELECT request_id, pos, run_id, status, scores[1] AS prediction FROM scored WHERE NOT classifies
"""

CLASSIFY_INSTANCES = f"""
WITH {_SCORED_CTE}
SELECT request_id, pos, run_id, status,
       list_position(scores, list_max(scores)) - 1 AS predicted_class,
       list_max(scores) AS score
FROM scored WHERE classifies
"""
