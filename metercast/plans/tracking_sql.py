"""DuckDB SQL equivalents of the run tracking jobs and reports."""

from metercast.plans.shared_sql import finite_or_null


def _last(metric_name: str) -> str:
    return finite_or_null(
        f"[m FOR m IN metrics IF m.metric_name = '{metric_name}'][-1].metric_value"
    )


REGISTER_MODELS = """
SELECT *, json_object('run_id', run_id::VARCHAR, 'model_version', model_version::VARCHAR,
                      'model_uri', model_uri)::VARCHAR AS descriptor
FROM (SELECT run_id, property_id,
             ((SELECT coalesce(max(model_version), 0) FROM forecast_models m
               WHERE m.property_id = r.property_id)
              + row_number() OVER (PARTITION BY property_id ORDER BY finished_at NULLS LAST, run_id)
             )::INT AS model_version,
             model_uri
      FROM training_runs r
      WHERE run_state = 'SUCCEEDED' AND property_id IS NOT NULL AND model_uri IS NOT NULL
        AND run_id NOT IN (SELECT run_id FROM forecast_models))
"""

DEPLOY_LIVE_MODELS = """
SELECT property_id, run_id, model_version, published_at,
       lag(model_version) OVER w AS previous_version, row_number() OVER w AS n_deployments
FROM forecast_models
WINDOW w AS (PARTITION BY property_id ORDER BY published_at, model_version, run_id)
QUALIFY lead(run_id) OVER w IS NULL
"""

LATEST_ACTIVE_RUN = """
SELECT run_id, experiment_name, property_id, run_state, created_at, count(*) OVER w AS n_active
FROM training_runs WHERE run_state IN ('RUNNING', 'PENDING')
WINDOW w AS (PARTITION BY experiment_name, property_id)
QUALIFY row_number() OVER (w ORDER BY created_at DESC, run_id DESC) = 1
"""

FINAL_EPOCH_METRICS = f"""
WITH entries AS (
    SELECT * FROM (SELECT run_id, generate_subscripts(metrics, 1) AS pos,
                          unnest(metrics, recursive := true) FROM training_runs)
    WHERE metric_name IS NOT NULL
    QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
)
SELECT run_id, 'TRAINING_' || e.metric_name AS metric_name, epoch_no,
       {finite_or_null("e.metric_value")} AS metric_value
FROM entries e QUALIFY pos = max(pos) OVER (PARTITION BY run_id, e.metric_name)
"""

METRIC_GATE = f"""
SELECT *, [n FOR n IN [if(mae <= 0.8, NULL, 'mae'), if(r2 <= 0.3, NULL, 'r2'),
                       if(rmse <= 0.9, NULL, 'rmse')] IF n IS NOT NULL] AS failed,
       coalesce(rmse <= 0.9 AND mae <= 0.8 AND r2 <= 0.3, false) AS passed,
       coalesce(rmse <= 0.9 AND mae <= 0.8 AND r2 >= 0.3, false) AS passed_r2_min
FROM (SELECT run_id, {_last("rmse")} AS rmse, {_last("r2")} AS r2, {_last("mae")} AS mae
      FROM training_runs WHERE property_id IS NULL)
"""

BEST_RUNS_PER_EXPERIMENT = f"""
SELECT experiment_name, row_number() OVER (w ORDER BY rmse, run_id)::INT AS place, run_id, rmse,
       params['alpha'] AS alpha, params['l1_ratio'] AS l1_ratio, count(*) OVER w AS n_runs
FROM (SELECT *, {_last("rmse")} AS rmse FROM training_runs)
WHERE run_state = 'SUCCEEDED' AND rmse IS NOT NULL
WINDOW w AS (PARTITION BY experiment_name) QUALIFY place <= 3
"""
