"""DuckDB SQL reference queries for the drift tests."""

from metercast.plans.shared_sql import PAIRS_CTE, finite_or_null

FEATURE_VALUES = f"""feature_values AS (
    SELECT sample_id, model_name, dataset_role, sampled_at, quality, pos, 'f' || pos AS feature,
           {finite_or_null("measured")} AS v
    FROM (SELECT *, unnest(range(1, 12)) AS pos,
                 unnest([f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11]) AS measured
          FROM lab_samples)
)"""


def _ks_test_ctes(keys: str) -> str:
    """Build the CTEs for a two-sample Kolmogorov-Smirnov test on ``compared.v``, per key.

    ``dataset_role`` assigns each value to the reference or current sample. Below x = 0.01 the
    p-value is 1 to double precision, and its series would need many more terms to converge.
    """
    return f"""cumulative AS (
    SELECT {keys},
           count(v) FILTER (dataset_role = 'reference') OVER (w ORDER BY v) AS i,
           count(v) FILTER (dataset_role = 'current') OVER (w ORDER BY v) AS j,
           count(v) FILTER (dataset_role = 'reference') OVER w AS n,
           count(v) FILTER (dataset_role = 'current') OVER w AS m
    FROM compared WINDOW w AS (PARTITION BY {keys})
),
distances AS (
    SELECT {keys}, n, m, max(abs(i / nullif(n, 0) - j / nullif(m, 0))) AS ks_stat
    FROM cumulative GROUP BY ALL
),
tests AS (
    SELECT {keys}, n AS n_reference, m AS n_current, ks_stat,
           CASE WHEN x < 0.01 THEN 1 WHEN p < 1e-12 THEN 0 ELSE p END AS p_value,
           p_value < 0.05 AS drifted
    FROM (SELECT *, pow(ks_stat, 2) * n * m / (n + m) AS x,
                 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * x) FOR k IN range(1, 100)]) AS p
          FROM distances)
)"""


FEATURE_DRIFT = f"""
WITH {FEATURE_VALUES}, compared AS (SELECT * FROM feature_values), {_ks_test_ctes("model_name, feature")}
SELECT * FROM tests
"""

WEEKLY_DATASET_DRIFT = f"""
WITH {FEATURE_VALUES},
weeks AS (
    SELECT model_name, date_trunc('week', sampled_at)::DATE AS week_start, count(*) AS n_rows
    FROM lab_samples WHERE dataset_role = 'current' AND sampled_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT * FROM weeks JOIN feature_values USING (model_name)
    WHERE dataset_role = 'reference' OR date_trunc('week', sampled_at) = week_start
),
{_ks_test_ctes("model_name, week_start, feature")}
SELECT model_name, week_start, n_rows, count(ks_stat)::INT AS n_features,
       (count(*) FILTER (drifted))::INT AS n_drifted,
       n_drifted / nullif(n_features, 0) AS share_drifted, share_drifted >= 0.5 AS dataset_drift
FROM weeks JOIN tests USING (model_name, week_start) GROUP BY model_name, week_start, n_rows
"""

TARGET_DRIFT = f"""
WITH {PAIRS_CTE},
compared AS (
    SELECT *, if(ds > max(ds) OVER (PARTITION BY property_id, kind) - INTERVAL 168 HOUR,
                 'current', 'reference') AS dataset_role
    FROM (SELECT property_id, 'target' AS kind, ds, y AS v FROM actuals
          UNION ALL SELECT property_id, 'prediction', ds, yhat FROM predictions)
),
{_ks_test_ctes("property_id, kind")}
SELECT * FROM tests
"""
