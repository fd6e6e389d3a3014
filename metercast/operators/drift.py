"""Drift detection between baseline and current data with two-sample Kolmogorov-Smirnov tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    sha2,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from metercast.functions import clock
from metercast.functions.numbers import finite
from metercast.functions.statistics import kolmogorov_p_value
from metercast.operators.joins import broadcast_if_small
from metercast.operators.ordering import running_sums
from metercast.session import materialize, estimate_num_tasks

BASELINE_ROLE = "reference"
CURRENT_ROLE = "current"

SIGNIFICANCE = 0.05
# The value of D * sqrt(nm / (n + m)) at which the p-value is 0.05.
CRITICAL_VALUE = 1.3580986


def has_role(role: str) -> Column:
    """Return whether a sample's ``dataset_role`` equals ``role``."""
    return col("dataset_role") == role


def _unpivot_features(
    samples: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per sample and ``feature``, replacing non-finite values with null."""
    values = [finite(col(name).cast("double")).alias(name) for name in features]
    return samples.unpivot([*keys, "dataset_role"], values, "feature", "value")


def _count_for_role(role: str) -> Column:
    return count(when(has_role(role), col("value")))


def _ecdf(count_col: str) -> Column:
    """Compute the empirical CDF from a running count and its total."""
    return try_divide(count_col, f"{count_col}_total")


def _effective_size(n: str, m: str) -> Column:
    return try_divide(col(n).cast("double") * col(m), col(n) + col(m))


def _ks_test_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    significance: float,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a KS test for each key from the per-value counts ``n_baseline`` and ``n_current``."""
    sums = {"baseline": col("n_baseline"), "current": col("n_current")}
    scaled_stat_squared = col("ks_stat") ** 2 * _effective_size(
        "n_reference", "n_current"
    )
    return (
        running_sums(counts, keys, ["value"], sums, n_tasks)
        .groupBy(*keys)
        .agg(
            F.max("baseline_total").alias("n_reference"),
            F.max("current_total").alias("n_current"),
            F.max(F.abs(_ecdf("baseline") - _ecdf("current"))).alias("ks_stat"),
        )
        .withColumn("p_value", kolmogorov_p_value(scaled_stat_squared))
        .withColumn("drifted", col("p_value") < significance)
    )


def _running_counts_by_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add baseline and current running counts and totals. Rows per key must be bounded."""
    value_window = Window.partitionBy(*keys).orderBy("value")
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    role_filters = {"baseline": ~col("is_current"), "current": col("is_current")}
    return df.withColumns(
        {
            name: count_if(condition).over(value_window)
            for name, condition in role_filters.items()
        }
        | {
            f"{name}_total": count_if(condition).over(full_window)
            for name, condition in role_filters.items()
        }
    )


def detect_feature_drift(
    samples: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("model_name",),
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test each key and feature for drift with the exact KS statistic, using a distributed sort."""
    group_keys = [*keys, "feature"]
    counts = (
        _unpivot_features(samples, keys, features)
        .groupBy(*group_keys, "value")
        .agg(
            _count_for_role(BASELINE_ROLE).alias("n_baseline"),
            _count_for_role(CURRENT_ROLE).alias("n_current"),
        )
    )
    return _ks_test_from_counts(counts, group_keys, significance)


def detect_weekly_drift(
    samples: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("model_name",),
    min_share: float = 0.5,
) -> DataFrame:
    """Count the features that drifted from the full baseline in each week's current samples.

    The baseline is not replicated per week. The maximum ECDF distance occurs at, or just before,
    one of the week's own values, so the baseline ECDF is only needed at those points.
    """
    group_keys = [*keys, "feature"]
    week_start = trunc(col("sampled_at").cast("date"), "week")
    samples_with_week = samples.withColumn(
        "week_start", when(has_role(CURRENT_ROLE), week_start)
    )
    has_week = col("week_start").isNotNull()
    value_counts = (
        _unpivot_features(samples_with_week, [*keys, "week_start"], features)
        .where(col("value").isNotNull() & (has_week | has_role(BASELINE_ROLE)))
        .groupBy(*group_keys, "value", "week_start")
        .agg(count("*").alias("n"))
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(when(has_week, 0).otherwise(col("n"))).alias("n_baseline"),
            collect_list(when(has_week, struct("week_start", "n"))).alias("weeks"),
        )
    )
    weekly_counts = (
        running_sums(
            value_counts, group_keys, ["value"], {"baseline": col("n_baseline")}
        )
        .where(col("baseline_total") > 0)
        .select("*", inline("weeks"))
        .drop("weeks")
    )
    ecdf_diff = _ecdf("baseline") - _ecdf("current")
    step_diff = col("n_baseline") / col("baseline_total") - col("n") / col(
        "current_total"
    )
    scale = sqrt(_effective_size("baseline_total", "current_total"))
    drift_counts = (
        running_sums(
            weekly_counts, [*group_keys, "week_start"], ["value"], {"current": col("n")}
        )
        .groupBy(*group_keys, "week_start")
        .agg(
            F.max(
                greatest(F.abs(ecdf_diff), F.abs(ecdf_diff - step_diff)) * scale
            ).alias("score")
        )
        .groupBy(*keys, "week_start")
        .agg(
            count("*").cast("int").alias("n_features"),
            count_if(col("score") > CRITICAL_VALUE).cast("int").alias("n_drifted"),
        )
    )
    return (
        samples_with_week.where(has_week)
        .groupBy(*keys, "week_start")
        .agg(count("*").alias("n_rows"))
        .join(drift_counts, [*keys, "week_start"], "left")
        .fillna(0, ["n_features", "n_drifted"])
        .withColumn("share_drifted", try_divide("n_drifted", "n_features"))
        .withColumn("dataset_drift", col("share_drifted") >= min_share)
    )


def detect_recent_drift(
    hourly: DataFrame,
    keys: Sequence[str],
    hours: int = 168,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a KS test of each series' ``value`` in its last ``hours`` against all earlier values.

    Timestamps need not be hour-aligned, so series size is unbounded and the sort is distributed.
    The number of tasks scales with the row count.
    """
    hourly = materialize(hourly)
    series_stats = hourly.groupBy(*keys).agg(
        F.max("ds").alias("latest"), count("*").alias("n_rows")
    )
    series_stats = broadcast_if_small(series_stats, otherwise="shuffle_hash")
    n_tasks = estimate_num_tasks(
        hourly.sparkSession, series_stats.agg(F.sum("n_rows")).first()[0] or 0
    )
    is_current = col("ds") > clock.add_hours("latest", -hours)
    counts = (
        hourly.join(series_stats, list(keys))
        .select(*keys, "value", is_current.alias("is_current"))
        .repartition(n_tasks, *keys, "value")
        .groupBy(*keys, "value")
        .agg(
            count_if(~col("is_current")).alias("n_baseline"),
            count_if("is_current").alias("n_current"),
        )
    )
    return _ks_test_from_counts(counts, keys, significance, n_tasks)


def estimate_feature_drift(
    samples: DataFrame, features: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Estimate each feature's KS statistic and medians from quantile sketches in a single scan.

    The baseline and current data are each summarized by ``n_quantiles`` quantiles, with an error
    of at most 1.1 / ``n_quantiles`` in each ECDF.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 1) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    eligible_value = when(
        has_role(BASELINE_ROLE) | has_role(CURRENT_ROLE), col("value")
    )
    quantiles = (
        _unpivot_features(samples, [], features)
        .groupBy("feature", has_role(CURRENT_ROLE).alias("is_current"))
        .agg(
            count(eligible_value).alias("n"),
            percentile_approx(eligible_value, probabilities, 10 * n_quantiles).alias(
                "points"
            ),
        )
        .withColumn("median", get("points", n_quantiles // 2 - 1))
        .withColumn("value", explode_outer("points"))
    )

    def get_dataset_stat(is_current, column):
        return F.max(when(col("is_current") == is_current, col(column)))

    ks_stat = F.max(F.abs(_ecdf("baseline") - _ecdf("current")))
    return (
        _running_counts_by_window(quantiles, ["feature"])
        .groupBy("feature")
        .agg(
            get_dataset_stat(False, "n").alias("n_reference"),
            get_dataset_stat(True, "n").alias("n_current"),
            when(F.min("n") > 0, ks_stat).alias("ks_estimate"),
            get_dataset_stat(False, "median").alias("median_reference"),
            get_dataset_stat(True, "median").alias("median_current"),
        )
        .fillna(0, ["n_reference", "n_current"])
    )


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute a digest of ``columns`` for each key, independent of row order.

    Row hashes are summed exactly, so duplicate rows do not cancel out as they would with XOR.
    ``xxhash64`` skips nulls, so each value is hashed together with a null indicator.
    """
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in (1, 2)
    ]
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("fingerprint"),
    )
